"""Every job with reference SQL returns what its SQL returns, on two table sets."""

import os

import pytest
from compare import assert_same, duck
from conftest import data_root

from shoplake.plans import attributes, catalog, lines, maintenance
from shoplake.plans.reference_sql import available, reference_sql

MODULES = (attributes, catalog, lines, maintenance)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    assert_same(job(name)(spark, folder), con, reference_sql(name))


def test_every_reference_has_a_job():
    for name in available():
        assert callable(job(name))
