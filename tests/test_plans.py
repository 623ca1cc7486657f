"""Plan shape: no Python UDFs, no Cartesian products, filters reach the scan, feed order."""

import os

import pytest
from conftest import data_root
from rows import write_tables

from shoplake.plans import attributes, catalog, lines, maintenance
from shoplake.plans.reference_sql import available

JOBS = [getattr(m, n) for n in available() for m in (attributes, catalog, lines, maintenance) if hasattr(m, n)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_value_filters_reach_the_parquet_scan(spark):
    df = catalog.product_names(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(attribute_id), In(attribute_id" in plan or "EqualTo(attribute_id,71)" in plan


def test_feed_is_newest_day_first_with_nulls_last(spark):
    tables = os.path.join(data_root(), "sf0.01")
    products = {
        r.entity_id: r.created_at
        for r in spark.read.parquet(os.path.join(tables, "catalog_product_entity.parquet")).collect()
    }
    days = [products[r.entity_id] for r in catalog.product_feed(spark, tables).collect()]
    keys = [(d is None, -(d.toordinal()) if d else 0) for d in days]
    assert keys == sorted(keys)


def test_lines_are_counted_by_sku_before_they_meet_the_catalog(spark, tmp_path):
    # Made-up lines: one unknown SKU, stored twice on line 2.
    cart = [{"item_id": 1, "sku": "MUG"}, {"item_id": 2, "sku": "CUP"}, {"item_id": 2, "sku": "CUP"}, {"item_id": 3, "sku": "CUP"}]
    folder = write_tables(spark, str(tmp_path), catalog_product_entity=[{"entity_id": 1, "sku": "MUG"}], sales_flat_quote_item=cart)
    unknown = lines.unknown_line_skus(spark, folder)
    assert [tuple(r) for r in unknown.collect()] == [("quote", "CUP", 2)]
    plan = unknown._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_new_children_read_only_the_columns_asked_for(spark, tmp_path):
    # Made-up lines that lack their child; the cart line is stored twice.
    line = {"sku": "MUG", "product_type": "configurable"}
    folder = write_tables(
        spark,
        str(tmp_path),
        catalog_product_entity=[{"entity_id": 1, "sku": "MUG", "type_id": "simple"}],
        sales_flat_quote_item=[{"item_id": 5, "quote_id": 2, **line}] * 2,
        sales_flat_order_item=[{"item_id": 7, "order_id": 3, "quote_item_id": 5, **line}],
    )
    children = lines.repair_line_items_literal(spark, folder)
    assert "ReadSchema" in _plan(children) and "row_total" not in _plan(children)
    assert sorted(tuple(r) for r in children.collect()) == [
        ("order", 7, "MUG", None, "simple", "'"),
        ("quote", 5, "MUG", None, "configurable", "'"),
    ]
