"""Tables stored by product give the same results without shuffling (whole made tables, no rows of its own)."""

import os
import re

from conftest import data_root

from shoplake.operators.sheet import attribute_sheet
from shoplake.sources.by_product import store_by_product, tables_by_product
from shoplake.sources.tables import ShopTables


def test_attribute_sheet_needs_no_exchange(spark, scratch):
    folder, root = os.path.join(data_root(), "odd"), os.path.join(scratch, "by-product")
    store_by_product(spark, folder, root, buckets=5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sheet = attribute_sheet(tables_by_product(spark, root))
        plan = sheet._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and re.search("Bucketed: true", plan)
        plain = attribute_sheet(ShopTables(spark, folder))
        assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, sheet.collect())) == sorted(map(str, plain.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tables_by_product(spark, root)["core_url_rewrite"].count() == ShopTables(spark, folder)["core_url_rewrite"].count()
