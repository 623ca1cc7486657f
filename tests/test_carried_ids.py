"""References carried along when the reserved scope rows move to id 0 (rows made up for the test)."""

import os
import re

from pyspark.sql import functions as F
from rows import write_tables

from shoplake.plans.maintenance import broken_scope_references, carry_reset_ids, read_table_any
from shoplake.sources.publication import latest_version, publish_version

SCOPE = "table_name string, id bigint, label string, website_id bigint, group_id bigint, default_group_id bigint, default_store_id bigint"
ROWS = [
    ("core_store", 4, "Admin ", 3, 0, None, None), ("core_store", 1, "admin_de", 1, 1, None, None),
    ("core_website", 3, "admin", None, None, 0, None), ("core_website", 1, "base", None, None, 1, None),
    ("core_store_group", 0, "default", 3, None, None, 4), ("core_store_group", 1, "Shop", 1, None, None, 1),
    ("customer_group", 2, "NOT LOGGED IN", None, None, None, None),
]
LOGS = [(1, "log_url", 4), (1, "log_url", 4), (2, "log_customer", 1), (3, "log_customer", None)]


def shop(spark, folder, scope):
    orders = [{"entity_id": 10, "store_id": 4, "customer_group_id": 2}, {"entity_id": 11, "store_id": 0, "customer_group_id": 4}]
    write_tables(spark, folder, sales_flat_order=orders, core_url_rewrite=[{"url_rewrite_id": 5, "store_id": 4}] * 2)
    spark.createDataFrame(scope, SCOPE).write.parquet(f"{folder}/scope_row.parquet")
    spark.createDataFrame(LOGS, "row_id bigint, table_name string, store_id int").write.parquet(f"{folder}/log_row.parquet")
    return folder


def test_references_follow_the_moved_rows_in_one_publication(spark, scratch):
    folder, out = shop(spark, os.path.join(scratch, "tables"), ROWS), os.path.join(scratch, "out")
    changed = sorted(map(tuple, carry_reset_ids(spark, folder, out).collect()))
    assert changed == [
        ("core_store", "website_id", 3, 1), ("core_store_group", "default_store_id", 4, 1), ("core_store_group", "website_id", 3, 1),
        ("core_url_rewrite", "store_id", 4, 1), ("log_url", "store_id", 4, 1),
        ("sales_flat_order", "customer_group_id", 2, 1), ("sales_flat_order", "store_id", 4, 1),
    ]
    version = latest_version(spark, out)
    read = lambda name, *columns: sorted(map(tuple, read_table_any(spark, version, name).select(*columns).collect()))
    assert read("sales_flat_order", "entity_id", "store_id", "customer_group_id") == [(10, 0, 0), (11, 0, 4)]
    assert read("core_url_rewrite", "store_id") == [(0,), (0,)]
    assert read_table_any(spark, version, "log_row").count() == len(LOGS)
    assert read("scope_row", "table_name", "id")[:4] == [("core_store", 0), ("core_store", 1), ("core_store_group", 0), ("core_store_group", 1)]
    assert carry_reset_ids(spark, version, os.path.join(scratch, "again")).count() == 0
    assert latest_version(spark, os.path.join(scratch, "again")) is None
    assert [tuple(r)[1:3] for r in broken_scope_references(spark, version).collect()] == [("customer_group_id", 4)]


def test_files_without_an_old_id_are_skipped_when_changes_are_counted(spark, scratch):
    folder = shop(spark, os.path.join(scratch, "tables"), ROWS)
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    try:
        plan = carry_reset_ids(spark, folder, os.path.join(scratch, "out"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert {"IsNotNull(store_id), EqualTo(store_id,4)", "Or(EqualTo(store_id,4),EqualTo(customer_group_id,2))"} <= set(pushed)
    assert "" not in pushed


def test_a_clash_on_zero_changes_nothing(spark, scratch):
    clash = [*ROWS, ("customer_group", 7, "not logged in  ", None, None, None, None)]
    folder = shop(spark, os.path.join(scratch, "tables"), clash)
    assert carry_reset_ids(spark, folder, os.path.join(scratch, "out")).count() == 0
    assert latest_version(spark, os.path.join(scratch, "out")) is None


def test_tables_without_a_marker_stay_invisible(spark, scratch):
    root, rows = os.path.join(scratch, "root"), spark.range(3)
    first = publish_version(spark, {"a": rows, "b": rows}, root)
    rows.where(F.col("id") > 0).write.parquet(os.path.join(root, "version-stopped", "a.parquet"))
    assert latest_version(spark, root) == first
    second = publish_version(spark, {"a": rows, "b": rows}, root)
    assert latest_version(spark, root) == second != first
