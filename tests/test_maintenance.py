"""Coupon report, reserved-id reset and log purge (rows made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators import maintenance as mt
from shoplake.plans.maintenance import publish_reserved_ids
from shoplake.sources.tables import schema_of


def test_coupon_types_and_rule_filter(spark):
    rows = [(1, 82, "A", 1), (2, 82, "B", 0), (3, 82, "C", None), (4, 81, "D", 1)]
    coupons = spark.createDataFrame(
        [(i, r, c, 5, 1, 0, None, t) for i, r, c, t in rows], schema_of("salesrule_coupon")
    )
    got = sorted((r.coupon_code, r.coupon_type) for r in mt.coupon_report(coupons).collect())
    assert got == [("A", "Specific Coupon"), ("B", "No Coupon"), ("C", "No Coupon")]


def _stores(spark, rows):
    return spark.createDataFrame(rows, schema_of("core_store")).select("store_id", "code")


def test_reset_matches_label_ignoring_case(spark):
    changed = mt.reset_reserved_ids({"core_store": _stores(spark, [(7, "Admin", None, None, None), (1, "default", None, None, None)])})
    assert sorted(tuple(r) for r in changed["core_store"].collect()) == [(0, "Admin"), (1, "default")]


def test_reset_refuses_two_rows_on_zero(spark, scratch):
    stores = _stores(spark, [(7, "admin", None, None, None), (0, "other", None, None, None)])
    changed = mt.reset_reserved_ids({"core_store": stores})
    with pytest.raises(ValueError):
        publish_reserved_ids(changed, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_purge_empties_listed_tables_and_keeps_schemas(spark, scratch):
    tables = {name: spark.range(i + 1).withColumn("note", F.lit("x")) for i, name in enumerate(mt.LOG_TABLES)}
    tables["log_other"] = spark.range(5)
    counts = {r.table_name: r.rows_removed for r in mt.purge_counts(tables).collect()}
    assert len(counts) == 16 and "log_other" not in counts and counts["log_customer"] == 3
    empty = mt.emptied(tables)
    assert "log_other" not in empty
    assert all(df.count() == 0 and df.columns == ["id", "note"] for df in empty.values())


def test_missing_scope_ids_are_counted_and_a_clash_refuses_the_reset(spark):
    rows = [("core_store", 4, "Admin "), ("core_store", 1, "en"), ("customer_group", 3, "General")]
    scope = spark.createDataFrame(rows, "table_name STRING, id BIGINT, label STRING")
    reset = mt.reset_scope_rows(scope)
    # Row 10 comes twice; store 4 was the admin store before the reset, and group 9 never existed.
    orders = spark.createDataFrame(
        [(10, 4, 3), (10, 4, 3), (11, 4, 9), (12, 0, 3), (13, None, None)], "entity_id INT, store_id INT, customer_group_id INT"
    )
    got = mt.broken_references(orders, reset, F.lit("orders")).collect()
    assert sorted(map(tuple, got)) == [("orders", "customer_group_id", 9, 1), ("orders", "store_id", 4, 2)]
    clash = scope.union(spark.createDataFrame([("core_store", 0, "de")], scope.schema))
    assert sorted(r.id for r in mt.reset_scope_rows(clash).collect()) == [0, 1, 3, 4]
