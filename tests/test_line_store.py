"""Publishing repairs: both tables together, idempotent, restart-safe (rows made up for the test)."""

import os

from pyspark.sql import functions as F
from rows import TS, value, write_tables

from shoplake.sources.line_store import committed_runs, line_tables, publish_repair


def _line(item_id, doc, sku, ptype="configurable", **extra):
    row = {"item_id": item_id, "sku": sku, "product_type": ptype, "created_at": TS, "updated_at": TS,
           "price": "5", "base_price": "5", "row_total": "5", "base_row_total": "5", "qty": "1", "free_shipping": 0}
    row.update(doc)
    row.update(extra)
    return row


def _shop(spark, folder):
    quotes = [_line(10, {"quote_id": 1}, "AB-1"), _line(20, {"quote_id": 2}, "AB-1"), _line(30, {"quote_id": 3}, "AB-1")]
    orders = [
        _line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"),
        _line(60, {"order_id": 6, "quote_item_id": 20}, "AB-1"),
        _line(61, {"order_id": 6, "quote_item_id": 99}, "CD-2"),
    ]
    return write_tables(
        spark,
        folder,
        sales_flat_quote_item=quotes,
        sales_flat_order_item=orders,
        catalog_product_entity=[{"entity_id": 7, "sku": "AB-1", "type_id": "simple"}],
        catalog_product_entity_varchar=[value(7, 71, 0, "Mug")],
    )


def test_publish_twice_adds_lines_once(spark, scratch):
    tables_dir = _shop(spark, os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "repairs")
    first = publish_repair(spark, tables_dir, root)
    assert (first.quote_children, first.order_children) == (2, 2)
    second = publish_repair(spark, tables_dir, root)
    assert (second.quote_children, second.order_children) == (0, 0)
    t = line_tables(spark, tables_dir, root)
    quotes = t["sales_flat_quote_item"]
    assert quotes.count() == 5 and quotes.select("item_id").distinct().count() == 5
    new_ids = sorted(r.item_id for r in quotes.where(F.col("parent_item_id").isNotNull()).collect())
    assert new_ids == [31, 32]
    orders = t["sales_flat_order_item"].where(F.col("parent_item_id").isNotNull())
    assert sorted((r.parent_item_id, r.quote_item_id) for r in orders.collect()) == [(50, 31), (60, 32)]


def test_stopped_run_is_ignored_and_rerun_adds_no_duplicates(spark, scratch):
    tables_dir = _shop(spark, os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "repairs")
    # A run that stopped after writing its quote children but before its marker.
    stopped = os.path.join(root, "run-00000000T000000000000-stopped")
    t = line_tables(spark, tables_dir, root)
    t["sales_flat_quote_item"].limit(1).write.parquet(os.path.join(stopped, "sales_flat_quote_item"))
    assert committed_runs(spark, root) == []
    run = publish_repair(spark, tables_dir, root)
    assert run.quote_children == 2
    assert line_tables(spark, tables_dir, root)["sales_flat_quote_item"].count() == 5


def test_base_tables_are_unchanged(spark, scratch):
    tables_dir = _shop(spark, os.path.join(scratch, "tables"))
    before = sorted(os.listdir(os.path.join(tables_dir, "sales_flat_quote_item.parquet")))
    publish_repair(spark, tables_dir, os.path.join(scratch, "repairs"))
    assert sorted(os.listdir(os.path.join(tables_dir, "sales_flat_quote_item.parquet"))) == before
