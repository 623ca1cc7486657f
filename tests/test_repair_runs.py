"""Repeated and chosen repairs, and jobs on repaired tables (all rows made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F
from rows import frame, write_tables
from test_line_store import _line, _shop

from shoplake.operators.repair import RepairOptions
from shoplake.plans import lines
from shoplake.sources.line_store import line_tables, publish_repair


def _write(spark, folder, quotes, orders, **more):
    products = [{"entity_id": 7, "sku": "AB-1", "type_id": "simple"}, {"entity_id": 8, "sku": "CD-2", "type_id": "simple"}]
    return write_tables(
        spark, folder, sales_flat_quote_item=quotes, sales_flat_order_item=orders, catalog_product_entity=products, **more
    )


@pytest.mark.parametrize("folded", [False, True])
def test_order_with_lines_of_two_quotes_is_repaired_once(spark, scratch, folded):
    quotes = [_line(10, {"quote_id": 1}, "AB-1"), _line(20, {"quote_id": 2}, "CD-2")]
    orders = [_line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"), _line(51, {"order_id": 5, "quote_item_id": 20}, "CD-2")]
    tables_dir = _write(spark, os.path.join(scratch, "tables"), quotes, orders)
    runs = [publish_repair(spark, tables_dir, os.path.join(scratch, "repairs"), RepairOptions(folded=folded)) for _ in range(3)]
    assert [(r.quote_children, r.order_children) for r in runs] == [(1, 1), (0, 0), (0, 0)]


def test_chosen_orders_are_published(spark, scratch):
    tables_dir = _shop(spark, os.path.join(scratch, "tables"))
    headers = [{"entity_id": 5, "increment_id": "000000123"}, {"entity_id": 6, "increment_id": "WEB-77"}]
    numbered = os.path.join(scratch, "numbered")
    base = line_tables(spark, tables_dir)
    _write(
        spark, numbered, [r.asDict() for r in base["sales_flat_quote_item"].collect()],
        [r.asDict() for r in base["sales_flat_order_item"].collect()], sales_flat_order=headers,
    )
    root = os.path.join(scratch, "repairs")
    first = publish_repair(spark, numbered, root, order_numbers=[123])
    assert (first.quote_children, first.order_children, first.audit_rows) == (1, 1, 1)
    second = publish_repair(spark, numbered, root, order_numbers=["WEB-77"])
    assert (second.quote_children, second.order_children) == (1, 1)
    assert publish_repair(spark, numbered, root).quote_children == 0


def test_line_jobs_read_repaired_tables_with_all_columns(spark, scratch):
    tables_dir = os.path.join(scratch, "tables")
    write_tables(spark, tables_dir, catalog_product_entity=[{"entity_id": 7, "sku": "AB-1", "type_id": "simple"}])
    # The line tables are stored with a column that the shop's schema does not name.
    given = os.path.join(scratch, "given")
    os.makedirs(given)
    for name in os.listdir(tables_dir):
        if not name.startswith("sales_flat_"):
            os.symlink(os.path.join(tables_dir, name), os.path.join(given, name))
    for name, rows in {
        "sales_flat_quote_item": [_line(10, {"quote_id": 1}, "AB-1")],
        "sales_flat_order_item": [_line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1")],
    }.items():
        frame(spark, name, rows).withColumn("gift_note", F.lit("hello")).write.parquet(f"{given}/{name}.parquet")
    root = os.path.join(scratch, "repairs")
    assert lines.orphan_order_lines(spark, given, root).count() == 1
    publish_repair(spark, given, root)
    assert lines.orphan_order_lines(spark, given).count() == 1
    assert lines.orphan_order_lines(spark, given, root).count() == 0
    notes = line_tables(spark, given, root)["sales_flat_order_item"].select("item_id", "gift_note").collect()
    assert sorted(map(tuple, notes)) == [(50, "hello"), (51, None)]


def test_orphans_left_after_repair_name_their_reason(spark, scratch):
    quotes = [
        _line(10, {"quote_id": 1}, "AB-1"), _line(11, {"quote_id": 1}, "NO-1"), _line(12, {"quote_id": 1}, "CD-2"),
        _line(20, {"quote_id": 2}, "AB-1"), _line(10, {"quote_id": 1}, "AB-1"),
    ]
    orders = [
        _line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"), _line(51, {"order_id": 5, "quote_item_id": 11}, "NO-1"),
        _line(52, {"order_id": 5, "quote_item_id": 99}, "EF-3"), _line(53, {"order_id": 5, "quote_item_id": 20}, "GH-4"),
    ]
    tables_dir = _write(spark, os.path.join(scratch, "tables"), quotes, orders)
    assert sorted(map(tuple, lines.orphans_left_after_repair(spark, tables_dir).collect())) == [
        ("order", 51, 5, "NO-1", "no_product"),
        ("order", 52, 5, "EF-3", "no_quote"),
        ("order", 53, 5, "GH-4", "order_only"),
        ("quote", 11, 1, "NO-1", "no_product"),
        ("quote", 20, 2, "AB-1", "unreached"),
    ]
