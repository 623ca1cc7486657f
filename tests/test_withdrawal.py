"""Repair runs taken back, and line tables as of an earlier version (rows made up for the test)."""

import os

import pytest
from test_line_store import _shop

from shoplake.sources.line_store import added_children, history, line_tables, publish_repair, withdraw_run

LINES = ("sales_flat_quote_item", "sales_flat_order_item")


def test_a_withdrawn_run_leaves_both_tables_and_its_ids_stay_used(spark, scratch):
    tables_dir, root = _shop(spark, os.path.join(scratch, "tables")), os.path.join(scratch, "repairs")
    order = lambda n: spark.createDataFrame([(n,)], "order_id bigint")
    rows = lambda **at: [sorted(map(str, line_tables(spark, tables_dir, root, **at)[t].collect())) for t in LINES]
    before = rows()
    first = publish_repair(spark, tables_dir, root, orders=order(6))
    with_first = rows()
    second = publish_repair(spark, tables_dir, root, orders=order(5))
    with_both = rows()
    assert withdraw_run(spark, root, first.path)
    assert not withdraw_run(spark, root, first.path)
    left = [[r for r in both if r not in one or r in base] for both, one, base in zip(with_both, with_first, before, strict=True)]
    assert rows() == left
    assert [rows(as_of=n) for n in range(4)] == [before, with_first, with_both, left]
    third = publish_repair(spark, tables_dir, root)
    assert (second.order_children, third.order_children) == (1, 1)
    children = sorted(map(tuple, added_children(spark, root).collect()))
    assert children == [
        ("order", 62, 60, 6, 1, True), ("order", 63, 50, 5, 2, False), ("order", 64, 60, 6, 3, False),
        ("quote", 31, 20, 2, 1, True), ("quote", 32, 10, 1, 2, False), ("quote", 33, 20, 2, 3, False),
    ]
    assert [r.action for r in history(spark, root).orderBy("version").collect()] == ["publish", "publish", "withdraw", "publish"]
    with pytest.raises(ValueError):
        withdraw_run(spark, root, os.path.join(root, "run-unknown"))


def test_nothing_was_added_yet(spark, scratch):
    assert added_children(spark, os.path.join(scratch, "none")).count() == 0
