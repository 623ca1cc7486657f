"""The orphan stream ends where the batch test over all rows ends (rows made up for the test)."""

import glob
import os

from rows import TS, frame

from shoplake.operators.lines import ORDER, orphan_lines
from shoplake.streaming.orphans import compact_changes, current_orphans, run_orphan_tracking


def _line(item_id, order_id, sku, ptype="configurable"):
    return {"item_id": item_id, "order_id": order_id, "sku": sku, "product_type": ptype, "created_at": TS,
            "updated_at": TS, "price": "1", "base_price": "1", "row_total": "1", "base_row_total": "1"}


def test_stream_with_restart_equals_batch(spark, scratch):
    batches = [
        [_line(1, 1, "A"), _line(3, 2, "B"), _line(5, 3, "C")],
        [_line(1, 1, "A"), _line(4, 2, "B", "simple"), _line(7, 4, None)],
        [_line(6, 3, "C", "simple"), _line(8, 5, "D"), _line(8, 5, "D")],
    ]
    source = os.path.join(scratch, "source")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for i, rows in enumerate(batches):
        frame(spark, "sales_flat_order_item", rows).write.parquet(os.path.join(source, f"b{i}"))
        result = run_orphan_tracking(spark, f"{source}/*", out, checkpoint)
    everything = frame(spark, "sales_flat_order_item", [r for b in batches for r in b])
    expected = orphan_lines(everything, ORDER).select("item_id", "order_id", "quote_item_id", "sku")
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(r.item_id for r in result.collect()) == [1, 8]


def test_compacted_log_gives_the_same_orphans(spark, scratch):
    batches = [
        [_line(1, 1, "A"), _line(3, 2, "B"), _line(5, 3, "C")],
        [_line(1, 1, "A"), _line(4, 2, "B", "simple")],
        [_line(6, 3, "C", "simple"), _line(8, 5, "D"), _line(8, 5, "D"), _line(9, 6, "E")],
    ]
    source = os.path.join(scratch, "source")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def expected(upto):
        rows = frame(spark, "sales_flat_order_item", [r for b in batches[: upto + 1] for r in b])
        return sorted(map(tuple, orphan_lines(rows, ORDER).select("item_id", "order_id", "quote_item_id", "sku").collect()))

    for i, rows in enumerate(batches):
        frame(spark, "sales_flat_order_item", rows).write.parquet(os.path.join(source, f"b{i}"))
        run_orphan_tracking(spark, f"{source}/*", out, checkpoint)
        if i >= 1:
            assert compact_changes(spark, out) is not None
        assert sorted(map(tuple, current_orphans(spark, out).collect())) == expected(i)
    assert sorted(r.item_id for r in current_orphans(spark, out).collect()) == [1, 8, 9]


def test_a_partial_attempt_beside_a_full_one_loses_nothing(spark, scratch):
    rows = [_line(1, 1, "A"), _line(3, 2, "B"), _line(5, 3, "C")]
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    frame(spark, "sales_flat_order_item", rows).write.parquet(os.path.join(source, "b0"))
    whole = run_orphan_tracking(spark, f"{source}/*", out, os.path.join(scratch, "checkpoint")).collect()
    attempt = spark.read.parquet(*glob.glob(f"{out}/changes/batch_id=0/attempt=*")).limit(1)
    attempt.write.parquet(f"{out}/changes/batch_id=0/attempt=0")
    assert sorted(map(tuple, current_orphans(spark, out).collect())) == sorted(map(tuple, whole))
    assert compact_changes(spark, out) is None
