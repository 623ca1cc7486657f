"""The cart stream ends where the whole tables end, in any order of arrival (rows made up for the test)."""

import os

from rows import TS, frame

from shoplake.streaming.carts import abandoned_carts, current_carts, published_carts, run_cart_tracking

QUOTES, ORDERS = "sales_flat_quote_item", "sales_flat_order_item"


def cart_line(item_id, quote_id, total):
    return {"item_id": item_id, "quote_id": quote_id, "base_row_total": total, "updated_at": TS}


def test_any_order_of_arrival_gives_the_final_list(spark, scratch):
    # The order line of cart 1 comes first, that of cart 2 last; cart 3 repeats a line, cart 4 grows.
    arrivals = [
        ([cart_line(20, 2, "1"), cart_line(30, 3, "2.5")], [{"item_id": 1, "quote_item_id": 11}, {"item_id": 2}, {"item_id": 3, "quote_item_id": 99}]),
        ([cart_line(10, 1, "1"), cart_line(11, 1, "1"), cart_line(30, 3, "2.5"), cart_line(40, 4, "7")], [{"item_id": 2}]),
        ([cart_line(41, 4, "-1")], [{"item_id": 4, "quote_item_id": 20}]),
    ]
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    seen = ([], [])
    for n, batch in enumerate(arrivals):
        for table, rows, so_far in zip((QUOTES, ORDERS), batch, seen, strict=True):
            frame(spark, table, rows).write.parquet(os.path.join(scratch, table, f"b{n}"))
            so_far.extend(rows)
        result = run_cart_tracking(spark, *[os.path.join(scratch, t, "*") for t in (QUOTES, ORDERS)], out, checkpoint)
        expected = abandoned_carts(frame(spark, QUOTES, seen[0]), frame(spark, ORDERS, seen[1]))
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted((r.quote_id, r.lines, str(r.value)) for r in published_carts(spark, out).collect()) == [(3, 1, "2.5000"), (4, 2, "6.0000")]
    assert current_carts(spark, os.path.join(scratch, "nothing")).count() == 0
