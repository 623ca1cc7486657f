"""Changes between runs of a keyed result (rows made up for the test)."""

import os
from collections import Counter

from shoplake.sources.change_feed import publish_changes, read_changes
from shoplake.sources.publication import latest_version

SCHEMA = "id int, a string, b string"


def test_only_changes_are_sent_and_a_stopped_run_loses_none(spark, scratch):
    root = os.path.join(scratch, "feed")
    send = lambda rows: Counter(map(tuple, read_changes(spark, publish_changes(spark, spark.createDataFrame(rows, SCHEMA), "id", root)).collect()))
    first = [(1, "x", None), (1, "x", None), (2, "x", "y"), (3, None, "n"), (4, "gone", None), (5, "p", "q"), (5, "r", "s")]
    assert send(first) == Counter(("added", *row) for row in first)
    # A repeat fewer, a value in another column, order alone, a removed key and a new one.
    second = [(5, "r", "s"), (5, "p", "q"), (1, "x", None), (2, "x", "y"), (3, "n", None), (6, "new", "")]
    done = latest_version(spark, root)
    spark.createDataFrame(second, SCHEMA).write.parquet(os.path.join(root, "version-stopped", "state.parquet"))
    assert latest_version(spark, root) == done
    assert send(second) == Counter([("changed", 1, "x", None), ("changed", 3, "n", None), ("removed", 4, None, None), ("added", 6, "new", "")])
    assert not send(second)
