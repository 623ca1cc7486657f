"""The splitting left join returns what a plain left join returns (rows made up for the test)."""

from collections import Counter

from pyspark.sql import functions as F
from rows import TS, tables, value

from shoplake.operators import feed, joins


def test_matches_plain_left_join_with_hot_and_missing_keys(spark):
    left = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (None, 1, "d")], "k BIGINT, s INT, name STRING")
    # Key 1 is hot, key 2 has only a NULL-valued row, key 3 has no rows, key 9 has no left row.
    right = spark.createDataFrame([(1, 1, i) for i in range(500)] + [(2, 1, None), (9, 1, 7), (1, 2, 3)], "k BIGINT, s INT, v INT")
    got = joins.split_left_join(left, right, ["k", "s"], hot_rows=100)
    want = left.join(right, ["k", "s"], "left")
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_hot_product_of_the_feed_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins.split_left_join, "__defaults__", (100,))
    t = tables(
        spark,
        catalog_product_entity=[{"entity_id": i, "sku": str(i), "created_at": TS} for i in (1, 2)],
        catalog_product_entity_int=[value(i, a, 0, v) for i in (1, 2) for a, v in ((96, 1), (102, 4))],
        core_url_rewrite=[
            {"url_rewrite_id": i, "store_id": 1, "request_path": f"p{i}", "is_system": 1, "product_id": 1} for i in range(3000)
        ],
        cataloginventory_stock_item=[{"item_id": i, "product_id": 1, "is_in_stock": 1} for i in range(2)],
    )
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for sort in (False, True):
            rows = feed.product_feed(t, sort=sort).groupBy("entity_id", F.spark_partition_id().alias("task")).count().collect()
            assert sum(r["count"] for r in rows if r.entity_id == 1) == 6000
            assert sum(r["count"] for r in rows if r.entity_id == 2) == 1
            assert sum(r.entity_id == 1 for r in rows) >= 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
