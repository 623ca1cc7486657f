"""Properties of the jobs: stable ids, idempotent maintenance, feed keys, bounded single-task steps.

The shop rows built here are made up for the test.
"""

import os
from collections import Counter

from conftest import data_root
from pyspark.sql import functions as F
from rows import EAV, TS, tables, value

from shoplake.operators import feed
from shoplake.operators import maintenance as mt
from shoplake.plans import lines
from shoplake.sources.tables import read_table, schema_of


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_new_ids_are_unique_consecutive_and_above_existing(spark):
    folder = os.path.join(data_root(), "sf0.01")
    audit = lines.repair_line_items(spark, folder)
    for column, table in (("new_quote_item_id", "sales_flat_quote_item"), ("new_order_item_id", "sales_flat_order_item")):
        ids = [r[0] for r in audit.where(F.col(column).isNotNull()).select(column).collect()]
        top = read_table(spark, folder, table).agg(F.max("item_id")).first()[0]
        assert ids, column
        assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_repair_does_not_depend_on_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.01")
    base = _rows(lines.repair_line_items(spark, folder))
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        other = _rows(lines.repair_line_items(spark, folder))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert other == base


def test_reset_twice_equals_reset_once(spark):
    stores = spark.createDataFrame(
        [(7, "ADMIN", None, None, None), (1, "default", None, None, None)], schema_of("core_store")
    ).select("store_id", "code")
    once = mt.reset_reserved_ids({"core_store": stores})
    twice = mt.reset_reserved_ids(once)
    assert _rows(twice["core_store"]) == _rows(once["core_store"]) == Counter({(0, "ADMIN"): 1, (1, "default"): 1})


def test_purge_of_emptied_tables_removes_nothing(spark):
    logs = {name: spark.range(i + 2).withColumn("note", F.lit("x")) for i, name in enumerate(mt.LOG_TABLES)}
    emptied = mt.emptied(logs)
    again = {r.table_name: r.rows_removed for r in mt.purge_counts(emptied).collect()}
    assert set(again) == set(mt.LOG_TABLES)
    assert set(again.values()) == {0}
    assert all(emptied[name].schema == logs[name].schema for name in mt.LOG_TABLES)


def test_feed_has_one_row_per_product_when_parts_are_unique(spark):
    products = [{"entity_id": i, "sku": f"S{i}", "created_at": TS} for i in (1, 2, 3)]
    ints = [value(i, 96, 0, 1) for i in (1, 2, 3)] + [value(i, 102, 0, 4) for i in (1, 2, 3)]
    t = tables(
        spark,
        catalog_product_entity=products,
        eav_attribute=EAV,
        catalog_product_entity_int=ints,
        catalog_product_entity_varchar=[value(i, 71, 0, f"name {i}") for i in (1, 2, 3)],
        core_url_rewrite=[
            {"url_rewrite_id": 10 + i, "store_id": 1, "is_system": 1, "product_id": i, "request_path": f"p{i}.html"}
            for i in (1, 2, 3)
        ],
        catalog_product_index_price=[
            {"entity_id": i, "customer_group_id": 1, "website_id": 1, "final_price": "9.9900"} for i in (1, 2, 3)
        ],
        cataloginventory_stock_item=[{"item_id": 20 + i, "product_id": i, "is_in_stock": 1} for i in (1, 2, 3)],
    )
    ids = [r.entity_id for r in feed.product_feed(t).collect()]
    assert sorted(ids) == [1, 2, 3]


def test_single_partition_steps_only_see_bounded_aggregates(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for job in (lines.repair_line_items, lines.quote_children, lines.order_children):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString().split("\n")
        found = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
        assert found, job.__name__
        for i in found:
            below = plan[i + 1]
            assert "HashAggregate(keys=[_super" in below or "HashAggregate(keys=[], functions=[partial_" in below, below


def test_feed_keeps_every_combination_for_a_hot_product(spark):
    products = [{"entity_id": i, "sku": f"S{i}", "created_at": TS} for i in (1, 2)]
    ints = [value(i, 96, 0, 1) for i in (1, 2)] + [value(i, 102, 0, 4) for i in (1, 2)]
    rewrites = [
        {"url_rewrite_id": 100 + k, "store_id": 1, "is_system": 1, "product_id": 1, "request_path": f"p1-{k}.html"}
        for k in range(50)
    ]
    t = tables(
        spark,
        catalog_product_entity=products,
        eav_attribute=EAV,
        catalog_product_entity_int=ints,
        core_url_rewrite=rewrites,
        cataloginventory_stock_item=[{"item_id": 20 + k, "product_id": 1, "is_in_stock": k} for k in (0, 1)],
    )
    rows = feed.product_feed(t).collect()
    per_product = Counter(r.entity_id for r in rows)
    assert per_product == Counter({1: 100, 2: 1})
    lone = [r for r in rows if r.entity_id == 2][0]
    assert lone.full_url is None and lone.availability == "False"
