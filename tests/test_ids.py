import random

from pyspark.sql import functions as F

from shoplake.operators.ids import assign_ids


def test_ids_are_consecutive_ranks_across_blocks(spark):
    rng = random.Random(3)
    keys = rng.sample(range(1, 5000), 300)
    rows = [(k, k % 3 != 0, k % 2 == 0) for k in keys]
    df = spark.createDataFrame(rows, "k BIGINT, a BOOLEAN, b BOOLEAN")
    out = assign_ids(df, "k", {"id_a": (F.col("a"), F.lit(100)), "id_b": (F.col("b"), F.lit(7))}, width=4)
    got = {r.k: (r.id_a, r.id_b) for r in out.collect()}
    a_sorted = sorted(k for k, a, _ in rows if a)
    b_sorted = sorted(k for k, _, b in rows if b)
    for k, a, b in rows:
        assert got[k][0] == (100 + a_sorted.index(k) + 1 if a else None)
        assert got[k][1] == (7 + b_sorted.index(k) + 1 if b else None)


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(k,) for k in range(0, 2000, 7)], "k BIGINT")
    one = assign_ids(df.repartition(1), "k", {"i": (F.lit(True), F.lit(0))}, width=16)
    many = assign_ids(df.repartition(13), "k", {"i": (F.lit(True), F.lit(0))}, width=16)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
