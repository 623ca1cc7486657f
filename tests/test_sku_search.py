"""SKU suggestions against the edit distance of every pair (SKUs made up for the test)."""

import random
import re
from functools import cache

from pyspark.sql import functions as F

from shoplake.operators.sku_search import suggest_skus


@cache
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


def test_suggestions_equal_comparing_every_pair(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abÄ-😀1") for _ in range(n))
    catalog = {word(rng.randrange(9)) for _ in range(120)} | {"", "AB-1 ", "ab-1", "Red Mug", "x" * 70}
    lines = {word(rng.randrange(9)) for _ in range(120)} | {"aB-1  ", "Rde Mug", "dRed Mugs", "unlike anything", "a", "x" * 68, "yy" + "x" * 69}
    fold = lambda s: s.rstrip(" ").lower()
    expected = []
    for sku in lines - catalog:
        distances = {c: edits(fold(sku), fold(c)) for c in catalog if abs(len(fold(sku)) - len(fold(c))) <= 2}
        least = min(distances.values(), default=3)
        expected += [(sku, c, d) for c, d in distances.items() if d == least <= 2] or [(sku, None, None)]
    table = lambda skus: spark.createDataFrame([(s,) for s in [*sorted(skus), None]], "sku string")
    found = suggest_skus(table(lines).union(table(lines)), table(catalog))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert {d for *_, d in expected} == {0, 1, 2, None}


def test_lists_of_shortened_skus_are_never_broadcast(spark):
    # Made-up SKUs, so few that Spark would broadcast either list.
    table = lambda *skus: spark.createDataFrame([(s,) for s in skus], "sku string")
    found = suggest_skus(table("MUG-1O", "MUG-2"), table("MUG-10", "MUG-2"))
    assert [tuple(r) for r in found.collect()] == [("MUG-1O", "MUG-10", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin [left#" in plan and "BroadcastHashJoin [left#" not in plan


def test_catalog_lists_hold_numbers_and_lines_are_read_once(spark):
    # Made-up SKUs.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = lambda *skus: spark.createDataFrame([(s,) for s in skus], "sku string")
    found = suggest_skus(table("MUG-1O", "MUG-1O", "CUP", None).mapInArrow(counted, "sku string"), table("MUG-10", "mug-10 ", None))
    assert sorted(map(str, map(tuple, found.collect()))) == ["('CUP', None, None)", "('MUG-1O', 'MUG-10', 1)", "('MUG-1O', 'mug-10 ', 1)"]
    assert read.value == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\[number#\d+\], false, \[left#\d+\]", plan) and not re.search(r"\[name#\d+\], false, \[left#\d+\]", plan)


def test_catalog_skus_with_the_same_hash_are_told_apart(spark):
    skus = spark.range(300_000).selectExpr("concat('mug-', id) AS sku")
    first, second = skus.groupBy(F.hash("sku")).agg(F.min("sku"), F.max("sku"), F.count("*").alias("n")).where("n > 1").first()[1:3]
    table = lambda *skus: spark.createDataFrame([(s,) for s in skus], "sku string")
    assert [tuple(r) for r in suggest_skus(table(f"{first}x"), table(first, second)).collect()] == [(f"{first}x", first, 1)]
