"""Connected components of a graph given as a table of edges.

Alternating star operations: each node's neighbours are linked to the smallest
of them, first the larger neighbours, then the smaller ones, until nothing
changes. That takes few steps even for long chains, and the number of edges
never grows. Every step is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge that is not the smallest itself."""
    links = materialize(
        edges.where(f"`{a}` != `{b}`").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    before = None
    while True:
        now = links.select(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if now == before or not now[0]:
            return links.select("node", F.col("to").alias("component"))
        before = now
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("_least"))
        larger = (
            both.where("to > node")
            .join(least, "node")
            .select(F.col("to").alias("node"), F.least("_least", "node").alias("to"))
            .distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("to").alias("_least"))
        smaller = larger.join(smallest, "node").where("to != _least").select(F.col("to").alias("node"), F.col("_least").alias("to"))
        links = materialize(smaller.unionByName(smallest.withColumnRenamed("_least", "to")).distinct())
