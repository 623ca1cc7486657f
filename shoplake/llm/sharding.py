"""Shards by rendezvous hashing: a record's key alone decides where it goes.

Every shard scores every key, ``-weight / ln(u)`` with ``u`` a uniform number
hashed from key and shard, and the highest score wins. Shards receive rows in
proportion to their weights. One more shard only wins rows for itself: no row
moves between the old ones.

Rows with a NULL key share one shard, as do all rows of one key. Equal rows
are kept and get slots of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins the column ``key``; ``weights`` has one positive weight for each shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    listed = ", ".join(f"{float(w)!r}D" for w in weights)
    uniform = f"(shiftrightunsigned(xxhash64(`{key}`, shard), 11) + 0.5D) / {float(1 << 53)!r}D"
    scores = f"transform(array({listed}), (weight, shard) -> struct(-weight / ln({uniform}) AS score, shard AS shard))"
    return F.expr(f"array_max({scores}).shard")


def number_slots(rows: DataFrame, shard: str, slot: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps within each shard.

    Rows are numbered inside each partition of the input and shifted by the
    counts of the partitions before it, so no task ever holds a whole shard.
    ``rows`` is computed once before, as the numbers hang on its partitions.
    """
    placed = materialize(rows).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    counts = placed.groupBy("_part", shard).agg(F.count("*").alias("_n"))
    before = counts.selectExpr(
        "_part",
        f"`{shard}`",
        f"coalesce(sum(_n) OVER (PARTITION BY `{shard}` ORDER BY _part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before",
    )
    inside = placed.selectExpr("*", f"row_number() OVER (PARTITION BY _part, `{shard}` ORDER BY _at) - 1 AS _inside")
    numbered = inside.join(before, ["_part", shard])
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias(slot))


def assign_shards(documents: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes: ``key``, its size and checksum, ``shard`` and ``slot``.

    ``grown_shard`` is the shard it would have if one more of average weight
    were added. The size is the text's UTF-8 bytes plus 16; a NULL text counts
    as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = documents.select(
        F.col(key),
        (F.octet_length(content) + 16).cast("bigint").alias("size"),
        F.crc32(content).alias("text_crc32"),
        shard_of(key, weights).cast("int").alias("shard"),
        shard_of(key, grown).cast("int").alias("grown_shard"),
    )
    return number_slots(rows, "shard", "slot")


def write_shards(documents: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id") -> None:
    """Write all columns of ``documents`` to the new folder ``path``, one subfolder ``shard=N`` for each shard."""
    documents.withColumn("shard", shard_of(key, weights)).write.partitionBy("shard").parquet(path)
