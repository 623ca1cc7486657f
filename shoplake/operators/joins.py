"""Left joins that keep every match and still spread a hot key over several tasks.

The feed attaches rewrite, price and stock rows with left joins that keep every
match, so one product can hold a large share of a table. Repeated rows are first
counted (``count_copies``), which collapses them before any shuffle. What is
left of a hot key are different rows: ``split_left_join`` deals them into parts
by their values and repeats the key's left rows once for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize

#: A key with more than this share of the rows is split, so there are fewer than 1 / HOT_SHARE such keys.
HOT_SHARE = 0.001
#: Keys with fewer rows are never split: one task joins them easily.
HOT_ROWS = 100_000


def count_copies(rows: DataFrame, copies: str) -> DataFrame:
    """Each different row once, with the number of its copies in the column ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(copies))


def copies_of(*columns: str) -> Column:
    """How many joined rows one row stands for, given its counts; a count without a match is NULL and stands for one."""
    total = F.lit(1).cast("bigint")
    for column in columns:
        total = total * F.coalesce(F.col(column), F.lit(1))
    return total


def hot_keys(rows: DataFrame, on: Sequence[str], hot_rows: int, source: DataFrame | None = None) -> DataFrame | None:
    """Keys to split and their number of ``_parts``, as a broadcast list of fewer than ``1 / HOT_SHARE`` rows; None without any."""
    if (source or rows).count() <= hot_rows:
        return None
    total = rows.count()
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max(hot_rows, total * HOT_SHARE))
    hot = materialize(counts.select(*on, F.ceil(F.col("_rows") / (total * HOT_SHARE)).cast("int").alias("_parts")))
    return None if hot.isEmpty() else F.broadcast(hot)


def split_left_join(left: DataFrame, right: DataFrame, on: Sequence[str], hot_rows: int = HOT_ROWS, *, source: DataFrame | None = None) -> DataFrame:
    """``left.join(right, on, "left")`` with the rows of a hot key dealt to several tasks.

    ``right`` should hold different rows (see ``count_copies``), as equal rows
    go to the same part. Hot keys are looked for once, in a job of its own; without
    any, this is a plain join. ``source`` may name the rows that ``right`` was
    counted from, which are counted faster.
    """
    on = list(on)
    hot = hot_keys(right, on, hot_rows, source)
    if hot is None:
        return left.join(right, on, "left")
    values = [c for c in right.columns if c not in on]
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = right.join(hot, on, "left").select(
        *right.columns, F.pmod(F.xxhash64(*values), parts).cast("int").alias("_part"), F.lit(True).alias("_matched")
    )
    repeated = left.join(hot, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    joined = repeated.join(dealt, [*on, "_part"], "left")
    # A hot key has matches, so its left rows that met an empty part are no rows of the join.
    return joined.where("_matched OR _parts IS NULL").select(*left.columns, *values)
