"""Send only what changed in a keyed result since the last run.

A key may have several rows, such as a product with two page URLs. Its rows are
reduced to a fingerprint: their number and two sums of row hashes, which don't depend on
the order. A run compares the fingerprints with those of the last run and publishes the
rows of changed keys together with the new fingerprints (``shoplake.sources.publication``),
so a run that stops before leaves the comparison where it was, and no change is lost.
The last result itself needn't be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.publication import latest_version, publish_version
from shoplake.sources.scratch import materialize

CHANGES, STATE = "changes", "state"
ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """One row for each key: ``_rows``, how many it has, and ``_first`` and ``_second``, two sums over their hashes."""
    # Hashing skips NULLs, so each column's NULL flag is hashed as well.
    values = [part for c in rows.columns for part in (F.col(c), F.col(c).isNull())]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20, 0)"))
    return rows.groupBy(key).agg(F.count("*").alias("_rows"), total(1).alias("_first"), total(2).alias("_second"))


def changed_rows(rows: DataFrame, state: DataFrame, last: DataFrame, key: str) -> DataFrame:
    """All rows of keys that are new or changed, and one row for each key that is gone, with ``change`` first.

    ``state`` and ``last`` are the fingerprints of now and of the last run. Rows of
    removed keys are NULL but for the key. Keys aren't NULL.
    """
    before = last.select(F.col(key), *[F.col(c).alias(f"_last{c}") for c in ("_rows", "_first", "_second")])
    same = (F.col("_rows") == F.col("_last_rows")) & (F.col("_first") == F.col("_last_first")) & (F.col("_second") == F.col("_last_second"))
    change = F.when(F.col("_last_rows").isNull(), ADDED).when(F.col("_rows").isNull(), REMOVED).when(~same, CHANGED)
    found = state.join(before, key, "full").select(key, change.alias("change")).where("change IS NOT NULL")
    left = found.where(F.col("change") == REMOVED)
    gone = left.select("change", *[F.col(c) if c == key else F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
    sent = rows.join(found.where(F.col("change") != REMOVED), key).select("change", *rows.columns)
    return sent.unionByName(gone)


def publish_changes(spark: SparkSession, rows: DataFrame, key: str, root: str) -> str:
    """Publish what changed in ``rows`` since the last run under ``root``; return the folder of the new version.

    It holds ``changes.parquet`` (see ``changed_rows``) and ``state.parquet``. The first run sends everything.
    """
    rows = materialize(rows)
    state = materialize(fingerprints(rows, key))
    version = latest_version(spark, root)
    last = spark.read.parquet(f"{version}/{STATE}.parquet") if version else state.where("false")
    return publish_version(spark, {CHANGES: changed_rows(rows, state, last, key), STATE: state}, root)


def read_changes(spark: SparkSession, version: str) -> DataFrame:
    """The changes that a run published."""
    return spark.read.parquet(f"{version}/{CHANGES}.parquet")
