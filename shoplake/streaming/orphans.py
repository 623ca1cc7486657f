"""Keep the set of orphan order lines current while order lines stream in.

Order lines arrive as Parquet files appended to a source folder, in any order
and any batches, with exact repeats and late rows. The stream keeps one
aggregate per (order, SKU) in the state store: lowest and highest
``item_id``, whether every line is configurable, and the line's
``quote_item_id``. A group is an orphan when its lowest and highest
``item_id`` coincide (one distinct line, however often repeated) and that line
is configurable, so a repeat never changes the answer and a later line with
the same SKU ends the orphan.

Each micro-batch writes the groups it changed to
``<output>/changes/batch_id=<n>/attempt=<id>``. A replayed batch (after a
restart) writes a second attempt with the same content; readers use one
attempt per batch, so nothing is counted twice. The current orphans are the
latest change of each group that passes the test. The state store grows with
the number of (order, SKU) groups; on large inputs configure the RocksDB state
store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from shoplake.config import CONFIGURABLE
from shoplake.sources.tables import schema_of

ORDERS = "sales_flat_order_item"


def _group_states(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("sku").isNotNull())
        .groupBy("order_id", "sku")
        .agg(
            F.min("item_id").alias("item_id"),
            F.max("item_id").alias("last_item_id"),
            F.bool_and(F.coalesce(F.col("product_type") == F.lit(CONFIGURABLE), F.lit(False))).alias("configurable"),
            F.max("quote_item_id").alias("quote_item_id"),
        )
    )


def start_orphan_tracking(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all present files are processed."""
    reader = spark.readStream.schema(schema_of(ORDERS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    states = _group_states(reader.parquet(source_dir))
    changes = f"{output_dir.rstrip('/')}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{changes}/batch_id={batch_id}/attempt={attempt}")

    writer = (
        states.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


_CHANGE_SCHEMA = (
    "order_id BIGINT, sku STRING, item_id BIGINT, last_item_id BIGINT, configurable BOOLEAN, "
    "quote_item_id BIGINT, batch_id BIGINT, attempt STRING"
)
_STATE_COLUMNS = ("item_id", "last_item_id", "configurable", "quote_item_id", "batch_id")
_SNAPSHOT_SCHEMA = (
    "order_id BIGINT, sku STRING, item_id BIGINT, last_item_id BIGINT, configurable BOOLEAN, "
    "quote_item_id BIGINT, batch_id BIGINT"
)


def _latest_snapshot(spark: SparkSession, output_dir: str) -> tuple[int, str] | None:
    """(last batch id, folder) of the newest committed snapshot, if any."""
    try:
        markers = spark.read.schema("upto BIGINT, path STRING").json(f"{output_dir.rstrip('/')}/snapshots/_commits/*")
        row = markers.orderBy(F.col("upto").desc(), F.col("path")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (int(row.upto), row.path) if row is not None else None


def _group_states_now(spark: SparkSession, output_dir: str, finished_only: bool = False) -> DataFrame | None:
    """Latest state of every (order, SKU) group: newest snapshot plus the changes after it.

    With ``finished_only``, the newest batch is left out: its files may still be
    appearing, while every earlier batch was complete before it began.
    """
    base = output_dir.rstrip("/")
    snapshot = _latest_snapshot(spark, base)
    try:
        changes = spark.read.schema(_CHANGE_SCHEMA).parquet(f"{base}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        changes = None
    parts = []
    if changes is not None:
        if snapshot is not None:
            changes = changes.where(F.col("batch_id") > F.lit(snapshot[0]))
        if finished_only:
            newest = changes.agg(F.max("batch_id")).first()[0]
            changes = changes.where(F.col("batch_id") < F.lit(newest))
        # A replayed batch writes its rows again, and the first attempt may have stopped half-way.
        # All attempts are read: repeated rows do not change the latest state.
        parts.append(changes.drop("attempt"))
    if snapshot is not None:
        parts.append(spark.read.schema(_SNAPSHOT_SCHEMA).parquet(snapshot[1]))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy("order_id", "sku").agg(F.max_by(F.struct(*_STATE_COLUMNS), "batch_id").alias("s"))
    return latest.select("order_id", "sku", *[F.col(f"s.{c}").alias(c) for c in _STATE_COLUMNS])


def current_orphans(spark: SparkSession, output_dir: str) -> DataFrame:
    """Orphan order lines as of the last processed batch."""
    states = _group_states_now(spark, output_dir)
    if states is None:
        return spark.createDataFrame([], "item_id BIGINT, order_id BIGINT, quote_item_id BIGINT, sku STRING")
    return states.where((F.col("item_id") == F.col("last_item_id")) & F.col("configurable")).select(
        "item_id", "order_id", "quote_item_id", "sku"
    )


def compact_changes(spark: SparkSession, output_dir: str) -> int | None:
    """Write the latest state of every group as a snapshot; return the last batch it covers.

    Readers then combine the newest committed snapshot with only the changes of
    later batches, so reading stays proportional to the number of groups
    rather than to the stream's whole history. The snapshot is written under
    ``<output>/snapshots/`` and becomes visible through a marker written
    last; nothing is deleted. Run it while the stream is running or stopped:
    the newest batch, which may be incomplete, and all later ones are read as
    changes.
    """
    states = _group_states_now(spark, output_dir, finished_only=True)
    if states is None:
        return None
    base = output_dir.rstrip("/")
    path = f"{base}/snapshots/data/{uuid.uuid4().hex}"
    states.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(path)
    upto = stored.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    marker = spark.createDataFrame([(int(upto), path)], "upto BIGINT, path STRING")
    marker.coalesce(1).write.mode("errorifexists").json(f"{base}/snapshots/_commits/{uuid.uuid4().hex}")
    return int(upto)


def run_orphan_tracking(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Process every file now in ``source_dir`` and return the current orphans."""
    query = start_orphan_tracking(spark, source_dir, output_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    return current_orphans(spark, output_dir)
