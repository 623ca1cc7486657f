"""Keep the list of abandoned carts current while cart lines and order lines stream in.

A cart is abandoned as long as no order line names any of its lines. Both line
tables arrive as Parquet files appended to their folders, in any order and any
batches: an order line may come before the cart line it names. The stream keeps one
state for each cart line, shared by both sources: the line's quote, value and last
change, and whether an order line named it. Repeats of a line don't change it.

Each micro-batch writes the states it changed to
``<output>/changes/batch_id=<n>/attempt=<id>``. A batch that is replayed after a
restart writes the same states again, and readers take the latest state of each line, so
nothing is lost or counted twice. After a run the list is published as a table
(``shoplake.sources.publication``), which readers see whole. On large inputs
configure the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources.publication import latest_version, publish_version
from shoplake.sources.tables import read_written, schema_of

STATE = "line_id BIGINT, quote_id BIGINT, value DECIMAL(12, 4), changed TIMESTAMP_NTZ, ordered BOOLEAN"
RESULT = "abandoned_carts"


def _events(quote_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cart lines, and the cart lines that order lines name, as partial states of one line each."""
    carts = quote_lines.selectExpr("item_id AS line_id", "quote_id", "base_row_total AS value", "updated_at AS changed", "false AS ordered")
    named = order_lines.where("quote_item_id IS NOT NULL").selectExpr(
        "quote_item_id AS line_id", "CAST(NULL AS BIGINT) AS quote_id", "CAST(NULL AS DECIMAL(12, 4)) AS value", "CAST(NULL AS TIMESTAMP_NTZ) AS changed", "true AS ordered"
    )
    return carts.unionByName(named)


def _line_states(events: DataFrame) -> DataFrame:
    merged = [F.max(c).alias(c) for c in ("quote_id", "value", "changed")]
    return events.groupBy("line_id").agg(*merged, F.bool_or("ordered").alias("ordered"))


def _abandoned(states: DataFrame) -> DataFrame:
    carts = states.where("quote_id IS NOT NULL").groupBy("quote_id")
    return (
        carts.agg(
            F.count("*").alias("lines"), F.sum("value").cast("decimal(22, 4)").alias("value"), F.max("changed").alias("last_change"), F.bool_or("ordered").alias("_ordered")
        )
        .where("NOT _ordered")
        .drop("_ordered")
    )


def abandoned_carts(quote_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Carts that no order line came from, over whole tables: ``quote_id``, ``lines``, ``value`` and ``last_change``."""
    return _abandoned(_line_states(_events(quote_lines, order_lines)))


def start_cart_tracking(
    spark: SparkSession, quote_dir: str, order_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all present files are processed."""
    quotes, orders = (
        spark.readStream.schema(schema_of(table)).parquet(folder)
        for table, folder in (("sales_flat_quote_item", quote_dir), ("sales_flat_order_item", order_dir))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/changes/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = _line_states(_events(quotes, orders)).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(write_batch).start()


def current_carts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Abandoned carts as of the last processed batch."""
    changes = read_written(spark, f"{output_dir.rstrip('/')}/changes", f"{STATE}, batch_id BIGINT, attempt STRING")
    latest = changes.groupBy("line_id").agg(F.max_by(F.struct("quote_id", "value", "changed", "ordered"), "batch_id").alias("state"))
    return _abandoned(latest.select("line_id", "state.*"))


def run_cart_tracking(spark: SparkSession, quote_dir: str, order_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every file now in both folders, publish the list of abandoned carts and return it."""
    start_cart_tracking(spark, quote_dir, order_dir, output_dir, checkpoint_dir).awaitTermination()
    publish_version(spark, {RESULT: current_carts(spark, output_dir)}, f"{output_dir.rstrip('/')}/lists")
    return published_carts(spark, output_dir)


def published_carts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published list of abandoned carts."""
    version = latest_version(spark, f"{output_dir.rstrip('/')}/lists")
    return spark.read.parquet(f"{version}/{RESULT}.parquet")
