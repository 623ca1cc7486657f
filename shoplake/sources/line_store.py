"""Line tables extended by published repair runs, with a log of what was added and taken back.

The cart and order line tables are large and are never rewritten. A repair
run writes its new child lines and its audit into its own folder under a
repairs root, then writes a commit marker as its last step:

    <root>/run-<id>/audit/                    the audit table
    <root>/run-<id>/sales_flat_quote_item/    new child cart lines
    <root>/run-<id>/sales_flat_order_item/    new child order lines
    <root>/run-<id>/_commit/                  one-row marker, written last
    <root>/run-<id>/_withdrawn/               one-row marker of a run taken back

A line table as the shop sees it is the base table plus the child lines of
every committed run that wasn't withdrawn. One marker covers both tables, so they
change together or not at all, and a run stopped before its marker is
invisible: rerunning it recomputes the same children from the same committed
state. Markers are ordinary Spark writes, so they appear only when their job
commits. They are numbered, and the tables can be read as of any version. The ids
of withdrawn lines aren't given out again. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.operators.lines import DOCUMENT, ORDER, QUOTE
from shoplake.operators.repair import RepairOptions, order_children, quote_children, repair_audit, select_orders
from shoplake.sources.tables import ShopTables, read_table, schema_of

QUOTES = "sales_flat_quote_item"
ORDERS = "sales_flat_order_item"
AUDIT = "audit"
COMMIT = "_commit"
WITHDRAWN = "_withdrawn"
PUBLISH = "publish"
WITHDRAW = "withdraw"


def history(spark: SparkSession, repairs_root: str) -> DataFrame:
    """What happened under ``repairs_root``: one row for each published or withdrawn run.

    Columns: ``version`` (from 1), ``action`` (``publish`` or ``withdraw``),
    ``run``, ``path`` and ``created``. Reads the small marker rows only.
    """
    schema = "version BIGINT, action STRING, run STRING, path STRING, created STRING"
    try:
        return spark.read.schema(schema).json(f"{repairs_root}/*/{{{COMMIT},{WITHDRAWN}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_runs(
    spark: SparkSession, repairs_root: str, as_of: int | None = None, withdrawn: bool = False
) -> list[str]:
    """Folders of the runs in force, oldest first: now, or as of a version of the ``history``.

    With ``withdrawn``, runs that were taken back are listed too.
    """
    events = history(spark, repairs_root)
    if as_of is not None:
        events = events.where(F.col("version") <= as_of)
    runs = events.groupBy("path").agg(F.min("version").alias("version"), F.bool_or(F.col("action") == WITHDRAW).alias("gone"))
    return [r.path for r in runs.orderBy("version").collect() if withdrawn or not r.gone]


def _mark(spark: SparkSession, repairs_root: str, path: str, action: str) -> None:
    """Write the next event of the history into the folder of its run."""
    last = history(spark, repairs_root).agg(F.max("version")).first()[0] or 0
    row = (last + 1, action, path.rsplit("/", 1)[-1], path, datetime.now(timezone.utc).isoformat())
    marker = spark.createDataFrame([row], "version BIGINT, action STRING, run STRING, path STRING, created STRING")
    folder = COMMIT if action == PUBLISH else WITHDRAWN
    marker.coalesce(1).write.mode("errorifexists").json(f"{path}/{folder}")


def withdraw_run(spark: SparkSession, repairs_root: str, path: str) -> bool:
    """Take the children of one published run back out of both line tables; False if they were out already.

    The run's files stay, so the tables can still be read as of an earlier version.
    """
    if path in committed_runs(spark, repairs_root):
        _mark(spark, repairs_root, path, WITHDRAW)
        return True
    if path in committed_runs(spark, repairs_root, withdrawn=True):
        return False
    raise ValueError(f"no published run at {path}")


def _run_lines(spark: SparkSession, runs: list[str], table: str) -> DataFrame:
    """Child lines that the listed runs added to a line table: one scan, however many runs there are."""
    if not runs:
        return spark.createDataFrame([], schema_of(table))
    return spark.read.schema(schema_of(table)).parquet(*[f"{run}/{table}" for run in runs])


def added_children(spark: SparkSession, repairs_root: str) -> DataFrame:
    """Every child line that any run ever added, with the run's number and whether it was withdrawn.

    Columns: ``side`` (``quote`` or ``order``), ``item_id``, ``parent_item_id``,
    ``document_id`` (its quote or order), ``run`` (1 for the first one published) and ``withdrawn``.
    """
    runs = committed_runs(spark, repairs_root, withdrawn=True)
    in_force = set(committed_runs(spark, repairs_root))
    out = None
    for side, table in ((QUOTE, QUOTES), (ORDER, ORDERS)):
        for number, path in enumerate(runs, 1):
            added = _run_lines(spark, [path], table).select(
                F.lit(side).alias("side"),
                "item_id",
                "parent_item_id",
                F.col(DOCUMENT[side]).alias("document_id"),
                F.lit(number).alias("run"),
                F.lit(path not in in_force).alias("withdrawn"),
            )
            out = added if out is None else out.unionByName(added)
    schema = "side string, item_id bigint, parent_item_id bigint, document_id bigint, run int, withdrawn boolean"
    return spark.createDataFrame([], schema) if out is None else out


def line_tables(
    spark: SparkSession, tables_dir: str, repairs_root: str | None = None, as_of: int | None = None
) -> ShopTables:
    """Shop tables whose two line tables include the children of the repair runs in force.

    With a ``repairs_root`` the line tables keep every column they are stored
    with; columns that the shop's schema does not name are NULL in the children.
    ``as_of`` reads the tables as they were at that version of the ``history``.
    """
    t = ShopTables(spark, tables_dir)
    if not repairs_root:
        return t
    runs = committed_runs(spark, repairs_root, as_of)
    for table in (QUOTES, ORDERS):
        lines = read_table(spark, tables_dir, table, all_columns=True)
        if runs:
            lines = lines.unionByName(_run_lines(spark, runs, table), allowMissingColumns=True)
        t = t.with_table(table, lines)
    return t


def repair_cases(
    spark: SparkSession,
    tables_dir: str,
    repairs_root: str | None = None,
    options: RepairOptions = RepairOptions(),
    order_numbers: Sequence[int | str] | DataFrame | None = None,
    orders: DataFrame | None = None,
    settled: bool = True,
) -> DataFrame:
    """The repair audit of the line tables, on top of the repairs published under ``repairs_root``.

    ``order_numbers`` names the orders to repair by their customer-facing
    numbers (see ``select_orders``), ``orders`` by a column ``order_id``; by
    default all orders are repaired. An order that was repaired before keeps its
    quote. Without ``settled`` its quote is looked up again from the orphans it
    still has, so orders put together from several quotes are repaired one quote at a time.
    """
    t, base = line_tables(spark, tables_dir, repairs_root), ShopTables(spark, tables_dir)
    if order_numbers is not None:
        orders = select_orders(t["sales_flat_order"], order_numbers)
    withdrawn = sorted(set(committed_runs(spark, repairs_root, withdrawn=True)) - set(committed_runs(spark, repairs_root))) if repairs_root else []
    return repair_audit(
        t[QUOTES],
        t[ORDERS],
        t["catalog_product_entity"],
        t["catalog_product_entity_varchar"],
        options,
        orders=orders,
        stored=(base[QUOTES], base[ORDERS]) if repairs_root and settled else None,
        retired=(_run_lines(spark, withdrawn, QUOTES), _run_lines(spark, withdrawn, ORDERS)) if withdrawn else None,
    )


@dataclass(frozen=True)
class RepairRun:
    """Where a published run lives and what it added."""

    path: str
    quote_children: int
    order_children: int
    audit_rows: int


def publish_repair(
    spark: SparkSession,
    tables_dir: str,
    repairs_root: str,
    options: RepairOptions = RepairOptions(),
    order_numbers: Sequence[int | str] | DataFrame | None = None,
    orders: DataFrame | None = None,
    settled: bool = True,
) -> RepairRun:
    """Repair all orders, or those chosen (see ``repair_cases``), and publish the new child lines of both tables together.

    The audit is written first and read back, so the rest of the run works from
    a materialised table instead of recomputing the repair plan per output.
    """
    t = line_tables(spark, tables_dir, repairs_root)
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{repairs_root.rstrip('/')}/run-{run_id}"
    audit = repair_cases(spark, tables_dir, repairs_root, options, order_numbers, orders, settled)
    audit.write.mode("errorifexists").parquet(f"{path}/{AUDIT}")
    stored = spark.read.parquet(f"{path}/{AUDIT}")
    quote_children(stored, t[QUOTES], options).write.mode("errorifexists").parquet(f"{path}/{QUOTES}")
    order_children(stored, t[ORDERS], options).write.mode("errorifexists").parquet(f"{path}/{ORDERS}")
    counts = stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("new_quote_item_id").alias("quotes"),
        F.count("new_order_item_id").alias("orders"),
    ).first()
    _mark(spark, repairs_root, path, PUBLISH)
    return RepairRun(path, int(counts.quotes), int(counts.orders), int(counts.rows))
