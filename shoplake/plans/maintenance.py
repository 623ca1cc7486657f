"""Maintenance jobs: coupon report, reserved-id reset after a migration, and log purge.

Each job reads its tables from a folder and writes its result to a new
folder; the input tables are never changed in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import COUPON_RULE
from shoplake.operators import maintenance as mt
from shoplake.sources.publication import publish_version, write_version
from shoplake.sources.scratch import shared_folder
from shoplake.sources.sinks import COUPON_LABELS, export_report, write_tables
from shoplake.sources.tables import VALUE_TABLES, read_table


def coupon_report(spark: SparkSession, tables_dir: str, rule_id: int = COUPON_RULE) -> DataFrame:
    """Coupons of one sales rule with usage limits, times used, expiry and type label."""
    return mt.coupon_report(read_table(spark, tables_dir, "salesrule_coupon"), rule_id)


def sales_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sales rule costs: its coupons and their uses, and the orders, lines and discount it was applied to.

    A line counts in full for every rule it lists, and copies of a line count once.
    """
    lines = read_table(spark, tables_dir, "sales_flat_order_item")
    listed = (
        lines.where("applied_rule_ids IS NOT NULL")
        .select("item_id", "order_id", "applied_rule_ids", "base_discount_amount")
        .dropDuplicates(["item_id"])
        .selectExpr(
            "order_id",
            "coalesce(base_discount_amount, 0) AS discount",
            "explode(array_distinct(transform(filter(transform(split(applied_rule_ids, ','), x -> trim(x)),"
            " x -> x rlike '\\\\A[0-9]+\\\\z'), x -> try_cast(x AS BIGINT)))) AS rule_id",
        )
        .where("rule_id IS NOT NULL")
    )
    # Orders are counted in two steps, so a rule on most lines is summed up before it is shuffled.
    by_order = listed.groupBy("rule_id", "order_id").agg(F.count("*").alias("lines"), F.sum("discount").alias("discount"))
    used = by_order.groupBy("rule_id").agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("discount").alias("discount"))
    coupons = (
        read_table(spark, tables_dir, "salesrule_coupon")
        .where("rule_id IS NOT NULL")
        .groupBy("rule_id")
        .agg(F.count("*").alias("coupons"), F.sum("times_used").alias("coupon_uses"))
    )
    return used.join(coupons, "rule_id", "full").selectExpr(
        "rule_id",
        *[f"coalesce({c}, 0) AS {c}" for c in ("coupons", "coupon_uses", "lines", "orders")],
        "CAST(coalesce(discount, 0) AS DECIMAL(22, 4)) AS discount",
    )


def write_coupon_report(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the coupon report with its labels ('Rule ID', 'Coupon Code', ...)."""
    export_report(report, path, COUPON_LABELS, fmt)


def reset_reserved_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the reserved store, store group, website and customer group rows back on id 0.

    Returns the rows of the four tables after the change. With ``out_dir`` the
    changed tables are written there, after checking that no table would hold
    two rows with id 0.
    """
    tables = {rule[0]: read_table(spark, tables_dir, rule[0]) for rule in mt.RESERVED_ID_RULES}
    changed = mt.reset_reserved_ids(tables)
    if out_dir is not None:
        publish_reserved_ids(changed, out_dir)
    return mt.reserved_rows(changed)


def publish_reserved_ids(changed: dict[str, DataFrame], out_dir: str) -> str:
    """Publish reset scope tables together, after checking each has at most one row on id 0."""
    conflicts = mt.zero_key_conflicts(changed).collect()
    if conflicts:
        detail = ", ".join(f"{r.table_name} ({r.zero_rows} rows)" for r in conflicts)
        raise ValueError(f"reset would put several rows on id 0: {detail}")
    spark = next(iter(changed.values())).sparkSession
    return write_version(spark, changed, out_dir)


# The rows of all scope tables, and of all log tables, in one table each.
SCOPE_ROWS = "scope_row"
LOG_ROWS = "log_row"

# Tables whose rows name a store, website or customer group.
REFERRING_TABLES = (
    "sales_flat_order",
    "sales_flat_order_item",
    "sales_flat_quote_item",
    "core_url_rewrite",
    "catalog_product_index_price",
    *VALUE_TABLES.values(),
)


def broken_scope_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, group, website and customer-group ids still in use that no longer exist after the reserved-id reset.

    The scope tables' own references are checked too. The reset changes no
    referring column, so rows naming a reserved row by its id from before it are listed.
    """
    scope_rows = mt.reset_scope_rows(read_table_any(spark, tables_dir, SCOPE_ROWS).distinct())
    out = mt.broken_references(scope_rows, scope_rows, F.col("table_name"))
    for name in REFERRING_TABLES:
        out = out.unionByName(mt.broken_references(read_table_any(spark, tables_dir, name), scope_rows, F.lit(name)))
    return out


def carry_reset_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish the reserved-id reset: rows that name a reserved row by its id from before get its new id 0.

    Publishes all referring tables and the scope rows as one version under
    ``out_dir`` (by default a new folder beside the session's checkpoints), so
    readers see all of them changed or none (``shoplake.sources.publication``).
    Returns the number of changed rows for each table and referring column. If
    the reset is refused, or done already, nothing is written.
    """
    scope = read_table_any(spark, tables_dir, SCOPE_ROWS)
    moved = mt.moved_ids(scope)
    tables = {name: read_table_any(spark, tables_dir, name) for name in (*REFERRING_TABLES, LOG_ROWS)}
    changes = mt.carried_references(scope, moved, F.col("table_name"))
    for name, df in tables.items():
        changes = changes.unionByName(mt.carried_references(df, moved, F.col("table_name") if name == LOG_ROWS else F.lit(name)))
    if moved:
        carried = {name: mt.carry_ids(df, moved) for name, df in tables.items()}
        carried[SCOPE_ROWS] = mt.carry_ids(mt.reset_scope_rows(scope), moved)
        publish_version(spark, carried, out_dir or f"{shared_folder(spark)}/carried-{uuid.uuid4()}")
    return changes


def purge_log_tables(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = mt.LOG_TABLES, out_dir: str | None = None
) -> DataFrame:
    """Rows removed per log table; with ``out_dir``, empty copies keeping each schema are written there."""
    tables = {name: read_table_any(spark, tables_dir, name) for name in names}
    counts = mt.purge_counts(tables, names)
    if out_dir is not None:
        write_tables(mt.emptied(tables, names), out_dir)
    return counts


def read_table_any(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of any schema (log tables have no fixed one)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
