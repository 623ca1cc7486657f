"""Shop maintenance: coupon report, reserved-id reset and log purge.

These work on small scope tables (stores, websites, customer groups), the
coupon table and the log tables. Changes are expressed as new DataFrames
(``update_where``) and written to new locations; inputs are never modified in
place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.config import COUPON_RULE

# Coupon type value of a specific coupon; any other value, NULL included, is "No Coupon".
SPECIFIC_COUPON = 1

# Reserved rows that must carry id 0 after a migration: table, key column,
# label column, label value. Labels compare as the shop database compares text
# by default: ignoring case and trailing spaces.
RESERVED_ID_RULES = (
    ("core_store", "store_id", "code", "admin"),
    ("core_store_group", "group_id", "name", "Default"),
    ("core_website", "website_id", "code", "admin"),
    ("customer_group", "customer_group_id", "customer_group_code", "NOT LOGGED IN"),
)

# The scope table that each referring column names a row of.
SCOPE_REFERENCES = {
    "store_id": "core_store",
    "default_store_id": "core_store",
    "group_id": "core_store_group",
    "default_group_id": "core_store_group",
    "website_id": "core_website",
    "customer_group_id": "customer_group",
}

# Log and scratch tables emptied by the log purge, in order.
LOG_TABLES = (
    "dataflow_batch_export",
    "dataflow_batch_import",
    "log_customer",
    "log_quote",
    "log_summary",
    "log_summary_type",
    "log_url",
    "log_url_info",
    "log_visitor",
    "log_visitor_info",
    "log_visitor_online",
    "report_event",
    "index_event",
    "catalog_compare_item",
    "report_viewed_product_index",
    "report_compared_product_index",
)

# Collation under which the reserved labels are matched.
DEFAULT_TEXT_COLLATION = "UTF8_LCASE_RTRIM"


def coupon_report(coupons: DataFrame, rule_id: int = COUPON_RULE) -> DataFrame:
    """Coupons of one sales rule, expired ones included, with usage and a type label."""
    return coupons.where(F.col("rule_id") == F.lit(rule_id)).select(
        F.col("rule_id"),
        F.col("code").alias("coupon_code"),
        F.col("usage_limit"),
        F.col("usage_per_customer"),
        F.col("times_used"),
        F.col("expiration_date"),
        F.when(F.col("type") == F.lit(SPECIFIC_COUPON), F.lit("Specific Coupon"))
        .otherwise(F.lit("No Coupon"))
        .alias("coupon_type"),
    )


def text_equals(column: str, value: str, collation: str | None = DEFAULT_TEXT_COLLATION) -> Column:
    """String equality under a collation; ``None`` compares exactly."""
    if collation is None:
        return F.col(column) == F.lit(value)
    return F.collate(F.col(column), collation) == F.lit(value)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``condition`` get the assigned values; all other rows are unchanged."""
    return df.select(
        *[
            F.when(F.coalesce(condition, F.lit(False)), assignments[c]).otherwise(F.col(c)).cast(t).alias(c)
            if c in assignments
            else F.col(c)
            for c, t in df.dtypes
        ]
    )


def reset_reserved_ids(
    tables: Mapping[str, DataFrame], collation: str | None = DEFAULT_TEXT_COLLATION
) -> dict[str, DataFrame]:
    """Put the key of each reserved row back on 0; other rows and tables are unchanged."""
    out = {}
    for table, key, label, value in RESERVED_ID_RULES:
        if table in tables:
            out[table] = update_where(tables[table], text_equals(label, value, collation), {key: F.lit(0)})
    return out


def zero_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tables where more than one row carries key 0, with the number of such rows."""
    counts = None
    for table, key, _, _ in RESERVED_ID_RULES:
        if table in tables:
            frame = tables[table].where(F.col(key) == 0).agg(F.count(F.lit(1)).alias("zero_rows"))
            frame = frame.select(F.lit(table).alias("table_name"), "zero_rows")
            counts = frame if counts is None else counts.unionByName(frame)
    return counts.where(F.col("zero_rows") > 1)


def reserved_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the scope tables as (table_name, id, label), for review after a reset."""
    out = None
    for table, key, label, _ in RESERVED_ID_RULES:
        if table in tables:
            frame = tables[table].select(
                F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"), F.col(label).alias("label")
            )
            out = frame if out is None else out.unionByName(frame)
    return out


def _reserved(collation: str | None) -> Column:
    """Whether a row of all scope tables in one is a reserved one."""
    reserved = F.lit(False)
    for table, _, _, value in RESERVED_ID_RULES:
        reserved = reserved | ((F.col("table_name") == F.lit(table)) & text_equals("label", value, collation))
    return reserved


def reset_scope_rows(rows: DataFrame, collation: str | None = DEFAULT_TEXT_COLLATION) -> DataFrame:
    """The reserved-id reset on the rows of all scope tables in one (``table_name``, ``id``, ``label``).

    If a table would hold two rows on id 0, the reset is refused and the rows stay as they are.
    """
    reset = update_where(rows, _reserved(collation), {"id": F.lit(0)})
    refused = reset.where("id = 0").groupBy("table_name").count().where("count > 1")
    return reset if refused.isEmpty() else rows


def moved_ids(rows: DataFrame, collation: str | None = DEFAULT_TEXT_COLLATION) -> dict[str, int]:
    """The id that each reserved row had before the reset, by its scope table; empty if the reset is refused.

    Rows already on id 0 aren't listed. At most one id for each scope table reaches the driver.
    """
    rows = rows.select("table_name", "id", "label").distinct()
    counts = rows.groupBy("table_name").agg(
        F.count_if(_reserved(collation) | (F.col("id") == 0)).alias("zero_rows"), F.max(F.when(_reserved(collation), F.col("id"))).alias("old_id")
    )
    found = counts.where("zero_rows > 0").collect()
    if any(r.zero_rows > 1 for r in found):
        return {}
    return {r.table_name: r.old_id for r in found if r.old_id}


def _references(df: DataFrame, moved: Mapping[str, int]) -> dict[str, int]:
    """The referring columns of ``df`` that may name a moved row, with its old id."""
    return {column: moved[target] for column, target in SCOPE_REFERENCES.items() if column in df.columns and target in moved}


def carry_ids(df: DataFrame, moved: Mapping[str, int]) -> DataFrame:
    """``df`` with 0 wherever a referring column names a moved row by its old id (see ``moved_ids``)."""
    changes = {
        column: F.when(F.col(column) == old, F.lit(0)).otherwise(F.col(column)).cast(df.schema[column].dataType)
        for column, old in _references(df, moved).items()
    }
    return df.withColumns(changes) if changes else df


def carried_references(df: DataFrame, moved: Mapping[str, int], table_name: Column) -> DataFrame:
    """Changed references of each referring column: ``table_name``, ``column_name``, ``old_id`` and ``rows``.

    Exact copies of a row count once; only rows with a changed reference are compared for that.
    """
    found = _references(df, moved)
    named = {column: F.coalesce(F.col(column) == old, F.lit(False)) for column, old in found.items()}
    # A plain comparison, so that Parquet files skip the parts without an old id.
    changed = df.where(reduce(or_, (F.col(column) == old for column, old in found.items()), F.lit(False))).distinct()
    counts = changed.groupBy(table_name.alias("table_name")).agg(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(old).cast("bigint").alias("old_id"), F.count_if(named[c]).alias("rows"))
                for c, old in found.items()
            ]
        ).cast("array<struct<column_name: string, old_id: bigint, rows: bigint>>").alias("columns")
    )
    return counts.select("table_name", F.inline("columns")).where("rows > 0")


def broken_references(df: DataFrame, scope_rows: DataFrame, table_name: Column) -> DataFrame:
    """Ids in the referring columns of ``df`` that the scope tables lack, with the number of rows naming each.

    Exact copies of a row count once; only rows with a missing id are compared for that.
    """
    out = None
    for column, target in SCOPE_REFERENCES.items():
        if column not in df.columns:
            continue
        ids = scope_rows.where(F.col("table_name") == F.lit(target)).select(F.col("id").alias(column)).distinct()
        frame = (
            df.where(F.col(column).isNotNull())
            .join(ids, column, "left_anti")
            .distinct()
            .groupBy(
                table_name.alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("missing_id")
            )
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def purge_counts(tables: Mapping[str, DataFrame], names: Sequence[str] = LOG_TABLES) -> DataFrame:
    """Rows each listed table holds, which its purge removes; tables not given are skipped."""
    out = None
    for name in names:
        if name not in tables:
            continue
        frame = tables[name].agg(F.count(F.lit(1)).alias("rows_removed"))
        frame = frame.select(F.lit(name).alias("table_name"), "rows_removed")
        out = frame if out is None else out.unionByName(frame)
    return out


def emptied(tables: Mapping[str, DataFrame], names: Sequence[str] = LOG_TABLES) -> dict[str, DataFrame]:
    """Empty DataFrames with the schemas of the listed tables; unlisted tables are left out."""
    return {name: df.where(F.lit(False)) for name, df in tables.items() if name in names}
