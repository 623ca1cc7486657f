"""Writers of job results.

Writers never delete or overwrite a path they were given: every output goes
to a new folder, and an existing target is an error (``mode='errorifexists'``).
Spark's file commit protocol makes each written folder appear whole or not at
all; jobs that must publish several folders together add a commit marker that
is written last (see ``shoplake.sources.line_store``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.feed import FEED_LABELS

# Labels of the attribute sheet's columns when written.
SHEET_LABELS = {"special_price": "special price"}

# Labels of the coupon report's columns when written.
COUPON_LABELS = {
    "rule_id": "Rule ID",
    "coupon_code": "Coupon Code",
    "usage_limit": "Usage Limit",
    "usage_per_customer": "Usage Per Customer",
    "times_used": "Times Used",
    "expiration_date": "Expiration Date",
    "coupon_type": "Coupon Type",
}


def labelled(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to display labels; unlabelled columns keep their names."""
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])


def export_report(
    df: DataFrame,
    path: str,
    labels: Mapping[str, str] | None = None,
    fmt: str = "csv",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a report to a new folder, with labelled columns.

    CSV files carry a header and keep text as it is: outer spaces stay, and
    quotes are doubled. Read them with ``multiLine``, ``escape='"'``. Row order is kept: a sorted DataFrame is written
    as range partitions in order, and part files sort by name.
    """
    out = labelled(df, labels or {})
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*[(labels or {}).get(c, c) for c in partition_by])
    if fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)


def write_feed(feed: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the product feed with its display labels ('Entity ID', ...)."""
    export_report(feed, path, FEED_LABELS, fmt)


def write_feed_by_store(feed: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the all-store feed as one folder per store view (``Store ID=<n>``)."""
    export_report(feed, path, FEED_LABELS, fmt, partition_by=("store_id",))


def write_attribute_sheet(sheet: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the attribute sheet; the special price column is labelled 'special price'."""
    export_report(sheet, path, SHEET_LABELS, fmt)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each DataFrame as ``<out_dir>/<name>.parquet``; return the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
