"""Rows told apart by a column of their own, for operators that drop single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize


def free_name(documents: DataFrame, wanted: str) -> str:
    """``wanted`` behind as many underscores as it takes to name no column of ``documents``."""
    taken = {column.lower() for column in documents.columns}
    name = f"_{wanted}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_ids(documents: DataFrame, key: str, row: str) -> DataFrame:
    """``documents`` with a column ``row`` that no two rows share; it grows with ``key``, NULL last.

    Keys that are all different serve as they are. Otherwise the rows are
    numbered and written once, as a second reading could number them differently.
    """
    repeated = documents.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
    if repeated.isEmpty():
        return documents.withColumn(row, F.col(key))
    # Rows of one key are put in random order, so that a frequent key is sorted by several tasks.
    ordered = documents.orderBy(F.col(key).asc_nulls_last(), F.rand())
    return materialize(ordered.withColumn(row, F.monotonically_increasing_id()))


def without_rows(documents: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``documents`` without the rows whose ``row`` is in ``dropped``, and without that column."""
    return documents.join(dropped.select(row), row, "left_anti").drop(row)
