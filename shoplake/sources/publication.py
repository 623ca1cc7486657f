"""Versions of a set of tables that readers see all together or not at all.

Tables that must change in step are written into one new folder, and a marker
goes there last:

    <root>/version-<id>/<table>.parquet
    <root>/version-<id>/_commit/          one-row marker, written last

Readers take the newest folder that has a marker. A run stopped before its marker
leaves them with the tables of the version before. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.sources.sinks import write_tables

COMMIT = "_commit"
MARKER = "version BIGINT, path STRING"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MARKER).json(f"{root}/*/{COMMIT}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MARKER)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published tables, or None before the first publication."""
    newest = _versions(spark, root).agg(F.max_by("path", "version").alias("path")).first()
    return newest.path


def mark_version(spark: SparkSession, path: str) -> None:
    """Make what was written into the folder ``path`` visible, as the newest version beside it."""
    number = (_versions(spark, path.rpartition("/")[0]).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(number, path)], MARKER).coalesce(1).write.mode("errorifexists").json(f"{path}/{COMMIT}")


def write_version(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> str:
    """Write all ``tables`` into the new folder ``path`` and make them visible together; return the folder."""
    path = path.rstrip("/")
    write_tables(tables, path)
    mark_version(spark, path)
    return path


def publish_version(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> str:
    """Publish ``tables`` as the next version under ``root``; return its folder."""
    return write_version(spark, tables, f"{root.rstrip('/')}/version-{uuid.uuid4()}")
