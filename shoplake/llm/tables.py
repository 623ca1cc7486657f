"""Reading the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One table of the folder, ``<table>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")
