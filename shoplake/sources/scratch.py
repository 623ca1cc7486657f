"""Compute an intermediate result once, cutting its lineage.

Jobs that use one intermediate several times (the repair's orphan and case
tables feed several branches of the same plan) compute it once with a
reliable checkpoint: the rows are written under the session's checkpoint
folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), a
shared folder on a cluster, and read back from there. The later branches then
scan a small table instead of recomputing the aggregates over the line tables,
and a lost executor costs no recomputation of that lineage. Without a
checkpoint folder the rows are persisted on the executors instead (memory,
then disk); lost blocks are then recomputed from the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once: checkpointed into the checkpoint folder, or persisted without one."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; an error if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")
