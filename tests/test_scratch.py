"""An intermediate is computed once: checkpointed with a checkpoint folder, persisted without one."""

from pyspark import SparkContext, StorageLevel
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize


def _frame(spark):
    return spark.range(100).withColumn("k", F.col("id") % 7).groupBy("k").agg(F.count(F.lit(1)).alias("n"))


def test_checkpoint_cuts_the_lineage(spark):
    assert spark.sparkContext.getCheckpointDir()
    df = _frame(spark)
    done = materialize(df)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, df.collect()))
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Range" not in plan


def test_without_checkpoint_folder_rows_are_persisted(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    df = _frame(spark)
    done = materialize(df)
    try:
        assert done.storageLevel == StorageLevel.MEMORY_AND_DISK
        assert sorted(map(tuple, done.collect())) == sorted(map(tuple, _frame(spark).collect()))
    finally:
        done.unpersist()
