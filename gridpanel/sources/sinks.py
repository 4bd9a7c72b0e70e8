"""Computing a table once for several readers within a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; jobs that cut lineage need one."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) "
                           "before running jobs that write tables")
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once into the session's checkpoint folder and cut its lineage."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse(df: DataFrame) -> DataFrame:
    """Keep df for several reads in one job: a reliable checkpoint when the session
    has a checkpoint folder, otherwise a persisted copy (recomputed from its lineage if
    an executor is lost)."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()
