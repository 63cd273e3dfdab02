"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.files import HadoopPath, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not HadoopPath(spark, configured_dir).contains(
            current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique folder path on shared storage without creating the folder."""
    return ManagedFolder(HadoopPath(spark, _get_checkpoint_root(spark)), label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results that are read multiple times."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but store ``df`` as Parquet until the application exits.

    Downstream reads get column pruning and size statistics, and adaptive query execution can split a skewed
    join against the result. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "spool")
    df.write.partitionBy(*partition_by).parquet(folder.uri)
    folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.uri)
