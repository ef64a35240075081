"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cupel.folders import Folder, escape_glob_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under `spark.checkpoint.dir` that is deleted when the application ends."""
    folder = Folder(
        spark, f"{_get_checkpoint_dir(spark)}/cupel-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.uri


def checkpoint_to_parquet(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize `df` as temporary Parquet files with the given write `options` and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, purpose)
    df.write.options(**options).mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()
