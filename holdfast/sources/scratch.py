"""Truncate lineage by writing to shared storage, so that job progress survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/holdfast-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_reload(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and reload it, so that downstream plans can prune columns.

    The data goes to a new scratch directory that is deleted when the application exits.
    """
    return _write_and_reload(df)[0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its Parquet size in bytes."""
    materialized_df, path = _write_and_reload(df)
    return materialized_df, files.get_size_bytes(df.sparkSession, path)
