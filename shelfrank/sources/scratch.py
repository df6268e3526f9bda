"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.folders import hadoop_path

# Folders created by `scratch_folder` in the innermost `scratch_scope`.
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its `scratch_scope` or else the application exits."""
    folder = f"{get_checkpoint_dir(spark)}/shelfrank-{uuid.uuid4().hex}"
    hadoop_fs, jvm_path = hadoop_path(spark, folder)
    hadoop_fs.mkdirs(jvm_path)
    hadoop_fs.deleteOnExit(jvm_path)
    _scoped_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Without this, a long-running stream would accumulate the intermediate tables of every batch.
    """
    created_folders: list[str] = []
    token = _scoped_paths.set(created_folders)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_folders:
            hadoop_fs, jvm_path = hadoop_path(spark, folder)
            hadoop_fs.delete(jvm_path, True)
            hadoop_fs.cancelDeleteOnExit(jvm_path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once, write it to a scratch table, and return a scan of that table.

    Unlike a cache, the table survives executor loss. It also gives Spark actual size statistics
    for deciding whether to broadcast a join side. Pass `spark` to read the table back in a session
    other than that of `df`.
    """
    spark = spark or df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)
