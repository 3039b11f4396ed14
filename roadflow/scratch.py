"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadflow.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_allocated_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="roadflow-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    folder = f"{_checkpoint_folder(spark)}/{prefix}-{uuid4().hex[:12]}"
    _allocated_folders.get([]).append(folder)
    return folder


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders allocated in the block. Consume their data before exiting."""
    folders = []
    token = _allocated_folders.set(folders)
    try:
        yield
    finally:
        _allocated_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove_own(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back for reuse.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is compressed,
    supports column pruning, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "rows")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Reliably checkpoint an aggregated DataFrame and observe named ``metrics`` in the same pass."""
    _checkpoint_folder(df.sparkSession)
    observation = Observation()
    return df.observe(observation, *metrics).checkpoint(), observation.get
