"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.filesystem import FileSystem
from roadflow.schemas import TABLE_SCHEMAS
from roadflow.session import get_shuffle_partitions

_DEFAULT_SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`~roadflow.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty without running a job."""
    return spark.createDataFrame([], schema).limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory that receives new Parquet files.

    By default each micro-batch is limited to about one file split per shuffle partition, regardless of backlog.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _DEFAULT_SPLIT_BYTES * get_shuffle_partitions(spark)
        )
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
