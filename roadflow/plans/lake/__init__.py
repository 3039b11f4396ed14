"""Queries that load, read, audit and maintain the raw lake and its related keyed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import clock, layout
from roadflow.jobs.lake_table import LakeTable
from roadflow.jobs.merges import KeyedMessages, ReadingHistory
from roadflow.plans import inputs
from roadflow.schemas import READING_FIELDS
from roadflow.scratch import new_scratch_folder
from roadflow.sources.lake import Lake, PackedLake, parse_readings
from roadflow.sources.topic import split_by_arrival_time
from roadflow.streaming.consumers import LakeWriter


def _read_landed_readings(lake: Lake) -> DataFrame:
    """Return the lake's readings with their partition folders."""
    return parse_readings(lake.lines()).select(
        layout.parent_folder("file_path").alias("folder"), *READING_FIELDS
    )


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the lake writer into an empty lake and read back the result."""
    lake = Lake(spark, new_scratch_folder(spark, "lake"))
    LakeWriter(
        spark, inputs.topic(data_dir), new_scratch_folder(spark, "writer"), lake
    ).drain()
    return _read_landed_readings(lake)


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's files into typed readings, one per line, with nulls for malformed lines."""
    return parse_readings(inputs.unpack_lake(spark, data_dir).lines())


def lake_table_load(
    spark: SparkSession, data_dir: str, first_run_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Load the lake into a date-partitioned table as of ``first_run_date``, then as of now, and read it back."""
    lake = inputs.open_packed_lake(spark, data_dir)
    table = LakeTable(spark, new_scratch_folder(spark, "table"))
    table.load(
        PackedLake(
            lake.table.filter(F.col("modified_at") < clock.instant(first_run_date))
        )
    )
    table.load(lake)
    return table.read()


def keyed_upsert(spark: SparkSession, data_dir: str, num_batches: int = 2) -> DataFrame:
    """Upsert the topic's messages in batches into a table that keeps the latest message per key."""
    keyed_messages = KeyedMessages(spark, new_scratch_folder(spark, "keyed"))
    for batch_df in split_by_arrival_time(
        inputs.load_raw_messages(spark, data_dir), num_batches
    ):
        keyed_messages.load(batch_df)
    return keyed_messages.table.read().select(
        "folder", "event_key", "message_id", "payload"
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's valid messages into the deduplicated history and report each row's merge outcome."""
    history = ReadingHistory(spark, new_scratch_folder(spark, "history"))
    history.initialize(inputs.history(spark, data_dir))
    return history.merge(inputs.load_raw_messages(spark, data_dir))
