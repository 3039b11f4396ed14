"""Shared loaders for query inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import kpis, messages, network, readings, roads
from roadflow.scratch import new_scratch_folder
from roadflow.sources.lake import Lake, PackedLake
from roadflow.sources.tables import read_table, table_path
from roadflow.sources.topic import FolderTopic


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reading history."""
    return read_table(spark, data_dir, "lake_readings")


def load_prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, including duplicates, with time columns and congestion grade added."""
    return readings.prepare(history(spark, data_dir))


def tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all prepared readings with the counter columns used for KPI aggregation."""
    return kpis.with_counters(load_prepared_readings(spark, data_dir))


def load_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings deduplicated by sensor and event timestamp."""
    return readings.deduplicate(history(spark, data_dir))


def load_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated readings aggregated by road and hour."""
    return roads.hourly_series(load_current_readings(spark, data_dir))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct road links, excluding self-loops."""
    return network.clean_links(read_table(spark, data_dir, "road_links"))


def topic(data_dir: str) -> FolderTopic:
    """Open the retained messages as a topic."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def load_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retained messages as a DataFrame."""
    return topic(data_dir).retained(spark)


def load_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, decode and validate the retained messages."""
    return messages.validate_messages(load_raw_messages(spark, data_dir))


def open_packed_lake(spark: SparkSession, data_dir: str) -> PackedLake:
    """Open the raw lake directly from its table, without unpacking it."""
    return PackedLake(read_table(spark, data_dir, "lake_files"))


def unpack_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Unpack the raw lake into a scratch folder tree that jobs can safely modify."""
    return open_packed_lake(spark, data_dir).unpack(new_scratch_folder(spark, "lake"))
