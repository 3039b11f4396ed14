"""Timestamp parsing, congestion grading and deduplication of readings, shared by all analyses."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock, grading
from roadflow.functions.numbers import finite_or_null
from roadflow.operators.common import with_pushdown_barrier
from roadflow.schemas import MEASURES

# Non-key columns that a sensor reports for a timestamp and that a correction can update.
REPORTED_COLUMNS = ("road_id", "road_type", "zone", "lane", *MEASURES)

# The timestamp comes first because it sorts much faster than sensor IDs, which share a prefix.
_READING_KEY = ("event_timestamp", "sensor_id")


@cache
def _event_timestamp() -> Column:
    return clock.parse_event_time(F.col("event_time"))


def with_event_timestamp(rows: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``event_timestamp``, defaulting to UTC. Malformed values become null."""
    return with_pushdown_barrier(
        rows.withColumn("event_timestamp", _event_timestamp()), "event_timestamp"
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour_of_day`` of ``event_timestamp``."""
    return rows.withColumns(
        {
            "date": clock.utc_date("event_timestamp"),
            "hour_of_day": clock.utc_hour("event_timestamp"),
        }
    )


def with_finite_measures(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite speed and occupancy values with null."""
    return rows.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name in ("average_speed", "occupancy_rate")
        }
    )


def with_grade(rows: DataFrame) -> DataFrame:
    """Add ``congestion_level`` and ``is_congested``, and set non-finite measures to null."""
    graded_df = with_finite_measures(
        rows.withColumn("congestion_level", grading.reading_grade())
    )
    return graded_df.withColumn(
        "is_congested", grading.is_congested("congestion_level")
    )


def prepare(readings: DataFrame) -> DataFrame:
    """Add the event timestamp, UTC date and hour, and congestion grade to each reading."""
    return with_grade(with_calendar(with_event_timestamp(readings)))


def filter_attributable(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor ID, a road ID and a parseable event time, adding ``event_timestamp``."""
    identified_df = readings.filter("sensor_id <> '' AND road_id <> ''")
    return with_event_timestamp(identified_df).filter("event_timestamp IS NOT NULL")


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return the last ingested reading per sensor and timestamp, with calendar and grade columns.

    Spark applies the row number filter within each input task first, so at most one row per key
    and task is shuffled, regardless of the number of duplicates. Columns unused downstream are pruned.
    """
    latest_first_window = Window.partitionBy(*_READING_KEY).orderBy(
        F.desc("reading_id")
    )
    current_df = (
        filter_attributable(readings)
        .withColumn("copy", F.row_number().over(latest_first_window))
        .filter("copy = 1")
        .select("sensor_id", "event_timestamp", "reading_id", *REPORTED_COLUMNS)
    )
    return with_grade(with_calendar(current_df))


def deduplicate_and_count(readings: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`deduplicate`, adding the number of input rows per key as ``copies``."""
    current_df = (
        filter_attributable(readings)
        .groupBy(*_READING_KEY)
        .agg(
            F.max(F.struct("reading_id", *REPORTED_COLUMNS)).alias("last"),
            F.count("*").alias("copies"),
        )
        .select("sensor_id", "event_timestamp", "last.*", "copies")
    )
    prepared_df = with_grade(with_calendar(current_df))
    return prepared_df.select(*prepared_df.drop("copies").columns, "copies")
