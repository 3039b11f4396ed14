"""Sensor data quality checks: duplicates, clock skew, outages, stuck values and placement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import readings, sensors
from roadflow.plans import inputs
from roadflow.sources.tables import read_table


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and corrections, keeping the current reading per sensor and event time."""
    return readings.deduplicate_and_count(inputs.history(spark, data_dir))


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between the epoch timestamp and the reported event time, per sensor and day."""
    return sensors.clock_skew(
        readings.with_event_timestamp(inputs.history(spark, data_dir))
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 45 minutes in each sensor's readings."""
    return sensors.detect_outages(inputs.load_current_readings(spark, data_dir))


def sensor_availability(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 12),
    last_day: date = date(2024, 2, 27),
) -> DataFrame:
    """Compute the daily share of expected readings received per installed sensor, even if it sent none."""
    attributable_df = readings.filter_attributable(inputs.history(spark, data_dir))
    installs_df = read_table(spark, data_dir, "sensor_installs")
    return sensors.availability(attributable_df, installs_df, first_day, last_day)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more readings in which a sensor's three measures never changed."""
    return sensors.detect_stuck_runs(inputs.load_current_readings(spark, data_dir))


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose sensor, road or lane does not match the installation log as of their event time."""
    installs_df = read_table(spark, data_dir, "sensor_installs")
    return sensors.registry_mismatches(
        inputs.load_current_readings(spark, data_dir), installs_df
    )


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a versioned history of sensor-to-road assignments from the readings."""
    return sensors.assignment_history(inputs.load_current_readings(spark, data_dir))
