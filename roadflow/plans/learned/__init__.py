"""Machine learning queries. Forecasts train on data before ``cutoff`` and predict from ``cutoff`` onward."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import families, faults, forecasts, forest
from roadflow.operators import incidents, roads
from roadflow.plans import inputs
from roadflow.sources.tables import read_table

CUTOFF = datetime(2024, 2, 23, tzinfo=UTC)


def speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each road's average speed one hour ahead."""
    return forecasts.forecast_speed(inputs.load_hourly_series(spark, data_dir), cutoff)


def congestion_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each road will be congested in the next hour."""
    return forecasts.forecast_congestion(
        inputs.load_hourly_series(spark, data_dir), cutoff
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast five days of hourly volume for each road with enough history, to help plan road works."""
    return forecasts.forecast_volume(inputs.load_hourly_series(spark, data_dir), cutoff)


def incident_detection(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Score each road and hour to distinguish incidents from normal rush-hour congestion."""
    periods_df = incidents.build_incident_periods(
        read_table(spark, data_dir, "incident_reports")
    )
    return forecasts.detect_incidents(
        inputs.load_hourly_series(spark, data_dir), periods_df, cutoff
    )


def road_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads into five clusters by weekday occupancy profile."""
    return families.cluster_profiles(
        roads.weekday_profiles(inputs.load_current_readings(spark, data_dir))
    )


def approx_similar_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each road's three approximate nearest neighbors by weekday profile, as fallbacks for sensor outages."""
    return forest.find_similar_roads(
        roads.weekday_profiles(inputs.load_current_readings(spark, data_dir))
    )


def sensor_fault_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by evidence of failure or miscalibration, and include the contributing symptoms."""
    installs_df = read_table(spark, data_dir, "sensor_installs")
    return faults.rank_faults(
        faults.compute_symptoms(inputs.history(spark, data_dir), installs_df)
    )
