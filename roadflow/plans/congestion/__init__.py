"""Congestion queries: episodes, grade transitions, rankings, recurrence, spillback and incident impact."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import congestion, incidents, kpis
from roadflow.plans import inputs
from roadflow.sources.tables import read_table


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's congestion episodes with their start, end and severity."""
    return congestion.find_episodes(inputs.load_current_readings(spark, data_dir))


def congestion_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion grade transition probabilities between a sensor's consecutive readings."""
    return congestion.transitions(inputs.load_current_readings(spark, data_dir))


def worst_roads_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most congested roads per zone and day."""
    return congestion.rank_congested_roads(
        inputs.load_current_readings(spark, data_dir)
    )


def recurring_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that are serious hotspots on three or more consecutive days."""
    return congestion.recurring_hotspots(
        kpis.congestion_hotspots(inputs.tallies(spark, data_dir))
    )


def grade_mix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion grade distribution by zone, time of day, and weekday or weekend."""
    return congestion.count_by_grade(inputs.load_current_readings(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare congestion counts across fifteen adjustments to the grading thresholds."""
    return congestion.threshold_sensitivity(
        inputs.load_current_readings(spark, data_dir)
    )


def congestion_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per link, how often an episode is followed by one on the upstream road within 30 minutes."""
    return congestion.compute_spillback(
        congestion_episodes(spark, data_dir), inputs.links(spark, data_dir)
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the speed drop on each reported incident's road relative to the preceding hour."""
    periods_df = incidents.build_incident_periods(
        read_table(spark, data_dir, "incident_reports")
    )
    return incidents.compute_incident_impact(
        inputs.load_current_readings(spark, data_dir), periods_df
    )
