"""Graph queries over the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import network
from roadflow.plans import inputs
from roadflow.sources.tables import read_table


def _load_road_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "roads"), inputs.links(spark, data_dir)


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of connected roads that are congested in the same hour."""
    return network.congestion_clusters(
        inputs.load_hourly_series(spark, data_dir), inputs.links(spark, data_dir)
    )


def peak_travel_times(
    spark: SparkSession, data_dir: str, start: str = "ROCADE-1"
) -> DataFrame:
    """Find the fastest morning-peak route from ``start`` (the ring road by default) to every road."""
    return network.peak_travel_times(
        inputs.load_current_readings(spark, data_dir),
        *_load_road_network(spark, data_dir),
        start
    )


def road_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much measured traffic would flow through each road, to guide sensor placement."""
    return network.road_importance(
        inputs.load_current_readings(spark, data_dir),
        *_load_road_network(spark, data_dir)
    )


def incident_upstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roads within two kilometres upstream of each incident, where drivers should be warned."""
    reports_df = read_table(spark, data_dir, "incident_reports")
    return network.upstream_reach(reports_df, *_load_road_network(spark, data_dir))


def unmeasured_road_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return morning-peak occupancy per road, imputing unmeasured roads from their neighbours."""
    return network.peak_occupancy(
        inputs.load_current_readings(spark, data_dir),
        *_load_road_network(spark, data_dir)
    )
