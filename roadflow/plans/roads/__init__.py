"""Traffic engineering metrics for individual roads."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import roads
from roadflow.plans import inputs
from roadflow.sources.tables import read_table


def road_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each road's sensors into one hourly series, used by forecasts and network queries."""
    return inputs.load_hourly_series(spark, data_dir)


def speed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly speeds per road, interpolating gaps of up to five hours."""
    return roads.fill_speed_gaps(inputs.load_hourly_series(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per road and day, and measure how uniform its flow was."""
    return roads.peak_hours(inputs.load_current_readings(spark, data_dir))


def typical_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each road's typical hourly traffic profile for weekdays and weekends."""
    return roads.build_daily_profiles(inputs.load_current_readings(spark, data_dir))


def speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and travel time reliability per road and period."""
    return roads.speed_reliability(inputs.load_current_readings(spark, data_dir))


def vehicle_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle-kilometres and hours of delay relative to the speed limit, per road and day."""
    return roads.vehicle_delay(
        inputs.load_current_readings(spark, data_dir),
        read_table(spark, data_dir, "roads"),
    )


def lane_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic volume and speed across lanes, per road and day."""
    return roads.lane_imbalance(inputs.load_current_readings(spark, data_dir))


def rolling_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with road-level rolling metrics over the preceding hour."""
    return roads.rolling_speed(inputs.load_current_readings(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose speed is far from the median for their road, hour and day type."""
    return roads.speed_anomalies(inputs.load_current_readings(spark, data_dir))


def flow_occupancy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's flow-occupancy curve and the occupancy at which flow peaks."""
    return roads.flow_occupancy_curve(inputs.load_current_readings(spark, data_dir))


def speed_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's free-flow speed and speed-occupancy slope, to calibrate limits."""
    return roads.speed_occupancy_fit(inputs.load_current_readings(spark, data_dir))
