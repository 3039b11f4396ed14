"""Build the KPI tables.

KPIs are computed from partial aggregates (``tallies``): additive counts and sums that can be merged
in any order and at any grain. A prepared reading is a partial aggregate with a count of one. The
batch job and the streaming refresh pre-aggregate readings once into a small table and derive all
four KPI tables from it with the same functions that work on individual readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock, grading
from roadflow.functions.numbers import (
    split_fixed_point,
    percentage,
    rounded_mean,
    round_two_places,
)
from roadflow.operators.readings import with_finite_measures, with_grade

ROAD_KEYS = ("road_id", "road_type", "zone")
_COUNTER_COLUMNS = (
    "readings",
    "congested",
    "vehicles",
    "vehicles_known",
    "speed_hundredths",
    "speed_rest",
    "speed_known",
    "occupancy_hundredths",
    "occupancy_rest",
    "occupancy_known",
)
AGGREGATE_SCHEMA = (
    "road_id string, road_type string, zone string, date string, is_congested boolean, "
    "hour_of_day int, by_road boolean, readings bigint, congested bigint, vehicles bigint, "
    "vehicles_known bigint, speed_hundredths double, speed_rest bigint, speed_known bigint, "
    "occupancy_hundredths double, occupancy_rest bigint, occupancy_known bigint"
)

# Defaults for missing values in a zone snapshot.
SNAPSHOT_DEFAULTS = {
    "zone": "Unknown",
    "road_id": "",
    "road_type": "rue",
    "vehicle_count": 0,
    "average_speed": 0,
    "occupancy_rate": 0,
}


def with_counters(prepared: DataFrame) -> DataFrame:
    """Add the counter columns that turn each graded reading into a partial aggregate."""
    return prepared.selectExpr(
        "*",
        "1L AS readings",
        "bigint(is_congested) AS congested",
        "bigint(vehicle_count) AS vehicles",
        "bigint(vehicle_count IS NOT NULL) AS vehicles_known",
        "bigint(average_speed IS NOT NULL) AS speed_known",
        "bigint(occupancy_rate IS NOT NULL) AS occupancy_known",
    ).withColumns(
        split_fixed_point("average_speed", "speed")
        | split_fixed_point("occupancy_rate", "occupancy")
    )


def _sum_counters() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _COUNTER_COLUMNS]


def _compute_metrics(tallies: DataFrame, *keys: str, summed: bool = False) -> DataFrame:
    """Sum partial aggregates by key, unless already ``summed``, and add the published means and rate."""
    totals = tallies if summed else tallies.groupBy(*keys).agg(*_sum_counters())
    return totals.withColumns(
        {
            "total_measurements": F.col("readings"),
            "total_vehicles": F.col("vehicles"),
            "avg_vehicle_count": round_two_places(
                F.try_divide("vehicles", "vehicles_known")
            ),
            "avg_speed": rounded_mean("speed", "speed_known"),
            "avg_occupancy_rate": rounded_mean("occupancy", "occupancy_known"),
            "congestion_rate": percentage("congested", "readings"),
        }
    )


def zone_metrics(tallies: DataFrame) -> DataFrame:
    """Compute daily traffic and congestion metrics for each zone."""
    return _compute_metrics(tallies, "zone", "date").select(
        "zone",
        "date",
        "avg_vehicle_count",
        "avg_speed",
        "avg_occupancy_rate",
        "total_measurements",
        "total_vehicles",
        "congestion_rate",
    )


def road_metrics(tallies: DataFrame) -> DataFrame:
    """Compute daily speed, volume and share of congested readings for each road."""
    return _compute_metrics(tallies, *ROAD_KEYS, "date").selectExpr(
        *ROAD_KEYS,
        "date",
        "avg_speed",
        "avg_vehicle_count",
        "total_measurements",
        "congested AS congestion_count",
        "congestion_rate AS congestion_percentage",
    )


def hourly_metrics(tallies: DataFrame, summed: bool = False) -> DataFrame:
    """Compute hourly traffic metrics for each zone, labelled with the period of the day.

    Set ``summed`` to skip aggregation when the input has only one row per zone, date and hour.
    """
    return _compute_metrics(
        tallies, "zone", "date", "hour_of_day", summed=summed
    ).select(
        "zone",
        "date",
        "hour_of_day",
        "avg_vehicle_count",
        "avg_speed",
        "avg_occupancy_rate",
        "total_measurements",
        clock.time_period("hour_of_day").alias("time_period"),
    )


def congestion_hotspots(tallies: DataFrame, summed: bool = False) -> DataFrame:
    """Compute daily congestion frequency and severity for each road.

    Set ``summed`` to skip aggregation when the input has only one congested row per road and date.
    """
    return (
        _compute_metrics(
            tallies.filter("is_congested"), *ROAD_KEYS, "date", summed=summed
        )
        .selectExpr(
            "zone",
            "road_id",
            "road_type",
            "date",
            "readings AS congestion_events",
            "avg_occupancy_rate AS avg_occupancy_during_congestion",
            "avg_speed AS avg_speed_during_congestion",
            "avg_vehicle_count AS avg_vehicles_during_congestion",
        )
        .withColumn(
            "severity_level", grading.severity("avg_occupancy_during_congestion")
        )
    )


def filter_extreme_hotspots(hotspots: DataFrame) -> DataFrame:
    """Return the hotspots with extreme severity."""
    return hotspots.filter(F.col("severity_level") == grading.EXTREME)


def get_top_hotspots(hotspots: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` extreme hotspots with the most congested readings."""
    order_by = (F.desc("congestion_events"), "date", *ROAD_KEYS)
    return filter_extreme_hotspots(hotspots).orderBy(*order_by).limit(count)


def condense(prepared: DataFrame) -> DataFrame:
    """Pre-aggregate readings in one pass to the two grains that all KPI tables are derived from.

    Rows with ``by_road`` set are keyed by road, date and congestion flag; the rest by zone, date and hour.
    """
    road_grain = [*ROAD_KEYS, "date", "is_congested"]
    hourly_grain = ["zone", "date", "hour_of_day"]
    return (
        with_counters(prepared)
        .groupingSets([road_grain, hourly_grain], *road_grain, "hour_of_day")
        .agg((F.grouping("hour_of_day") == 1).alias("by_road"), *_sum_counters())
    )


def merge_aggregates(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two :func:`condense` results by summing their counters."""
    keys = [name for name in first.columns if name not in _COUNTER_COLUMNS]
    return first.unionByName(second).groupBy(*keys).agg(*_sum_counters())


def build_kpi_tables(
    aggregates: DataFrame, summed: bool = False
) -> dict[str, DataFrame]:
    """Build the four published tables, keyed by name, from any union of :func:`condense` results.

    Set ``summed`` only for a single result of :func:`condense` or :func:`merge_aggregates`, whose rows
    are already at the grain of the hourly and hotspot tables.
    """
    by_road = aggregates.filter("by_road")
    by_hour = aggregates.filter("NOT by_road")
    return {
        "zone_metrics": zone_metrics(by_hour),
        "road_metrics": road_metrics(by_road),
        "hourly_metrics": hourly_metrics(by_hour, summed),
        "congestion_hotspots": congestion_hotspots(by_road, summed),
    }


def coverage(tallies: DataFrame) -> DataFrame:
    """Count readings, distinct zones and distinct roads, treating null as a distinct value."""
    return (
        tallies.groupBy("zone", "road_id")
        .agg(F.sum("readings").alias("readings"))
        .selectExpr(
            "coalesce(sum(readings), 0) AS records_processed",
            "count(DISTINCT struct(zone)) AS zones_count",
            "count(DISTINCT struct(road_id)) AS roads_count",
        )
    )


def road_summary(tallies: DataFrame) -> DataFrame:
    """Summarize each road's speed, volume and congestion over the full history."""
    return _compute_metrics(tallies, *ROAD_KEYS).selectExpr(
        "road_id",
        "road_type",
        "avg_speed",
        "avg_vehicle_count",
        "congestion_rate AS congestion_percentage",
        "total_measurements",
        "zone",
    )


def zone_snapshot(readings: DataFrame) -> DataFrame:
    """Aggregate all readings per zone, filling nulls with :data:`SNAPSHOT_DEFAULTS` before grading."""
    filled = with_finite_measures(readings).fillna(SNAPSHOT_DEFAULTS)
    road_totals = (
        with_counters(with_grade(filled))
        .groupBy("zone", "road_id")
        .agg(*_sum_counters())
    )
    return (
        road_totals.groupBy("zone")
        .agg(F.count("*").alias("road_count"), *_sum_counters())
        .select(
            "zone",
            round_two_places(F.try_divide("vehicles", "readings")).alias(
                "avg_vehicle_count"
            ),
            rounded_mean("speed", "readings").alias("avg_speed"),
            rounded_mean("occupancy", "readings").alias("avg_occupancy_rate"),
            percentage("congested", "readings").alias("congestion_rate"),
            F.col("vehicles").alias("total_vehicles"),
            "road_count",
        )
    )


def rollup(prepared: DataFrame) -> DataFrame:
    """Compute a cube of totals over zone, road type and date.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for zone, 2 for road type and 1 for date.
    Readings are pre-aggregated per road and day, so only that small table is expanded eightfold.
    """
    has_weighted_speed = "vehicle_count > 0 AND average_speed IS NOT NULL"
    daily_road_totals = prepared.groupBy(*ROAD_KEYS, "date").agg(
        F.expr("count(*) AS readings"),
        F.expr("count_if(is_congested) AS congested"),
        F.expr("sum(vehicle_count) AS vehicles"),
        F.expr(f"sum(vehicle_count) FILTER (WHERE {has_weighted_speed}) AS weight"),
        F.expr(
            f"sum(vehicle_count * average_speed) FILTER (WHERE {has_weighted_speed}) AS speed"
        ),
    )
    return (
        daily_road_totals.cube("zone", "road_type", "date")
        .agg(
            F.expr("int(grouping_id()) AS rollup_level"),
            F.expr("count(DISTINCT road_id) AS road_count"),
            *(F.sum(name).alias(name) for name in daily_road_totals.columns[4:]),
        )
        .selectExpr(
            "rollup_level",
            "zone",
            "road_type",
            "date",
            "readings AS total_measurements",
            "road_count",
            "vehicles AS total_vehicles",
            "speed / weight AS weighted_speed",
            "congested / readings AS congested_share",
        )
    )


def week_over_week(daily_zone_metrics: DataFrame) -> DataFrame:
    """Compare each row of :func:`zone_metrics` with the same zone seven days earlier."""
    epoch_day = F.unix_date(F.col("date").cast("date"))
    prior_week_window = (
        Window.partitionBy("zone").orderBy(epoch_day).rangeBetween(-7, -7)
    )
    metric_columns = ("avg_speed", "congestion_rate", "total_vehicles")
    return (
        daily_zone_metrics.filter("date IS NOT NULL")
        .withColumn(
            "earlier", F.first(F.struct(*metric_columns)).over(prior_week_window)
        )
        .selectExpr(
            "zone",
            "date",
            *metric_columns,
            "round(avg_speed - earlier.avg_speed, 2) AS speed_change",
            "round(congestion_rate - earlier.congestion_rate, 2) AS congestion_change",
            "try_divide(total_vehicles, earlier.total_vehicles) AS vehicles_ratio",
        )
    )


def get_latest_versions(
    versions: DataFrame, keys: tuple[str, ...], size: str
) -> DataFrame:
    """Return the latest row for each key in an append-only KPI table versioned by ``run``.

    Adds ``first_run``, ``versions``, and ``revised``: whether the ``size`` column ever changed.
    """
    metric_columns = [name for name in versions.columns if name not in (*keys, "run")]
    return (
        versions.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*metric_columns), "run").alias("newest"),
            F.expr("int(min(run)) AS first_run"),
            F.expr("int(count(*)) AS versions"),
            F.expr(f"min({size}) <> max({size}) AS revised"),
        )
        .select(*keys, "newest.*", "first_run", "versions", "revised")
    )
