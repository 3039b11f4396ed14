"""Full-history statistics from sketches and partial aggregates that merge across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.scratch import checkpoint

SPEED_QUANTILES = {
    "p15_speed": 0.15,
    "p50_speed": 0.5,
    "p85_speed": 0.85,
    "p95_speed": 0.95,
}
ACTIVITY_SCHEMA = (
    "zone string, date string, readings bigint, sensors binary, roads binary"
)

# Theta sketches with 2**14 entries are exact up to that many values and have a standard error of
# 0.8 percent above that. Unlike HyperLogLog, their estimates do not depend on row order.
_SKETCH_BITS = 14


def speed_quantiles(graded_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate speed percentiles per zone and road type, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(
        "average_speed", list(SPEED_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        graded_df.filter("average_speed IS NOT NULL")
        .groupBy("zone", "road_type")
        .agg(
            F.count("*").alias("readings"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def build_daily_sketches(prepared_df: DataFrame) -> DataFrame:
    """Build theta sketches of active sensors and roads per zone and day, matching :data:`ACTIVITY_SCHEMA`."""
    return (
        prepared_df.filter("event_timestamp IS NOT NULL")
        .groupBy("zone", "date")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(
                f"theta_sketch_agg(nullif(sensor_id, ''), {_SKETCH_BITS}) AS sensors"
            ),
            F.expr(f"theta_sketch_agg(nullif(road_id, ''), {_SKETCH_BITS}) AS roads"),
        )
    )


def estimate_active_counts(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Estimate distinct sensor and road counts from any subset of :func:`build_daily_sketches` rows."""
    return sketches_df.groupBy(*keys).agg(
        F.expr("sum(readings) AS readings"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS approx_{name}"
            )
            for name in ("sensors", "roads")
        ),
    )


def find_heavy_hitter_roads(
    graded_df: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find roads that account for at least ``1 / share_denominator`` of all congested readings.

    Per-road counts are already small and mergeable across tasks, so the results are exact.
    """
    counts_df, metrics = checkpoint(
        graded_df.filter("is_congested AND road_id <> ''")
        .groupBy("road_id")
        .agg(F.count("*").alias("approx_congested")),
        F.expr("coalesce(sum(approx_congested), 0) AS total"),
    )
    return counts_df.withColumn(
        "total_congested", F.lit(metrics["total"]).cast("bigint")
    ).filter(f"approx_congested * {share_denominator} >= total_congested")
