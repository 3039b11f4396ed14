"""Correlate incident reports with sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.functions.numbers import to_billionths, mean_of_billionths
from roadflow.operators.common import salted_join
from roadflow.scratch import materialize

DEFAULT_DURATION = clock.HOUR
COMPARISON_PERIOD = clock.HOUR

# Maps each time block width to its parent block's width, in microseconds. A parent width of 0 is unbounded.
_BLOCK_WIDTHS = {
    1: clock.SECOND,
    clock.SECOND: 5 * clock.MINUTE,
    5 * clock.MINUTE: clock.DAY,
    clock.DAY: 0,
}


def build_incident_periods(reports: DataFrame) -> DataFrame:
    """Return valid reports with an ``ended_at``, using the default duration unless cleared after the start."""
    valid_cleared_at = F.expr("if(cleared_at > started_at, cleared_at, NULL)")
    return reports.filter("road_id IS NOT NULL AND started_at IS NOT NULL").select(
        "incident_id",
        "road_id",
        "started_at",
        F.coalesce(
            valid_cleared_at, clock.add_micros("started_at", DEFAULT_DURATION)
        ).alias("ended_at"),
    )


def compute_incident_impact(
    current_readings: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare traffic on a road during each incident with the preceding hour.

    A range join of readings to incidents would fan out on a busy road. Instead, readings on roads with
    incidents are pre-aggregated into hierarchical time blocks, and each time window sums the widest
    blocks that fit inside it. Readings outside a window cannot affect it, and no sort is needed.
    """
    widths_sql = ", ".join(
        f"({width}L AS width, {parent}L AS parent_width)"
        for width, parent in _BLOCK_WIDTHS.items()
    )

    def block_start_sql(time: str, width: str) -> str:
        return f"if({width} = 0, 0, {time} - pmod({time}, {width}))"

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.struct("road_id", "width", "parent"))

    periods = materialize(periods)
    readings = materialize(
        current_readings.select(
            "road_id", "event_timestamp", "is_congested", "average_speed"
        )
    )
    blocks = (
        salted_join(
            readings,
            periods.select("road_id").distinct(),
            "road_id",
            rows_per_salt=100_000,
        )
        .selectExpr("*", f"inline(array({widths_sql}))")
        .withColumn(
            "block", F.expr(block_start_sql("unix_micros(event_timestamp)", "width"))
        )
        .groupBy(
            "road_id",
            "width",
            "block",
            F.expr(f"{block_start_sql('block', 'parent_width')} AS parent"),
        )
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(is_congested) AS congested"),
            F.expr("count(average_speed) AS known"),
            F.sum(to_billionths("average_speed")).alias("speeds"),
        )
    )
    # At each width, a window only needs the blocks whose parent contains one of its two endpoints.
    start_sql = "unix_micros(started_at)"
    parent_exprs = (
        block_start_sql(end, "parent_width") for end in ("since - 1", "until")
    )
    windows_sql = f"true, {start_sql}, unix_micros(ended_at), false, {start_sql} - {COMPARISON_PERIOD}, {start_sql}"
    boundaries = (
        periods.selectExpr(
            "incident_id",
            "road_id",
            f"stack(2, {windows_sql}) AS (during, since, until)",
        )
        .selectExpr("*", f"inline(array({widths_sql}))")
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(parent_exprs)}))) AS parent"
        )
    )

    def mean_speed(condition: str) -> Column:
        return mean_of_billionths(
            f"sum(speeds) FILTER (WHERE {condition})",
            f"sum(known) FILTER (WHERE {condition})",
        )

    totals = (
        salted_join(
            with_join_key(boundaries),
            with_join_key(blocks).drop("road_id", "width", "parent"),
            "key",
        )
        .filter("block >= since AND block + width <= until")
        .groupBy("incident_id")
        .agg(
            F.expr("sum(readings) FILTER (WHERE during) AS readings"),
            F.expr("sum(congested) FILTER (WHERE during) AS congested_readings"),
            mean_speed("during").alias("speed_during"),
            mean_speed("NOT during").alias("speed_before"),
        )
    )
    return (
        periods.join(totals, "incident_id", "left")
        .fillna(0, ["readings", "congested_readings"])
        .withColumn("speed_ratio", F.try_divide("speed_during", "speed_before"))
    )


def match_alerts(
    readings: DataFrame,
    reports: DataFrame,
    minutes_before: int = 15,
    minutes_after: int = 120,
    salts: int = 8,
) -> DataFrame:
    """Join congested readings to incidents that started on the same road around the same time.

    Either side may be a stream. The join key includes a time block as wide as the range, so an alert
    is only compared with reports close in time, and a salt, so one road's live alerts are distributed
    across tasks. The much smaller reports side is replicated for each block and salt.
    """
    before_micros = minutes_before * clock.MINUTE
    after_micros = minutes_after * clock.MINUTE
    width = before_micros + after_micros
    alerts = readings.filter("is_congested").select(
        "message_id",
        "road_id",
        "event_timestamp",
        "congestion_level",
        clock.slot("event_timestamp", width).alias("block"),
        F.expr(f"pmod(hash(message_id), {salts}) AS salt"),
    )
    incident_ranges = (
        reports.select(
            "incident_id",
            "road_id",
            "kind",
            clock.add_micros("started_at", -before_micros).alias("since"),
            clock.add_micros("started_at", after_micros).alias("until"),
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(clock.slot("since", width), clock.slot("until", width))
            ),
        )
        .withColumn("salt", F.expr(f"explode(sequence(0, {salts - 1}))"))
    )
    return (
        alerts.join(incident_ranges, ["road_id", "block", "salt"])
        .filter("event_timestamp BETWEEN since AND until")
        .select(
            "incident_id",
            "message_id",
            "road_id",
            "kind",
            "event_timestamp",
            "congestion_level",
        )
    )
