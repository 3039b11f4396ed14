"""Congestion analysis: episodes, grade transitions, recurring hotspots and spillback.

``readings`` is the result of :func:`roadflow.operators.readings.deduplicate`, though
:func:`build_alert_spans` does not require this.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock, grading
from roadflow.operators.common import salted_join
from roadflow.operators.sequences import consecutive_group_id, with_previous
from roadflow.scratch import materialize


def find_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive 15-minute slots in which at least half of a road's readings are congested."""
    congested_slots = (
        readings.groupBy(
            "road_id",
            clock.slot("event_timestamp", clock.QUARTER_HOUR).alias("quarter"),
        )
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(is_congested) AS congested"),
            F.expr("count_if(congestion_level = 'CRITICAL') AS critical"),
            F.expr("min(average_speed) AS min_speed"),
        )
        .filter("2 * congested >= readings")
    )
    return (
        congested_slots.withColumn(
            "episode", consecutive_group_id(["road_id"], "quarter")
        )
        .groupBy("road_id", "episode")
        .agg(
            clock.slot_start(F.min("quarter"), clock.QUARTER_HOUR).alias(
                "episode_start"
            ),
            clock.slot_start(F.max("quarter") + 1, clock.QUARTER_HOUR).alias(
                "episode_end"
            ),
            F.expr(
                f"count(*) * {clock.QUARTER_HOUR // clock.MINUTE} AS duration_minutes"
            ),
            F.expr("sum(congested) AS congested_readings"),
            F.expr("sum(critical) AS critical_readings"),
            F.expr("min(min_speed) AS min_speed"),
        )
        .drop("episode")
    )


def transitions(readings: DataFrame, within_minutes: int = 20) -> DataFrame:
    """Compute grade transition counts and probabilities between consecutive sensor readings, per road type."""
    grades = readings.select(
        "sensor_id", "event_timestamp", "road_id", "road_type", "congestion_level"
    )
    gap = clock.micros_between("previous.event_timestamp", "event_timestamp")
    from_level_window = Window.partitionBy("road_type", "from_level")
    return (
        with_previous(grades, "sensor_id", "event_timestamp")
        .filter(gap <= within_minutes * clock.MINUTE)
        .filter("previous.road_id = road_id")
        .selectExpr(
            "previous.road_type",
            "previous.congestion_level AS from_level",
            "congestion_level AS to_level",
        )
        .dropna(subset=["from_level", "to_level"])
        .groupBy("road_type", "from_level", "to_level")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions") / F.sum("transitions").over(from_level_window),
        )
    )


def rank_congested_roads(
    readings: DataFrame, top_n: int = 3, min_readings: int = 12
) -> DataFrame:
    """Return the ``top_n`` roads per zone and day, ranked by share of congested readings."""
    rank_window = Window.partitionBy("zone", "date").orderBy(
        F.desc("congested_share"), F.desc("congested_readings"), "road_id"
    )
    output_columns = ("road_id", "readings", "congested_readings", "congested_share")
    return (
        readings.filter("zone IS NOT NULL")
        .groupBy("zone", "date", "road_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(is_congested) AS congested_readings"),
        )
        .filter(f"readings >= {min_readings} AND congested_readings > 0")
        .withColumn("congested_share", F.expr("congested_readings / readings"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n}")
        .select("zone", "date", "position", *output_columns)
    )


def recurring_hotspots(hotspots: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days on which a road was a severe or extreme hotspot."""
    severity = F.col("severity_level")
    return (
        hotspots.filter("date IS NOT NULL AND road_id <> ''")
        .filter(severity.isin(grading.SEVERE, grading.EXTREME))
        .groupBy("road_id", "date")
        .agg(
            F.bool_or(severity == grading.EXTREME).alias("extreme"),
            F.sum("congestion_events").alias("events"),
        )
        .withColumn("day", F.expr("unix_date(date(date))"))
        .withColumn("streak", consecutive_group_id(["road_id"], "day"))
        .groupBy("road_id", "streak")
        .agg(
            F.expr("min_by(date, day) AS first_date"),
            F.expr("max_by(date, day) AS last_date"),
            F.expr("count(*) AS days"),
            F.expr("count_if(extreme) AS extreme_days"),
            F.expr("sum(events) AS congestion_events"),
        )
        .filter(f"days >= {min_days}")
        .drop("streak")
    )


def count_by_grade(readings: DataFrame) -> DataFrame:
    """Count readings of each grade by zone, weekend flag and time period."""
    return readings.groupBy(
        "zone",
        clock.is_weekend("event_timestamp").alias("is_weekend"),
        clock.time_period("hour_of_day").alias("time_period"),
    ).agg(
        *(
            F.expr(f"count_if(congestion_level = '{g}') AS {g.lower()}")
            for g in grading.GRADES
        ),
        F.expr("count_if(congestion_level IS NULL) AS ungraded"),
        F.expr("count_if(is_congested) / count(*) AS congested_share"),
    )


def threshold_sensitivity(
    readings: DataFrame,
    occupancy_shifts: Sequence[int] = (-10, -5, 0, 5, 10),
    speed_shifts: Sequence[int] = (-5, 0, 5),
) -> DataFrame:
    """Regrade historical readings for every combination of occupancy and speed threshold shifts.

    Thresholds are integers, so only the ceiling of an occupancy and the floor of a speed matter.
    The scenarios are therefore applied to a small histogram rather than to the readings.
    """
    histogram = (
        readings.filter("congestion_level IS NOT NULL")
        .groupBy(
            grading.road_class(F.col("road_type")).alias("road_class"),
            F.expr("double(ceil(occupancy_rate)) AS occupancy"),
            F.expr("double(floor(average_speed)) AS speed"),
            "congestion_level",
        )
        .agg(F.count("*").alias("readings"))
    )
    regraded = grading.congestion_grade(
        F.expr("occupancy - occupancy_shift"),
        F.expr("speed - speed_shift"),
        F.col("road_class"),
    )
    return (
        histogram.withColumn(
            "occupancy_shift", F.explode(F.lit(list(occupancy_shifts)))
        )
        .withColumn("speed_shift", F.explode(F.lit(list(speed_shifts))))
        .withColumn("regraded", regraded)
        .withColumn("congested", grading.is_congested("regraded"))
        .groupBy("occupancy_shift", "speed_shift", "road_class")
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("sum(if(congested, readings, 0)) AS congested_readings"),
            F.expr(
                "sum(if(regraded <> congestion_level, readings, 0)) AS regraded_readings"
            ),
        )
    )


def compute_spillback(
    episodes: DataFrame, links: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Compute, per link, how often a downstream congestion episode is followed by an upstream one.

    Episodes from :func:`find_episodes` start on quarter hours, so an equi-join on a few exact lags
    replaces a range join.
    """
    slot_minutes = clock.QUARTER_HOUR // clock.MINUTE
    starts = materialize(
        episodes.select(
            "road_id", clock.slot("episode_start", clock.MINUTE).alias("minute")
        )
    )
    upstream_lags = (
        starts.withColumn(
            "lag",
            F.explode(
                F.lit(list(range(slot_minutes, within_minutes + 1, slot_minutes)))
            ),
        )
        .groupBy(
            F.col("road_id").alias("from_road_id"), F.expr("minute - lag AS minute")
        )
        .agg(F.min("lag").alias("lag"))
    )
    return (
        salted_join(
            links, starts.withColumnRenamed("road_id", "to_road_id"), "to_road_id"
        )
        .join(upstream_lags, ["from_road_id", "minute"], "left")
        .groupBy("from_road_id", "to_road_id")
        .agg(
            F.expr("count(*) AS downstream_episodes"),
            F.expr("count(lag) AS followed_episodes"),
            F.expr("count(lag) / count(*) AS followed_share"),
            F.expr("avg(lag) AS avg_lag_minutes"),
        )
    )


def build_alert_spans(readings: DataFrame, session_gap: int) -> DataFrame:
    """Aggregate congested readings per road and tumbling window of ``session_gap`` microseconds.

    Readings in one window are never further apart than the gap, so each row belongs to a single
    session, and a road has few rows regardless of its sensor count.
    """
    return (
        readings.filter("is_congested")
        .groupBy(
            "road_id", clock.slot("event_timestamp", session_gap).alias("interval")
        )
        .agg(
            F.expr("min(event_timestamp) AS first_alert"),
            F.expr("max(event_timestamp) AS last_alert"),
            F.expr("count(*) AS alerts"),
            F.expr("count_if(congestion_level = 'CRITICAL') AS critical_alerts"),
            F.expr("min(average_speed) AS min_speed"),
        )
        .drop("interval")
    )


def merge_spans(spans: DataFrame, session_gap: int) -> DataFrame:
    """Sessionize each road's spans by merging those at most ``session_gap`` microseconds apart.

    ``spans`` may contain :func:`build_alert_spans` output or previously merged sessions.
    """
    road_window = Window.partitionBy("road_id").orderBy("first_alert", "last_alert")
    preceding_window = road_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = clock.micros_between("reach", "first_alert") > session_gap
    return (
        spans.withColumn("reach", F.max("last_alert").over(preceding_window))
        .withColumn("session", F.count_if(is_new_session).over(road_window))
        .groupBy("road_id", "session")
        .agg(
            F.expr("min(first_alert) AS first_alert"),
            F.expr("max(last_alert) AS last_alert"),
            F.expr("sum(alerts) AS alerts"),
            F.expr("sum(critical_alerts) AS critical_alerts"),
            F.expr("min(min_speed) AS min_speed"),
        )
        .drop("session")
    )
