"""Sensor health checks: clock skew, outages, stuck values and installation mismatches.

``current_df`` is always the output of :func:`roadflow.operators.readings.deduplicate`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.operators.quantiles import exact_percentiles, build_histogram
from roadflow.operators.sequences import as_of_join, find_runs, with_previous
from roadflow.schemas import MEASURES
from roadflow.scratch import materialize
from roadflow.session import get_shuffle_partitions

REPORTING_INTERVAL = clock.QUARTER_HOUR
CLOCK_TOLERANCE_MS = 5000

# Timestamps lie within 2**_TIME_BITS microseconds of the epoch.
_TIME_BITS = 58
_QUARTERS_PER_MASK = 48


def clock_skew(
    readings_df: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Compute the skew between the epoch ``timestamp`` and the reported event time, per sensor and day."""
    skew_df = readings_df.filter(
        "sensor_id <> '' AND timestamp IS NOT NULL AND event_timestamp IS NOT NULL"
    ).select(
        "sensor_id",
        clock.slot("event_timestamp", clock.DAY).alias("day"),
        F.coalesce(
            F.try_subtract("timestamp", clock.slot("event_timestamp", 1000)),
            "timestamp",
        ).alias("skew"),
    )
    keys = ["day", "sensor_id"]
    percentiles = {"min_skew_ms": 0, "median_skew_ms": 0.5, "max_skew_ms": 1}
    return exact_percentiles(
        build_histogram(skew_df, keys, "skew"), keys, percentiles, interpolate=False
    ).select(
        "sensor_id",
        clock.epoch_day_to_date(F.col("day")).cast("string").alias("date"),
        F.col("size").alias("readings"),
        *percentiles,
        (~F.col("median_skew_ms").between(-tolerance_ms, tolerance_ms)).alias(
            "is_skewed"
        ),
    )


def detect_outages(current_df: DataFrame, gap_threshold_minutes: int = 45) -> DataFrame:
    """Find gaps longer than ``gap_threshold_minutes`` between a sensor's consecutive readings."""
    readings_df = current_df.select("sensor_id", "event_timestamp", "road_id")
    return (
        with_previous(readings_df, "sensor_id", "event_timestamp")
        .withColumn(
            "gap", clock.micros_between("previous.event_timestamp", "event_timestamp")
        )
        .filter(f"gap > {gap_threshold_minutes * clock.MINUTE}")
        .selectExpr(
            "sensor_id",
            "previous.event_timestamp AS gap_start",
            "event_timestamp AS gap_end",
            "previous.road_id AS road_id",
            "previous.road_id <> road_id AS road_changed",
            f"(gap + {REPORTING_INTERVAL // 2}) div {REPORTING_INTERVAL} - 1 AS missed_readings",
        )
    )


def detect_stuck_runs(current_df: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of consecutive readings in which all three of a sensor's measures are unchanged."""
    return (
        find_runs(current_df, "sensor_id", "event_timestamp", MEASURES, min_readings)
        .dropna(subset=list(MEASURES))
        .selectExpr(
            "sensor_id",
            "first_time AS run_start",
            "last_time AS run_end",
            "rows AS readings",
            *MEASURES,
        )
    )


def assignment_history(current_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's road assignment from its readings."""
    return find_runs(
        current_df, "sensor_id", "event_timestamp", ["road_id"]
    ).selectExpr(
        "sensor_id",
        "int(run) AS version",
        "road_id",
        "first_time AS valid_from",
        "next_time AS valid_to",
        "last_time AS last_seen",
        "rows AS readings",
    )


def availability(
    readings_df: DataFrame, installs_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the daily fraction of quarter hours in which each sensor reported while installed."""
    start, end = (
        clock.epoch_micros(day) // clock.QUARTER_HOUR
        for day in (first_day, last_day + timedelta(days=1))
    )
    return availability_in_quarters(readings_df, installs_df, start, end)


def availability_in_quarters(
    readings_df: DataFrame, installs_df: DataFrame, start: int, end: int
) -> DataFrame:
    """Compute :func:`availability` over ``[start, end)``, given in quarter hours since the epoch.

    Each half day is encoded as a bitmask with one bit per quarter hour. A bitwise OR then deduplicates
    readings and merges overlapping installations, so the join has only two rows per sensor and day.
    """
    width = _QUARTERS_PER_MASK

    def ceil_to_quarter(ts_col: str) -> str:
        return f"(unix_micros({ts_col}) + pmod(-unix_micros({ts_col}), {clock.QUARTER_HOUR})) div {clock.QUARTER_HOUR}"

    def mask_before(quarter_col: str) -> str:
        return f"(shiftleft(1L, int(least(greatest({quarter_col} - half * {width}, 0), {width}))) - 1)"

    expected_df = (
        installs_df.filter("sensor_id IS NOT NULL AND installed_at IS NOT NULL")
        .selectExpr(
            "sensor_id",
            f"greatest({ceil_to_quarter('installed_at')}, {start}) AS since",
            f"least({ceil_to_quarter('removed_at')}, {end}) AS until",
        )
        .filter("since < until")
        .selectExpr(
            "*",
            f"explode(sequence(since div {width}, (until - 1) div {width})) AS half",
        )
        .groupBy("sensor_id", "half")
        .agg(
            F.expr(
                f"bit_or({mask_before('until')} - {mask_before('since')}) AS expected"
            )
        )
    )
    reported_df = (
        readings_df.withColumn(
            "quarter", clock.slot("event_timestamp", clock.QUARTER_HOUR)
        )
        .filter(f"quarter >= {start} AND quarter < {end}")
        .groupBy("sensor_id", F.expr(f"quarter div {width} AS half"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(quarter % {width}))) AS reported"))
    )
    return (
        expected_df.join(reported_df, ["sensor_id", "half"], "left")
        .groupBy(
            "sensor_id",
            clock.epoch_day_to_date(F.expr("half div 2")).cast("string").alias("date"),
        )
        .agg(
            F.expr("sum(bit_count(expected)) AS expected_quarters"),
            F.expr(
                "sum(bit_count(expected & coalesce(reported, 0))) AS reported_quarters"
            ),
        )
        .withColumn("availability", F.expr("reported_quarters / expected_quarters"))
    )


def installation_timeline(installs_df: DataFrame) -> DataFrame:
    """Return the active ``install``, or null, at each ``moment`` (epoch microseconds) where it may change.

    Installations can overlap; the active one is the most recent that has not been removed. Comparing
    every boundary with every installation of a sensor would be quadratic. Instead, as in a segment
    tree, each interval is split into aligned power-of-two blocks and the latest installation is kept
    per block. Each boundary then looks up only the one block per level that contains it.

    Blocks and lookups outnumber the input rows dozens of times over, which Spark's size estimates miss.
    Both sides are therefore explicitly repartitioned and use a sort-merge join instead of a broadcast.
    """
    num_partitions = get_shuffle_partitions(installs_df.sparkSession)
    end_expr = f"coalesce(until, {1 << _TIME_BITS})"
    intervals_df = installs_df.selectExpr(
        "sensor_id",
        "unix_micros(installed_at) AS since",
        "unix_micros(removed_at) AS until",
        "struct(installed_at, install_id, road_id, lane) AS install",
    ).filter(f"sensor_id IS NOT NULL AND since < {end_expr}")
    level = F.explode(F.sequence(F.lit(0), F.lit(_TIME_BITS)))
    # Blocks in [low, high) lie inside the interval. Keep only an unpaired block at either end,
    # because the pairs in between are covered by the next level.
    edge_blocks_expr = (
        "array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))"
    )
    blocks_df = (
        intervals_df.repartition(num_partitions, "since", "until", "sensor_id")
        .withColumn("level", level)
        .selectExpr(
            "*",
            "shiftright(since - 1, level) + 1 AS low",
            f"shiftright({end_expr}, level) AS high",
        )
        .filter("low < high")
        .selectExpr("*", f"explode({edge_blocks_expr}) AS block")
        .filter("block IS NOT NULL")
        .groupBy("block", "level", "sensor_id")
        .agg(F.max("install").alias("install"))
    )
    return (
        intervals_df.selectExpr(
            "sensor_id", "explode(array_compact(array(since, until))) AS moment"
        )
        .repartition(num_partitions, "moment", "sensor_id")
        .distinct()
        .withColumn("level", level)
        .withColumn("block", F.expr("shiftright(moment, level)"))
        .join(blocks_df.hint("merge"), ["block", "level", "sensor_id"], "left")
        .filter("install IS NOT NULL OR level = 0")
        .groupBy("moment", "sensor_id")
        .agg(F.max("install").alias("install"))
    )


def with_installation(current_df: DataFrame, installs_df: DataFrame) -> DataFrame:
    """Add the ``install`` active at each reading's time, and any mismatch reason as ``problem``."""
    known_sensors_df = (
        installs_df.filter("sensor_id IS NOT NULL").select("sensor_id").distinct()
    )
    changes_df = materialize(
        installation_timeline(installs_df)
        .unionByName(
            known_sensors_df.withColumn("moment", F.lit(-(1 << _TIME_BITS))),
            allowMissingColumns=True,
        )
        .selectExpr(
            "sensor_id",
            "timestamp_micros(moment) AS event_timestamp",
            "struct(install) AS state",
        )
    )
    return as_of_join(
        current_df, changes_df, "sensor_id", "event_timestamp"
    ).selectExpr(
        *current_df.columns,
        "state.install",
        """CASE WHEN state IS NULL THEN 'unknown_sensor'
                WHEN state.install IS NULL THEN 'not_installed'
                WHEN state.install.road_id <> road_id THEN 'wrong_road'
                WHEN state.install.lane <> lane THEN 'wrong_lane' END AS problem""",
    )


def registry_mismatches(current_df: DataFrame, installs_df: DataFrame) -> DataFrame:
    """Return the readings that do not match the installation log."""
    readings_df = materialize(
        current_df.select("sensor_id", "event_timestamp", "road_id", "lane")
    )
    return (
        with_installation(readings_df, installs_df)
        .filter("problem IS NOT NULL")
        .selectExpr(
            *readings_df.columns,
            "problem",
            "install.install_id",
            "install.road_id AS registered_road_id",
            "install.lane AS registered_lane",
        )
    )
