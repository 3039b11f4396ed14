"""Per-road performance metrics: time series, profiles, peaks, reliability, delay and capacity.

``current_df`` is always the output of :func:`roadflow.operators.readings.deduplicate`. Windows
partitioned by road alone only run on rows pre-aggregated into time buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.functions.numbers import to_billionths, mean_of_billionths
from roadflow.functions.validation import DEFAULT_LANE
from roadflow.operators.common import find_hot_keys, salted_join
from roadflow.operators.quantiles import exact_percentiles, build_histogram
from roadflow.scratch import materialize

# Readings that share these keys are compared against the same baseline.
BASELINE_KEYS = ("road_id", "is_weekend", "hour_of_day")
SPEED_BASELINE_SCHEMA = (
    "road_id string, is_weekend boolean, hour_of_day int, readings bigint, total double"
)

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745


def with_baseline_keys(df: DataFrame) -> DataFrame:
    """Add the calendar columns of :data:`BASELINE_KEYS`, derived from ``event_timestamp``."""
    return df.withColumns(
        {
            "is_weekend": clock.is_weekend("event_timestamp"),
            "hour_of_day": clock.utc_hour("event_timestamp"),
        }
    )


def hourly_series(current_df: DataFrame) -> DataFrame:
    """Aggregate readings across sensors into one row per road and hour."""
    hour_start = clock.slot_start(clock.slot("event_timestamp", clock.HOUR), clock.HOUR)
    return (
        current_df.groupBy("road_id", hour_start.alias("hour_start"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count(DISTINCT sensor_id) AS sensors"),
            F.expr("count_if(is_congested) AS congested_readings"),
            F.expr("avg(vehicle_count) AS avg_vehicle_count"),
            F.expr("avg(average_speed) AS avg_speed"),
            F.expr("avg(occupancy_rate) AS avg_occupancy_rate"),
        )
        .withColumn("is_congested", F.expr("2 * congested_readings >= readings"))
    )


def fill_speed_gaps(hourly_df: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate :func:`hourly_series` speeds between observations at most ``max_hours`` apart."""
    road_window = Window.partitionBy("road_id").orderBy("hour")
    return (
        hourly_df.filter("avg_speed IS NOT NULL")
        .withColumn("hour", clock.slot("hour_start", clock.HOUR))
        .withColumns(
            {
                "gap": F.lead("hour").over(road_window) - F.col("hour"),
                "rise": F.lead("avg_speed").over(road_window) - F.col("avg_speed"),
            }
        )
        .selectExpr(
            "*", f"explode(sequence(0, if(gap <= {max_hours}, gap - 1, 0))) AS step"
        )
        .select(
            "road_id",
            clock.slot_start(F.expr("hour + step"), clock.HOUR).alias("hour_start"),
            F.expr("if(step = 0, avg_speed, avg_speed + rise * step / gap) AS speed"),
            F.expr("step > 0 AS is_filled"),
        )
    )


def peak_hours(current_df: DataFrame) -> DataFrame:
    """Find the busiest four consecutive quarter hours per road and day, breaking ties by earliest start."""
    slots_per_hour = clock.HOUR // clock.QUARTER_HOUR
    slots_per_day = clock.DAY // clock.QUARTER_HOUR
    start_slots = f"sequence(greatest(place - {slots_per_hour - 1}, 0), least(place, {slots_per_day - slots_per_hour}))"
    return (
        current_df.filter("vehicle_count > 0")
        .groupBy(
            "road_id",
            clock.slot("event_timestamp", clock.QUARTER_HOUR).alias("quarter"),
        )
        .agg(F.sum("vehicle_count").alias("volume"))
        .selectExpr(
            "*",
            f"pmod(quarter, {slots_per_day}) AS place",
            "quarter - place AS midnight",
        )
        .repartition("road_id", "midnight")
        .withColumn(
            "day_vehicles",
            F.sum("volume").over(Window.partitionBy("road_id", "midnight")),
        )
        .withColumn("start", F.expr(f"explode({start_slots})"))
        .groupBy("road_id", "midnight", "day_vehicles", "start")
        .agg(F.expr("sum(volume) AS volume"), F.expr("max(volume) AS busiest"))
        .groupBy("road_id", "midnight", "day_vehicles")
        .agg(F.expr("min(struct(-volume AS deficit, start, busiest)) AS peak"))
        .withColumn(
            "peak_start",
            clock.slot_start(F.expr("midnight + peak.start"), clock.QUARTER_HOUR),
        )
        .select(
            "road_id",
            clock.utc_date("peak_start").alias("date"),
            "peak_start",
            F.expr("-peak.deficit AS peak_vehicles"),
            "day_vehicles",
            F.expr(
                f"-peak.deficit / ({slots_per_hour} * peak.busiest) AS peak_hour_factor"
            ),
        )
    )


def build_daily_profiles(current_df: DataFrame) -> DataFrame:
    """Compute each road's typical traffic by hour of day, separately for weekdays and weekends."""
    return (
        with_baseline_keys(current_df.filter("average_speed IS NOT NULL"))
        .groupBy(*BASELINE_KEYS)
        .agg(
            F.expr("count(*) AS readings"),
            F.count_distinct(clock.slot("event_timestamp", clock.DAY)).alias("days"),
            F.expr("avg(average_speed) AS avg_speed"),
            F.expr(
                "stddev_samp(average_speed) * int(min(average_speed) < max(average_speed))"
            ).alias("stddev_speed"),
            F.expr("avg(vehicle_count) AS avg_vehicle_count"),
            F.expr("count_if(is_congested) / count(*) AS congested_share"),
        )
    )


def speed_baselines(current_df: DataFrame, min_readings: int = 8) -> DataFrame:
    """Compute the exact sum and count of speeds for each baseline group with at least ``min_readings``."""
    return (
        with_baseline_keys(current_df.filter("average_speed IS NOT NULL"))
        .groupBy(*BASELINE_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.sum(to_billionths("average_speed")).alias("total"),
        )
        .filter(f"readings >= {min_readings} AND total > 0")
    )


def filter_slower_than_baseline(
    readings_df: DataFrame, baselines_df: DataFrame, factor: int = 2
) -> DataFrame:
    """Keep readings that are more than ``factor`` times slower than their :func:`speed_baselines` mean."""
    return (
        with_baseline_keys(readings_df)
        .join(baselines_df, list(BASELINE_KEYS))
        .filter(
            to_billionths("average_speed") * F.col("readings") * factor < F.col("total")
        )
        .withColumn("baseline_speed", mean_of_billionths("total", "readings"))
        .selectExpr(
            "message_id",
            "road_id",
            "event_timestamp",
            "average_speed",
            "baseline_speed",
            "average_speed / baseline_speed AS speed_ratio",
        )
    )


def speed_reliability(current_df: DataFrame) -> DataFrame:
    """Compute exact speed percentiles and the planning time index per road and time period."""
    keys = ["road_id", "time_period"]
    moving_df = current_df.filter("average_speed > 0").withColumn(
        "time_period", clock.time_period("hour_of_day")
    )
    histogram_df = build_histogram(moving_df, keys, "average_speed").withColumn(
        "time_period", F.expr("explode(array(time_period, 'all day'))")
    )
    percentiles = {"p05_speed": 0.05, "p50_speed": 0.5, "p85_speed": 0.85}
    free_flow_speed = F.expr(
        "max(if(time_period = 'all day', p85_speed, NULL)) OVER (PARTITION BY road_id)"
    )
    return (
        exact_percentiles(histogram_df, keys, percentiles)
        .withColumn("free_flow_speed", free_flow_speed)
        .filter("time_period <> 'all day'")
        .selectExpr(
            *keys,
            "size AS readings",
            *percentiles,
            "free_flow_speed",
            "free_flow_speed / p05_speed AS planning_time_index",
        )
    )


def speed_anomalies(
    current_df: DataFrame, min_readings: int = 12, limit: float = 3.5
) -> DataFrame:
    """Return readings whose absolute modified z-score within their baseline group exceeds ``limit``."""
    keys = list(BASELINE_KEYS)
    readings_df = materialize(
        with_baseline_keys(current_df.filter("average_speed IS NOT NULL")).select(
            "sensor_id", "event_timestamp", *keys, "average_speed"
        )
    )
    histogram_df = build_histogram(readings_df, keys, "average_speed")
    medians_df = exact_percentiles(histogram_df, keys, {"median_speed": 0.5}).filter(
        f"size >= {min_readings}"
    )
    deviations_df = histogram_df.join(medians_df, keys).selectExpr(
        *keys, "median_speed", "abs(value - median_speed) AS value", "weight"
    )
    mad_df = exact_percentiles(
        materialize(deviations_df), [*keys, "median_speed"], {"mad_speed": 0.5}
    )
    join_key = F.struct(*keys).alias("situation")
    baselines_df = mad_df.filter("mad_speed >= 0.001").select(
        join_key, "median_speed", "mad_speed"
    )
    return (
        salted_join(
            readings_df.select("*", join_key),
            baselines_df,
            "situation",
            rows_per_salt=100_000,
        )
        .selectExpr(
            "sensor_id",
            "event_timestamp",
            "road_id",
            "average_speed",
            "median_speed",
            "mad_speed",
            f"try_divide({NORMAL_MAD}D * (average_speed - median_speed), mad_speed) AS score",
        )
        .filter(f"abs(score) > {limit}")
    )


def vehicle_delay(current_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Compute vehicle-kilometres travelled and hours of delay per road and day.

    Delay is clipped at the road's speed limit, so it cannot be summed before the join. Readings are
    pre-aggregated by speed instead, which avoids join skew on high-volume roads.
    """
    lookup_df = roads_df.filter("length_m > 0 AND speed_limit > 0").drop("road_type")
    return (
        current_df.filter("vehicle_count > 0 AND average_speed > 0")
        .groupBy("road_id", "date", "average_speed", "is_congested")
        .agg(F.expr("count(*) AS readings"), F.expr("sum(vehicle_count) AS vehicles"))
        .join(lookup_df, "road_id")
        .withColumn("km", F.expr("double(vehicles) * length_m / 1000"))
        .withColumn(
            "delay", F.expr("km * greatest(1 / average_speed - 1 / speed_limit, 0)")
        )
        .groupBy("road_id", "date", "zone")
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("sum(km) AS vehicle_km"),
            F.expr("sum(delay) AS delay_hours"),
            F.expr("sum(if(is_congested, delay, 0)) AS congested_delay_hours"),
        )
    )


def lane_imbalance(current_df: DataFrame) -> DataFrame:
    """Compute each lane's share of its road's daily traffic and its speed relative to the road average."""
    road_day_window = Window.partitionBy("road_id", "date")
    return (
        current_df.filter("vehicle_count > 0 AND average_speed > 0")
        .fillna({"lane": DEFAULT_LANE})
        .groupBy("road_id", "date", "lane")
        .agg(
            F.expr("sum(vehicle_count) AS vehicles"),
            F.expr("sum(vehicle_count * average_speed) AS speeds"),
        )
        .withColumns(
            {
                "lanes": F.count("*").over(road_day_window),
                "road_vehicles": F.sum("vehicles").over(road_day_window),
                "road_speeds": F.sum("speeds").over(road_day_window),
            }
        )
        .filter("lanes >= 2")
        .selectExpr(
            "road_id",
            "date",
            "lane",
            "vehicles",
            "vehicles / road_vehicles AS vehicle_share",
            "speeds / vehicles AS avg_speed",
            "speeds / vehicles / (road_speeds / road_vehicles) AS speed_ratio",
        )
    )


def rolling_speed(
    current_df: DataFrame, window_minutes: int = 60, rows_per_task: int = 100_000
) -> DataFrame:
    """For each reading, compute its road's mean speed and reading counts over the preceding ``window_minutes``.

    A sliding frame would recompute every window, in a single task per road. Instead, time is split into
    window-sized blocks. Each window is a prefix of its own block plus a suffix of the previous one, so
    every reading is replicated into the next block and two running sums give both parts. To handle skew,
    blocks over ``rows_per_task`` rows are split into slices, each combined with the other slices' subtotals.
    """
    window_micros = window_minutes * clock.MINUTE
    block_keys = ["block", "road_id"]
    metrics = {
        "window_readings": "1",
        "window_congested": "int(is_congested)",
        "speeds": "coalesce(average_speed, 0)",
        "known": "int(average_speed IS NOT NULL)",
    }
    readings_df = current_df.select(
        "sensor_id", "event_timestamp", "road_id", "is_congested", "average_speed"
    )
    df = (
        materialize(readings_df)
        .withColumn("carried", F.expr("explode(array(0, 1))"))
        .withColumn(
            "block", clock.slot("event_timestamp", window_micros) + F.col("carried")
        )
        .withColumn(
            "offset", F.expr(f"pmod(unix_micros(event_timestamp), {window_micros})")
        )
        .drop("event_timestamp")
    )
    max_block_sizes_df = (
        df.groupBy(*block_keys)
        .count()
        .groupBy("road_id")
        .agg(F.max("count").alias("count"))
    )
    hot_keys_df = materialize(
        find_hot_keys(max_block_sizes_df, "road_id", rows_per_task)
    )
    slice_width = f"ceil({window_micros} / ceil(count / {rows_per_task}))"
    df = df.join(F.broadcast(hot_keys_df), "road_id", "left").withColumn(
        "slice", F.expr(f"offset div {slice_width}")
    )

    def sum_window(
        current_expr: str,
        previous_expr: str,
        keys: list[str],
        order_col: str,
        frame_end: int,
    ) -> Column:
        prefix_window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )
        suffix_window = (
            Window.partitionBy(*keys)
            .orderBy(F.desc(order_col))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        sums = (
            F.expr(f"sum({current_expr})").over(prefix_window),
            F.expr(f"sum({previous_expr})").over(suffix_window),
        )
        return F.coalesce(sums[0], F.lit(0)) + F.coalesce(sums[1], F.lit(0))

    terms = {
        name: (f"(1 - carried) * {expr}", f"carried * {expr}")
        for name, expr in metrics.items()
    }
    within_slice = {
        name: sum_window(*exprs, [*block_keys, "slice"], "offset", 0)
        for name, exprs in terms.items()
    }
    totals_df = df.withColumns(within_slice).filter("carried = 0")
    if not hot_keys_df.isEmpty():
        sums = (
            F.expr(f"struct(sum({a}) AS own, sum({b}) AS carried) AS {name}")
            for name, (a, b) in terms.items()
        )
        cross_slice = (
            sum_window(f"{name}.own", f"{name}.carried", block_keys, "slice", -1).alias(
                name
            )
            for name in metrics
        )
        slice_totals_df = (
            df.filter("slice IS NOT NULL").groupBy(*block_keys, "slice").agg(*sums)
        )
        cross_slice_df = slice_totals_df.select(
            *block_keys, "slice", F.struct(*cross_slice).alias("outside")
        )
        totals_df = totals_df.join(
            cross_slice_df, [*block_keys, "slice"], "left"
        ).withColumns(
            {name: F.expr(f"{name} + coalesce(outside.{name}, 0)") for name in metrics}
        )
    return totals_df.selectExpr(
        "sensor_id",
        f"timestamp_micros(block * {window_micros} + offset) AS event_timestamp",
        "road_id",
        "window_readings",
        "window_congested",
        "try_divide(speeds, known) AS rolling_speed",
    )


def flow_occupancy_curve(
    current_df: DataFrame, bucket_width: int = 5, min_readings: int = 10
) -> DataFrame:
    """Compute mean flow and speed per occupancy bucket, flagging each road's highest-flow bucket as capacity."""
    capacity_window = Window.partitionBy("road_id").orderBy(
        F.desc("eligible"), F.desc("avg_vehicle_count"), "band_start"
    )
    bucket_start = f"int(least(floor(occupancy_rate), 99) div {bucket_width} * {bucket_width}) AS band_start"
    return (
        current_df.filter("occupancy_rate BETWEEN 0 AND 100")
        .dropna(subset=["vehicle_count", "average_speed"])
        .groupBy("road_id", F.expr(bucket_start))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(vehicle_count) AS avg_vehicle_count"),
            F.expr("avg(average_speed) AS avg_speed"),
        )
        .withColumn("eligible", F.col("readings") >= min_readings)
        .withColumn(
            "is_capacity",
            F.col("eligible") & (F.row_number().over(capacity_window) == 1),
        )
        .drop("eligible")
    )


def speed_occupancy_fit(current_df: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least-squares linear regression of speed on occupancy for each road."""
    return (
        current_df.filter("average_speed > 0 AND occupancy_rate IS NOT NULL")
        .groupBy("road_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("avg(average_speed) AS mean_speed"),
            F.expr("avg(occupancy_rate) AS mean_occupancy"),
            F.expr("var_pop(average_speed) AS speed_variance"),
            F.expr("var_pop(occupancy_rate) AS occupancy_variance"),
            F.expr("covar_pop(average_speed, occupancy_rate) AS covariance"),
            F.expr("min(average_speed) < max(average_speed) AS speed_varies"),
            F.expr("min(occupancy_rate) < max(occupancy_rate) AS occupancy_varies"),
        )
        .filter(f"readings >= {min_readings} AND occupancy_varies")
        .withColumn(
            "slope",
            F.expr("if(speed_varies, try_divide(covariance, occupancy_variance), 0)"),
        )
        .withColumn("free_flow_speed", F.expr("mean_speed - slope * mean_occupancy"))
        .selectExpr(
            "road_id",
            "readings",
            "free_flow_speed",
            "slope",
            "if(speed_varies, least(slope * covariance / speed_variance, 1), NULL) AS r_squared",
            "if(slope < -0.001, -free_flow_speed / slope, NULL) AS jam_occupancy",
        )
    )


def weekday_profiles(current_df: DataFrame) -> DataFrame:
    """Compute each road's mean weekday occupancy by hour, keeping only roads with data for all 24 hours."""
    return (
        with_baseline_keys(current_df)
        .filter("occupancy_rate IS NOT NULL AND NOT is_weekend")
        .groupBy("road_id", "hour_of_day")
        .agg(
            F.sum(to_billionths("occupancy_rate")).alias("total"),
            F.count("*").alias("readings"),
        )
        .withColumn("mean", mean_of_billionths("total", "readings"))
        .groupBy("road_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour_of_day, mean))).mean AS profile"
            )
        )
        .filter("size(profile) = 24")
    )
