"""Sensor fault detection: rank sensors for maintenance by their deviation from the rest of the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.operators.readings import filter_attributable, deduplicate
from roadflow.operators.roads import NORMAL_MAD
from roadflow.operators.sensors import (
    CLOCK_TOLERANCE_MS,
    REPORTING_INTERVAL,
    availability_in_quarters,
    with_installation,
)
from roadflow.operators.sequences import with_running_totals, with_previous
from roadflow.schemas import MEASURES
from roadflow.scratch import materialize

# Minimum scale used to standardise each symptom, applied even if the fleet has zero variance.
SYMPTOM_SCALES = {
    "missing_values": 0.02,  # fraction of readings with a null measure
    "frozen_values": 0.02,  # fraction that repeat the previous reading despite a positive vehicle count
    "silence": 0.05,  # fraction of expected readings missing while the sensor was installed
    "unreadable_time": 0.05,  # fraction with an unparseable event time
    "clock_error": 0.1,  # fraction with clock skew between their two timestamps
    "misregistered": 0.1,  # fraction inconsistent with the installation log
    "speed_bias": 0.03,  # mean log ratio of speed to the road's other sensors, adjusted for lane
    "occupancy_bias": 0.05,  # the same for occupancy
}

# Additive smoothing: healthy pseudo-readings added to each rate, so small samples cannot rank first by chance.
_SMOOTHING_COUNT = 20
# The observation window spans the first to last quarter hour reaching this fraction of the peak sensor count.
_OBSERVED_SHARE = 0.2
_OUTLIER_THRESHOLD = 3.5


def compute_symptoms(readings: DataFrame, installs: DataFrame) -> DataFrame:
    """Compute each sensor's number of ``readings`` and every symptom in :data:`SYMPTOM_SCALES`.

    Includes sensors that sent any reading, even an unparseable one, or were installed during the observation
    window. A sensor with no logged installation in that window is assumed to be installed between its
    consecutive readings from the same road.
    """
    deduplicated = materialize(
        deduplicate(readings).select(
            "sensor_id", "event_timestamp", "road_id", "lane", *MEASURES
        )
    )

    def smoothed_rate_sql(condition: str) -> str:
        return f"count_if({condition}) / (count(*) + {_SMOOTHING_COUNT})"

    is_incomplete = " OR ".join(f"{name} IS NULL" for name in MEASURES)
    is_repeated = " AND ".join(f"{name} = previous.{name}" for name in MEASURES)
    start_slot, end_slot = _find_observation_window(deduplicated)
    is_outage = f"""previous.road_id = road_id AND gap >= {REPORTING_INTERVAL}
        AND unix_micros(previous.event_timestamp) >= {start_slot * clock.QUARTER_HOUR}
        AND unix_micros(event_timestamp) < {end_slot * clock.QUARTER_HOUR}"""
    missed_count = f"sum(if({is_outage}, rint(gap / {REPORTING_INTERVAL}) - 1, 0))"
    continuity = (
        with_previous(deduplicated.drop("lane"), "sensor_id", "event_timestamp")
        .withColumn(
            "gap", clock.micros_between("previous.event_timestamp", "event_timestamp")
        )
        .groupBy("sensor_id")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"{smoothed_rate_sql(is_incomplete)} AS missing_values"),
            F.expr(
                f"{smoothed_rate_sql(f'vehicle_count > 0 AND {is_repeated}')} AS frozen_values"
            ),
            F.expr(f"{missed_count} / (count(*) + {missed_count}) AS gaps"),
        )
    )
    is_skewed = (
        f"abs(double(timestamp) - unix_millis(event_timestamp)) > {CLOCK_TOLERANCE_MS}"
    )
    clock_errors = (
        filter_attributable(readings)
        .groupBy("sensor_id")
        .agg(F.expr(f"{smoothed_rate_sql(is_skewed)} AS clock_error"))
    )
    registration_errors = (
        with_installation(deduplicated.drop(*MEASURES), installs)
        .groupBy("sensor_id")
        .agg(F.expr(f"{smoothed_rate_sql('problem IS NOT NULL')} AS misregistered"))
    )
    parse_errors = (
        readings.filter("sensor_id <> ''")
        .withColumn("instant", clock.parse_event_time(F.col("event_time")))
        .groupBy("sensor_id")
        .agg(F.expr(f"{smoothed_rate_sql('instant IS NULL')} AS unreadable_time"))
    )
    missed_rate = f"sum(expected_quarters - reported_quarters) / (sum(expected_quarters) + {_SMOOTHING_COUNT})"
    availability = availability_in_quarters(
        deduplicated, installs.filter("sensor_id <> ''"), start_slot, end_slot
    )
    symptoms = parse_errors.join(
        availability.groupBy("sensor_id").agg(F.expr(f"{missed_rate} AS unheard")),
        "sensor_id",
        "full",
    )
    for sensor_stats in (
        continuity,
        clock_errors,
        registration_errors,
        _compute_sensor_biases(deduplicated),
    ):
        symptoms = symptoms.join(sensor_stats, "sensor_id", "left")
    return (
        symptoms.withColumn("silence", F.coalesce("unheard", "gaps"))
        .select("sensor_id", "readings", *SYMPTOM_SCALES)
        .fillna(0)
    )


def _find_observation_window(readings: DataFrame) -> tuple[int, int]:
    """Return the half-open range of quarter-hour slots the readings cover, robust to a few bad timestamps."""
    by_quarter = readings.groupBy(
        clock.slot("event_timestamp", clock.QUARTER_HOUR).alias("quarter")
    )
    sensor_counts = materialize(
        by_quarter.agg(F.count_distinct("sensor_id").alias("sensors"))
    )
    active_quarters = sensor_counts.filter(
        F.col("sensors")
        >= _OBSERVED_SHARE * sensor_counts.agg(F.max("sensors")).scalar()
    )
    return tuple(
        active_quarters.selectExpr(
            "coalesce(min(quarter), 0)", "coalesce(max(quarter) + 1, 0)"
        ).first()
    )


def _compute_sensor_biases(readings: DataFrame) -> DataFrame:
    """Compute each sensor's bias against peers on the same road and hour, adjusting for normal lane differences."""
    measures = ("speed", "occupancy")
    hourly_means = (
        readings.filter("average_speed > 0 AND occupancy_rate >= 0")
        .fillna({"lane": ""})
        .groupBy(
            "road_id",
            clock.slot("event_timestamp", clock.HOUR).alias("hour"),
            "sensor_id",
            "lane",
        )
        .agg(
            F.expr("avg(ln(average_speed)) AS speed"),
            F.expr("avg(log1p(occupancy_rate)) AS occupancy"),
        )
    )
    road_totals = hourly_means.groupBy("road_id", "hour").agg(
        F.expr("count(*) - 1 AS peers"),
        *(F.expr(f"sum({name}) AS road_{name}") for name in measures),
    )
    deviations = materialize(
        hourly_means.join(road_totals.filter("peers > 0"), ["road_id", "hour"])
        .groupBy("sensor_id", "lane")
        .agg(
            F.expr("count(*) AS hours"),
            *(
                F.expr(f"avg({name} - (road_{name} - {name}) / peers) AS {name}")
                for name in measures
            ),
        )
    )
    lane_medians = deviations.groupBy("lane").agg(
        *(F.expr(f"percentile_approx({name}, 0.5) AS lane_{name}") for name in measures)
    )
    smoothed_hours = f"(sum(hours) + {_SMOOTHING_COUNT})"
    return (
        deviations.join(lane_medians, "lane")
        .groupBy("sensor_id")
        .agg(
            *(
                F.expr(
                    f"abs(sum(hours * ({n} - lane_{n}))) / {smoothed_hours} AS {n}_bias"
                )
                for n in measures
            )
        )
    )


def rank_faults(symptoms: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_symptoms`, giving rank 1 to the most anomalous sensor.

    Each symptom is converted to a robust z-score, clipped at zero, using the fleet median and a standard
    deviation estimated from the upper quartile. This tolerates up to a quarter of the sensors sharing a
    fault. ``fault_score`` is the L2 norm of a sensor's z-scores, and ``main_symptom`` names the largest
    one if it exceeds the outlier threshold.
    """
    symptoms = materialize(symptoms)
    # An aggregate merges quantile sketches on an executor; observed metrics would collect every task's sketch.
    quantile_exprs = (
        f"percentile_approx({name}, array(0.5, 0.75)) AS {name}"
        for name in SYMPTOM_SCALES
    )
    fleet_quantiles = symptoms.selectExpr(*quantile_exprs).first()
    z_scores = {}
    for name, min_scale in SYMPTOM_SCALES.items():
        median, upper_quartile = fleet_quantiles[name] or (0.0, 0.0)
        scale = max((upper_quartile - median) / NORMAL_MAD, min_scale)
        z_scores[name] = f"greatest({name} - {median}D, 0) / {scale}D"
    labelled_scores = ", ".join(
        f"struct({sql} AS excess, '{name}' AS name)" for name, sql in z_scores.items()
    )
    scored = symptoms.selectExpr(
        "*",
        "true AS fleet",
        f"sqrt({' + '.join(f'pow({sql}, 2)' for sql in z_scores.values())}) AS fault_score",
        f"greatest({labelled_scores}) AS worst",
    )
    # Tied scores share a rank, so only the distinct scores need sorting.
    ranks = with_running_totals(
        scored.groupBy("fleet", "fault_score").agg(F.count("*").alias("ties")),
        key="fleet",
        block=F.expr("floor(-1000 * log1p(fault_score))"),
        order=[F.desc("fault_score")],
        amounts={"through": "ties"},
    )
    # Force a sort-merge join: both sides grow with the fleet but look broadcastable when compressed.
    return scored.join(ranks.hint("merge"), "fault_score").selectExpr(
        "sensor_id",
        "through - ties + 1 AS fault_rank",
        "fault_score",
        f"if(worst.excess > {_OUTLIER_THRESHOLD}, worst.name, NULL) AS main_symptom",
        "readings",
        *SYMPTOM_SCALES,
    )
