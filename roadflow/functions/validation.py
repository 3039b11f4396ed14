"""Strict and storage validation rules for messages.

The ingestor's strict rules check coerced values and apply to the validated table and the live
alerts. The storage rules are more lenient, do no coercion, and are the lake's only validation.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.choices import first_match

# Values and inclusive ranges that the strict rules accept.
ROAD_TYPES = ("autoroute", "boulevard", "avenue", "rue")
STRICT_RANGES = {
    "vehicle_count": (0, 500),
    "average_speed": (0, 200),
    "occupancy_rate": (0, 100),
}
DEFAULT_LANE = "Voie_1"

# Keys and inclusive ranges that the storage rules require.
STORAGE_REQUIRED_KEYS = (
    "sensor_id",
    "road_id",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
    "event_time",
)
STORAGE_RANGES = {
    "vehicle_count": (0, 1000),
    "average_speed": (0, 300),
    "occupancy_rate": (0, 100),
}


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null; null if all pass."""
    return first_match(
        (~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )


@cache
def strict_reason() -> Column:
    """Return the first strict rule that a decoded message fails."""
    return first_failed_rule(
        {
            "decode": F.col("status") == "object",
            "sensor_id": F.col("sensor_id") != "",
            "road_id": F.col("road_id") != "",
            "road_type": F.col("road_type").isin(*ROAD_TYPES),
            "zone": F.col("zone") != "",
            **{
                name: F.col(name).between(*bounds)
                for name, bounds in STRICT_RANGES.items()
            },
            "event_time": F.col("event_timestamp").isNotNull(),
            "timestamp": F.col("timestamp").isNotNull(),
        }
    )


@cache
def storage_reason() -> Column:
    """Return the first storage rule that a decoded message fails."""
    range_checks = (
        F.col("sent_count" if name == "vehicle_count" else name).between(*bounds)
        for name, bounds in STORAGE_RANGES.items()
    )
    return first_failed_rule(
        {
            "decode": F.col("status") == "object",
            "missing_key": ~F.arrays_overlap(
                "absent", F.lit(list(STORAGE_REQUIRED_KEYS))
            ),
            "not_number": ~F.arrays_overlap("mistyped", F.lit(list(STORAGE_RANGES))),
            "out_of_range": reduce(and_, range_checks),
            "event_time": F.col("event_timestamp").isNotNull(),
        }
    )
