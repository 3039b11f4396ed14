"""Congestion grades for individual readings and severity levels for hotspots."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.choices import first_match
from roadflow.functions.numbers import is_finite

OTHER_ROADS = "other"

# Per road class, most severe grade first: (occupancy above, in percent; or speed below, in km/h).
GRADE_THRESHOLDS = {
    "autoroute": {"CRITICAL": (85, 40), "HIGH": (70, 60), "MEDIUM": (50, 80)},
    "boulevard": {"CRITICAL": (80, 20), "HIGH": (65, 30), "MEDIUM": (45, 40)},
    OTHER_ROADS: {"CRITICAL": (75, 10), "HIGH": (60, 15), "MEDIUM": (40, 20)},
}
GRADES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
CONGESTED_GRADES = ("HIGH", "CRITICAL")

# Hotspot severity labels and the mean occupancy each must exceed; MODERATE is the default.
EXTREME = "EXTRÊME"
SEVERE = "ÉLEVÉE"
MODERATE = "MODÉRÉE"
SEVERITY_THRESHOLDS = {EXTREME: 80, SEVERE: 70}


def road_class(road_type: Column) -> Column:
    """Map a road type to its key in :data:`GRADE_THRESHOLDS`."""
    return F.when(road_type.isin(*GRADE_THRESHOLDS), road_type).otherwise(OTHER_ROADS)


def congestion_grade(occupancy: Column, speed: Column, road_type: Column) -> Column:
    """Return the most severe grade with a strictly crossed threshold; null unless both measures are finite."""

    def build_grade_expr(thresholds: Mapping[str, tuple[int, int]]) -> Column:
        cases = (
            ((occupancy > upper) | (speed < lower), grade)
            for grade, (upper, lower) in thresholds.items()
        )
        return first_match(cases, GRADES[0])

    grade_exprs = {
        name: build_grade_expr(thresholds)
        for name, thresholds in GRADE_THRESHOLDS.items()
    }
    fallback = grade_exprs.pop(OTHER_ROADS)
    grade = first_match(
        ((road_type == name, expr) for name, expr in grade_exprs.items()), fallback
    )
    return F.when(is_finite(occupancy) & is_finite(speed), grade)


@cache
def reading_grade() -> Column:
    """Apply :func:`congestion_grade` to the standard reading columns."""
    return congestion_grade(
        F.col("occupancy_rate"), F.col("average_speed"), F.col("road_type")
    )


def is_congested(grade_col: str) -> Column:
    """Return whether a grade counts as congestion; false for a null grade."""
    return F.col(grade_col).isin(*CONGESTED_GRADES).eqNullSafe(True)


def severity(mean_occupancy_col: str) -> Column:
    """Map a hotspot's mean occupancy to its severity label."""
    cases = (
        (F.col(mean_occupancy_col) > threshold, label)
        for label, threshold in SEVERITY_THRESHOLDS.items()
    )
    return first_match(cases, MODERATE)
