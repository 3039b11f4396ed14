"""Fixed-point arithmetic that gives exact decimal results at floating-point speed.

Sensors send decimals, and a KPI of 49.975 must be published as 49.98 regardless of row order.
Summing doubles cannot guarantee that, and Spark's high-precision decimals are slow and can overflow.
Published means are therefore summed as integer hundredths plus a remainder in integer billionths, which
is exact for hundreds of billions of readings, then divided and rounded using integer arithmetic.
Unrounded means need only a deterministic sum, for which integer billionths are enough.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLION = 1e9
_BILLIONTHS_PER_HUNDREDTH = 10**7


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def to_billionths(measure_col: str) -> Column:
    """Scale a decimal measure to an integer number of billionths."""
    return F.expr(f"rint({measure_col} * {BILLION}D)")


def mean_of_billionths(sum_col: str, count_col: str) -> Column:
    """Compute the mean in the original units from a sum of :func:`to_billionths` values and their count."""
    return F.expr(f"try_divide({sum_col}, {count_col} * {BILLION}D)")


def split_fixed_point(measure_col: str, prefix: str) -> dict[str, Column]:
    """Split a decimal measure into summable integer parts, ``<prefix>_hundredths`` and ``<prefix>_rest``."""
    hundredths = f"rint({measure_col} * 100D)"
    remainder = f"try_cast(rint(({measure_col} * 100D - {hundredths}) * {_BILLIONTHS_PER_HUNDREDTH}) AS bigint)"
    return {
        f"{prefix}_hundredths": F.expr(hundredths),
        f"{prefix}_rest": F.expr(remainder),
    }


def rounded_mean(prefix: str, count_col: str) -> Column:
    """Compute the mean from summed :func:`split_fixed_point` parts, to two decimals, ties away from zero."""
    hundredths = f"{prefix}_hundredths"
    half = _BILLIONTHS_PER_HUNDREDTH // 2
    sign = f"if({hundredths} * {_BILLIONTHS_PER_HUNDREDTH} + {prefix}_rest < 0, -1, 1)"
    # Rounding depends only on the number of whole half-hundredths in the absolute total.
    remainder = f"{sign} * {prefix}_rest"
    half_hundredths = f"2 * {sign} * bigint({hundredths}) + ({remainder} - pmod({remainder}, {half})) div {half}"
    return F.expr(f"""CASE WHEN {count_col} > 0 AND abs({hundredths}) < {2**53}D
                 THEN {sign} * (({half_hundredths} + {count_col}) div (2 * {count_col}))
                 ELSE rint(try_divide({hundredths}, {count_col})) END / 100D""")


def round_two_places(value: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(value, 2)


def percentage(numerator: str, denominator: str) -> Column:
    """Compute a percentage rounded to two decimal places; null if the denominator is zero."""
    return F.expr(f"round(try_divide(100 * {numerator}, {denominator}), 2)")
