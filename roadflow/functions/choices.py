"""CASE expressions built from rule tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    first_case, *other_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in other_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
