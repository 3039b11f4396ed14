"""Exact percentiles computed without shuffling all of a large group's values to one partition."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.scratch import materialize

# Maximum number of distinct values per group to sort in a single task.
SORT_LIMIT = 200_000
_BUCKETS_PER_DOUBLING = 256


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences (``weight``) of each ``value`` per group and materialize the result for reuse."""
    histogram_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )
    return materialize(histogram_df)


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    interpolate: bool = True,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute ``size`` and the named ``percentiles`` for each group of a :func:`build_histogram` result.

    Percentile p (0 to 1) is at position p * (size - 1) in the sorted values. Fractional positions are
    interpolated linearly, or rounded down if ``interpolate`` is false. Keys and values must not be null.

    Measures have few decimal places, so even large groups usually have low cardinality and are sorted
    directly. If any group exceeds ``sort_limit`` distinct values, the input is first pruned to the
    buckets containing the target positions.
    """
    positions = {
        name: f"({fraction}D * (size - 1))" for name, fraction in percentiles.items()
    }
    if histogram_df.groupBy(*keys).count().filter(f"count > {sort_limit}").isEmpty():
        partition_keys = keys
        group_size = F.sum("weight").over(Window.partitionBy(*keys))
        candidates_df = histogram_df.withColumns(
            {"below": F.lit(0), "size": group_size}
        )
    else:
        partition_keys = [*keys, "band"]
        candidates_df = _select_target_buckets(histogram_df, keys, positions.values())

    def build_percentile_expr(position: str) -> str:
        lower, upper = (
            f"max(value) FILTER (WHERE {predicate})"
            for predicate in _build_position_predicates(position)
        )
        return (
            f"{lower} + {position} % 1 * ({upper} - {lower})" if interpolate else lower
        )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates_df.withColumn(
            "below",
            F.col("below") + F.sum("weight").over(running_window) - F.col("weight"),
        )
        .groupBy(*keys, "size")
        .agg(
            *(
                F.expr(f"{build_percentile_expr(position)} AS {name}")
                for name, position in positions.items()
            )
        )
    )


def _build_position_predicates(position: str) -> list[str]:
    """Build predicates testing whether a row's rank range contains the floor and the ceiling of ``position``."""
    return [
        f"{round_fn}({position}) BETWEEN below AND below + weight - 1"
        for round_fn in ("floor", "ceil")
    ]


def _select_target_buckets(
    histogram_df: DataFrame, keys: Sequence[str], positions: Iterable[str]
) -> DataFrame:
    """Filter the histogram to the narrow logarithmic buckets that contain ``positions``.

    Adds ``band`` (the bucket ID), ``size`` (the group size) and ``below`` (the value count in lower buckets).
    """
    magnitude = f"log2(1 + abs(double(value))) * {_BUCKETS_PER_DOUBLING}"
    bucketed_df = histogram_df.withColumn(
        "band", F.expr(f"floor(signum(value) * {magnitude})")
    )
    group_window = Window.partitionBy(*keys)
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "below",
            F.sum("weight").over(group_window.orderBy("band")) - F.col("weight"),
        )
        .withColumn("size", F.sum("weight").over(group_window))
        .filter(
            " OR ".join(
                predicate
                for position in positions
                for predicate in _build_position_predicates(position)
            )
        )
    )
    return bucketed_df.join(target_buckets_df.drop("weight"), [*keys, "band"])
