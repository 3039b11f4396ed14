"""Window operations that stay parallel under key skew.

A window partitioned by sensor or road sorts that key's entire history in one task. These operators
split each key's history into buckets, process each bucket independently, and combine the results using
one or two summary rows per bucket. The output is identical to that of a single window per key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.scratch import materialize

TIME_BUCKET_WIDTH = 6 * clock.HOUR
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_previous(
    df: DataFrame, key: str, time_col: str, width: int = TIME_BUCKET_WIDTH
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row for the same key, or null for the first row.

    Timestamps must be unique per key. Select only the required columns before calling.
    """
    row_struct = F.struct(*(name for name in df.columns if name != key))
    bucket_window = Window.partitionBy("slice", key).orderBy("at")
    # Both union branches use this step in full, so Spark shuffles once and reuses the exchange.
    lagged_df = df.select(
        key,
        clock.slot(time_col, width).alias("slice"),
        F.col(time_col).alias("at"),
        row_struct.alias("row"),
    ).withColumns(
        {
            "previous": F.lag("row").over(bucket_window),
            "next_at": F.lead("at").over(bucket_window),
        }
    )
    first_rows_df = (
        lagged_df.filter("previous IS NULL OR next_at IS NULL")
        .withColumn("across", F.lag("row").over(Window.partitionBy(key).orderBy("at")))
        .filter("previous IS NULL")
        .select(key, "row.*", "across")
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .select(key, "row.*", "previous")
        .union(first_rows_df)
    )


def find_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    min_rows: int = 1,
    width: int = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Find each key's maximal runs of at least ``min_rows`` consecutive rows with equal ``value_cols``.

    Returns the key, the value columns, ``run`` (1-based index among all of the key's runs),
    ``first_time``, ``last_time``, ``rows`` and ``next_time`` (when the values next changed).
    Comparisons are null-safe. Timestamps must be unique per key.
    """
    bucket_window = Window.partitionBy("slice", key).orderBy("first_time")
    partial_runs_df = materialize(
        df.select(
            key,
            clock.slot(time_col, width).alias("slice"),
            F.col(time_col).alias("first_time"),
            F.struct(*value_cols).alias("value"),
        )
        .withColumns(
            {
                "place": F.row_number().over(bucket_window),
                "opens": ~F.col("value").eqNullSafe(F.lag("value").over(bucket_window)),
                "closes": ~F.col("value").eqNullSafe(
                    F.lead("value").over(bucket_window)
                ),
                "next_time": F.lead("first_time").over(bucket_window),
            }
        )
        .filter("opens OR closes")
        .withColumn("end", F.struct("place", "first_time", "next_time"))
        .withColumns(
            {
                "piece": F.count_if("opens").over(
                    bucket_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
                "end": F.when(F.col("closes"), F.col("end")).otherwise(
                    F.lead("end").over(bucket_window)
                ),
            }
        )
        .filter("opens")
        .selectExpr(
            key,
            "slice",
            "piece",
            "value",
            "first_time",
            "end.first_time AS last_time",
            "end.place - place + 1 AS rows",
            "end.next_time",
        )
        # Keep short runs only at bucket boundaries, where they may be part of a longer run.
        .filter(f"rows >= {min_rows} OR piece = 1 OR next_time IS NULL")
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_previous_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(key_window)).cast("int")
    )
    bucket_offsets_df = (
        partial_runs_df.groupBy("slice", key)
        .agg(
            F.expr("max(piece) AS pieces"),
            F.expr("min(first_time) AS first_time"),
            F.expr("min_by(value, piece) AS opening"),
            F.expr("max_by(value, piece) AS closing"),
        )
        .withColumn("new_runs", F.col("pieces") - continues_previous_run)
        .select(
            key,
            "slice",
            (F.sum("new_runs").over(key_window) - F.col("pieces")).alias("offset"),
            F.lead("first_time").over(key_window).alias("next_slice_time"),
        )
    )
    return (
        partial_runs_df.join(bucket_offsets_df, ["slice", key])
        .groupBy(key, F.expr("offset + piece AS run"), "value")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(rows) AS rows"),
            F.expr("max_by(coalesce(next_time, next_slice_time), slice) AS next_time"),
        )
        .filter(f"rows >= {min_rows}")
        .select(key, "value.*", "run", "first_time", "last_time", "rows", "next_time")
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    block: Column,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
    output_filter: str = "true",
) -> DataFrame:
    """Add a per-key running total, including the current row, under each name in ``amounts``.

    ``block`` buckets a key's rows and must be non-decreasing in ``order``; neither it nor the key may
    be null. Null amounts count as zero. All rows contribute to the totals, but only those matching
    ``output_filter`` are returned.
    """
    block_window = Window.partitionBy("block", key).orderBy(*order)
    running_sums = {
        name: F.sum(F.coalesce(amount, F.lit(0))).over(
            block_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        for name, amount in amounts.items()
    }
    partial_sums_df = materialize(
        df.withColumn("block", block)
        .withColumns(
            {**running_sums, "closes": F.lead("block").over(block_window).isNull()}
        )
        .filter(f"closes OR {output_filter}")
    )
    preceding_window = (
        Window.partitionBy(key).orderBy("block").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    return (
        partial_sums_df.filter(output_filter)
        .join(
            partial_sums_df.filter("closes").select(
                key, "block", preceding_totals.alias("carried")
            ),
            [key, "block"],
        )
        .withColumns(
            {name: F.expr(f"coalesce(carried.{name}, 0) + {name}") for name in amounts}
        )
        .drop("block", "closes", "carried")
    )


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    key: str,
    time_col: str,
    width: int = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add the ``state`` of the key's latest change at or before each row's time, or null if there is none.

    ``changes_df`` must have the key, the time and a non-null ``state``, and be unique per key and time.
    Instead of a range join, rows and changes are unioned with each bucket's initial state, sorted
    and forward-filled. Both inputs are read twice.
    """
    bucketed_df = df.withColumn("slice", clock.slot(time_col, width))
    changes_df = changes_df.select(
        key, clock.slot(time_col, width).alias("slice"), time_col, "state"
    )
    preceding_window = (
        Window.partitionBy(key).orderBy("slice").rowsBetween(*_PRECEDING_FRAME)
    )
    initial_states_df = (
        changes_df.groupBy("slice", key)
        .agg(F.max_by("state", time_col).alias("closing"))
        .join(bucketed_df.select("slice", key).distinct(), ["slice", key], "full")
        .select(
            "slice",
            key,
            F.last("closing", ignorenulls=True).over(preceding_window).alias("state"),
        )
    )
    bucket_window = (
        Window.partitionBy("slice", key)
        .orderBy(time_col, "is_row")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        bucketed_df.withColumn("is_row", F.lit(True))
        .unionByName(changes_df, allowMissingColumns=True)
        .unionByName(initial_states_df, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(bucket_window))
        .filter("is_row")
        .select(*df.columns, "state")
    )


def consecutive_group_id(keys: Sequence[str], position_col: str) -> Column:
    """Return a gaps-and-islands group ID for each run of consecutive positions within a key.

    Positions must be unique per key. Intended for tables already aggregated by calendar period,
    where each key has few rows.
    """
    return F.col(position_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(position_col)
    )
