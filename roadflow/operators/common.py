"""Shared DataFrame helpers for deduplication, skew handling and query optimization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import get_shuffle_partitions

_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1024


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute expensive columns.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, so a rule on ten parsed fields would parse the text ten more times. Pushdown stops
    at a generator, and one that yields exactly one row leaves the data unchanged.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order_by`` columns.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces a hot key to one
    row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(*df.columns)
    )


def find_hot_keys(counts: DataFrame, key: str, above: int) -> DataFrame:
    """Return the most frequent keys whose ``count`` exceeds ``above``, capped for safe broadcasting."""
    return (
        counts.filter(f"count > {above}")
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    rows_per_salt: int = 100,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``skewed`` to distribute them across tasks.

    The salt is a hash of the ``spread_by`` columns, or of all columns by default.

    Spark splits a skewed join by input size, which misses a hub whose few megabytes of links
    fan out into billions of rows. Only the most frequent keys are salted, which bounds the
    broadcast table; any key beyond that cap has less than a thousandth of the rows.
    """
    hot_keys = find_hot_keys(skewed.groupBy(key).count(), key, rows_per_salt)
    hot_keys = F.broadcast(
        hot_keys.selectExpr(
            key, f"least(ceil(count / {rows_per_salt}), {_MAX_SALTS}) AS salts"
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salt = F.pmod(F.xxhash64(*(spread_by or skewed.columns)), num_salts)
    salted = skewed.join(hot_keys, key, "left").withColumn("salt", salt)
    replicated = other.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = get_shuffle_partitions(skewed.sparkSession)
    salted, replicated = (
        side.repartition(num_partitions, key, "salt") for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "salt"]).drop("salt", "salts")
