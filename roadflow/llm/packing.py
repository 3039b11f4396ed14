"""Build training batches using length buckets that minimize padding.

Documents are split into sequences of at most the context length, so no tokens are dropped. Optimal bucket
boundaries are found by dynamic programming over the sequence length histogram, which has at most one row per
length. Each bucket's sequences are then shuffled and assigned to batches that fit the token budget.

IDs may be null or duplicated, other columns are ignored regardless of name, and empty input produces empty output.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.columns import row_key
from roadflow.llm.staging import with_global_position, stage
from roadflow.llm.tokenizer import Tokenizer
from roadflow.operators.common import salted_join


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize total padding for a sequence length histogram."""
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # ``cost[j]`` is the minimum total padded size of the sequences with the j shortest lengths.
    cost = prefix_counts * np.array([0, *lengths])
    splits = []
    for n_splits in range(1, buckets):
        prev_cost, cost, best_split = cost, cost.copy(), np.zeros_like(cost)
        # Divide and conquer: the optimal last split is non-decreasing in j, so solving the midpoint halves the search.
        stack = [(n_splits + 1, len(lengths), n_splits, len(lengths) - 1)]
        while stack:
            low, high, split_low, split_high = stack.pop()
            if low <= high:
                j = (low + high) // 2
                candidates = slice(split_low, min(split_high + 1, j))
                costs = prev_cost[candidates] + lengths[j - 1] * (
                    prefix_counts[j] - prefix_counts[candidates]
                )
                cost[j], best_split[j] = costs.min(), split_low + costs.argmin()
                stack += [
                    (low, j - 1, split_low, best_split[j]),
                    (j + 1, high, best_split[j], split_high),
                ]
        splits.append(best_split)
    ends = [len(lengths)]
    for best_split in reversed(splits):
        ends.append(best_split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    context: int = 4096,
    token_budget: int = 65_536,
    buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence, with its ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    A sequence spans ``n_tokens`` tokens starting at ``first_token`` in the document identified by ``doc_id``
    and ``row_key``. Duplicate rows are all packed, distinguished by ``copy`` and shuffled independently. A batch
    holds at most ``token_budget`` tokens including padding, and only the last batch in a bucket can be partial.
    Null or empty text produces one row with no tokens and no batch. The plan is independent of partitioning.
    """
    if not 0 < context <= token_budget or buckets < 1:
        raise ValueError(
            "need at least one bucket, and a context between 1 and the token budget"
        )
    lengths = stage(
        docs.select(
            "doc_id", row_key(), tokenizer.length("text").alias("length")
        ).withColumn("part", F.spark_partition_id())
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(context)
    )
    sequences = stage(
        _with_copy_numbers(lengths)
        .withColumn("first_token", F.explode(start_offsets))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("first_token"), F.lit(context))
        )
        .select("doc_id", "row_key", "copy", "first_token", "n_tokens")
    )
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [context]

    bucket_ends = np.array(
        [
            sum(n for length, n in histogram.items() if length <= boundary)
            for boundary in boundaries
        ]
    )
    bucket_sizes = np.diff(bucket_ends, prepend=0)
    batch_sizes = token_budget // np.array(boundaries)
    batch_counts = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values: np.ndarray | list[int]) -> Column:
        return F.lit([int(value) for value in values]).cast("array<long>")[
            F.col("bucket")
        ]

    bucket = sum((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    shuffle_key = F.xxhash64(F.lit(seed), "row_key", "copy", "first_token")
    rank = F.col("position") - lookup_by_bucket(bucket_ends - bucket_sizes)
    batch_id = lookup_by_bucket(batch_counts.cumsum() - batch_counts) + F.call_function(
        "div", rank, lookup_by_bucket(batch_sizes)
    )
    sort_keys = ("bucket", shuffle_key, "row_key", "copy", "first_token")
    assignments = with_global_position(
        non_empty.withColumn("bucket", bucket), *sort_keys
    ).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        batch_id.alias("batch_id"),
        (rank % lookup_by_bucket(batch_sizes)).alias("slot"),
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int = 0
) -> DataFrame:
    """Return one row per planned batch, with padded ``input_ids``, ``lengths`` and ``doc_ids`` in slot order."""
    texts = docs.select(row_key(), "text").dropDuplicates(["row_key"])
    span_struct = F.struct(
        "batch_id", "slot", "padded_length", "first_token", "n_tokens"
    )
    spans = (
        plan.filter("n_tokens > 0")
        .groupBy("row_key", "copy", "doc_id")
        .agg(F.collect_list(span_struct).alias("at"))
    )

    def slice_and_pad(span: Column) -> Column:
        tokens = F.slice(
            "ids", span["first_token"].cast("int") + 1, span["n_tokens"].cast("int")
        )
        padding = F.array_repeat(
            F.lit(pad_id), (span["padded_length"] - span["n_tokens"]).cast("int")
        )
        return F.concat(tokens, padding).alias("ids")

    return (
        salted_join(spans, texts, "row_key", spread_by=["copy"])
        .select("doc_id", "at", tokenizer.ids("text").alias("ids"))
        .select("doc_id", "ids", F.explode("at").alias("at"))
        .select("doc_id", "at.*", slice_and_pad(F.col("at")))
        .groupBy("batch_id", "padded_length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "ids", "n_tokens", "doc_id"))
            ).alias("rows")
        )
        .selectExpr(
            "batch_id",
            "padded_length",
            "rows.ids AS input_ids",
            "rows.n_tokens AS lengths",
            "rows.doc_id AS doc_ids",
        )
    )


def _with_copy_numbers(lengths: DataFrame) -> DataFrame:
    """Number the duplicates of each ``row_key``, pre-aggregating by partition because key skew is unbounded."""
    counts = lengths.groupBy("row_key", "part", "doc_id", "length").count()
    running_count = F.sum("count").over(Window.partitionBy("row_key").orderBy("part"))
    return (
        counts.withColumn("end", running_count)
        .repartition("row_key", "part")
        .withColumn(
            "copy",
            F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1)),
        )
    )
