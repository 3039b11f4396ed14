"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is sampled ``floor(rate)`` times, plus
once more if a hash of its ID and text falls below the fractional part of the rate, so results are deterministic
across reruns and task retries.

A null source is treated as a separate source, null text has size 0, and duplicate rows get the same sampling
decision. IDs may be null, documents are never truncated, other columns pass through, and empty input produces
empty output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.columns import null_to_empty, words
from roadflow.llm.staging import is_broadcastable, with_global_position, stage
from roadflow.operators.common import salted_join


def word_count() -> Column:
    """Count the words in ``text``, the usual measure of document size. A tokenizer's ``length`` also works."""
    return F.size(words(null_to_empty("text"))).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum the document sizes of each ``source`` into ``source_size``."""
    return stage(
        docs.select("source", size.alias("n"))
        .groupBy("source")
        .agg(F.sum("n").alias("source_size"))
    )


def assign_weights_round_robin(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    weight_index = (F.col("position") % len(weights)).cast("int")
    ranked = with_global_position(sizes, F.col("source").asc_nulls_last())
    return ranked.withColumn("weight", F.lit(list(weights))[weight_index]).drop(
        "position"
    )


def compute_sampling_rates(
    sources: DataFrame, scale: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Compute each source's ``target`` and ``rate`` from its ``source_size`` and ``weight``.

    A budget of ``scale`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times the source size, and the excess is redistributed among the uncapped sources. A source with size 0 or
    without a positive weight has a rate of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = stage(sources.select("source", "source_size", weight.alias("weight")))
    max_target = F.col("source_size") * max_repeats
    # Water-filling: raise the target per unit of weight until no additional source reaches its cap.
    unit_target, prev_n_capped = 0.0, -1
    while math.isfinite(unit_target):
        is_capped = max_target <= F.col("weight") * unit_target
        total_size, n_capped, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
        unit_target = (
            (scale * total_size - capped_total) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        prev_n_capped = n_capped
    target = F.when(
        F.col("weight") > 0, F.least(max_target, F.col("weight") * unit_target)
    ).otherwise(0.0)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sources.withColumn("target", target).withColumn("rate", rate)


def sample_copy_counts(
    docs: DataFrame, rates: DataFrame, payload: Column, seed: int = 0
) -> DataFrame:
    """Return each document's ``payload`` as ``doc``, its source's ``rates`` columns, and its number of ``copies``.

    Documents whose source is missing from ``rates`` are dropped.
    """
    uniform_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text")), 11
        )
        / 2.0**53
    )
    # Wrap the join key in a struct to make it null-safe: structs containing null compare equal.
    join_key = F.struct("source").alias("key")
    keyed_docs = docs.select(join_key, uniform_hash.alias("draw"), payload.alias("doc"))
    rates = rates.select(join_key, "*")
    if is_broadcastable(rates):
        docs_with_rates = keyed_docs.join(F.broadcast(rates), "key")
    else:
        docs_with_rates = salted_join(keyed_docs, rates, "key", spread_by=["draw"])
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("long")
    return docs_with_rates.withColumn("copies", copies).drop("key", "draw")


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed dataset, with one row per sampled copy of a document and all columns preserved."""
    copy_counts = sample_copy_counts(docs, rates, F.struct("*"), seed)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return copy_counts.select("doc", repeats).select("doc.*")
