"""Exact token statistics from a histogram of token lengths.

Texts are tokenized once and aggregated to one row per distinct length. All other statistics come from suffix
sums over the histogram, without rereading the texts. Null and empty texts have length 0, and duplicate rows
are counted. Texts are never truncated, only ``text`` is read, and empty input produces empty output.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.staging import stage
from roadflow.llm.tokenizer import Tokenizer

_BLOCK_BITS = 14


def compute_length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count documents (``n_docs``) by token length (``n_tokens``)."""
    lengths = docs.select(tokenizer.length("text").alias("n_tokens"))
    return stage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative document and token counts at or above each length, plus corpus totals.

    The columns are ``docs_at_least``, ``tokens_at_least``, ``total_docs`` and ``total_tokens``. In addition,
    ``quantile`` is the fraction of documents at or below this length, and ``truncated_tokens`` is the
    corpus size with this length as the context limit.
    """
    bins = histogram.select(
        "n_tokens",
        "n_docs",
        (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.shiftright("n_tokens", _BLOCK_BITS).alias("block"),
    )
    # The unpartitioned window is safe: a text has under 2^31 tokens, which bounds the number of blocks.
    desc_window = Window.orderBy(F.desc("block"))
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = (
        bins.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .select(
            "block",
            (F.sum("docs").over(desc_window) - F.col("docs")).alias("docs_above"),
            (F.sum("tokens").over(desc_window) - F.col("tokens")).alias("tokens_above"),
            F.sum("docs").over(total_window).alias("total_docs"),
            F.sum("tokens").over(total_window).alias("total_tokens"),
        )
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    suffix_sums = bins.join(F.broadcast(block_sums), "block").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(block_window)).alias(
            "docs_at_least"
        ),
        (F.col("tokens_above") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the minimum length (``n_tokens``) that covers each given fraction (``share``) of the documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    return (
        suffix_sums.withColumn(
            "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
        )
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_stats(
    suffix_sums: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and the remaining ``truncated_tokens`` for each ``context_limit``."""
    over_limit_filter = "FILTER (WHERE n_tokens > context_limit)"
    return (
        suffix_sums.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(f"coalesce(max(docs_at_least) {over_limit_filter}, 0) AS docs_cut"),
            F.expr(f"coalesce(max(tokens_at_least) {over_limit_filter}, 0) AS held"),
        )
        .withColumn("tokens_cut", F.expr("held - context_limit * docs_cut"))
        .selectExpr(
            "context_limit",
            "docs_cut",
            "tokens_cut",
            "total_tokens - tokens_cut AS truncated_tokens",
        )
    )
