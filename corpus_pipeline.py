"""Corpus preparation pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve
the input schema, including extra columns. Null texts are treated as empty and fail the quality rules, ids
may be null or duplicated, a null source is treated as its own source, and empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import exact_dedup, jaccard, mixing, packing, quality
from roadflow.llm.queries import read_table
from roadflow.llm.staging import stage_and_clean_up
from roadflow.llm.tokenizer import Tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects."""
    return quality.filter_by_policy(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.75)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2 and 3. Upsampled rows keep their id."""
    source_weights = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, mixing.word_count())
    )
    return mixing.mix(docs, mixing.compute_sampling_rates(source_weights))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each sequence of each document."""
    return packing.plan_batches(docs, Tokenizer(spark)).drop("row_key")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
