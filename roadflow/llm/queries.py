"""Queries that run each operator on a directory of tables with production settings.

``data_dir`` contains ``documents.parquet`` (doc_id, text, source) and ``pages.parquet`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    exact_dedup,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    token_counts,
    url_filter,
    warc,
)
from roadflow.llm.staging import stage
from roadflow.llm.tokenizer import Tokenizer
from roadflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from roadflow.scratch import new_scratch_folder
from roadflow.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

EXACT_COPIES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM (SELECT doc_id,
             length(coalesce(text, '')) AS n_chars,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
      FROM documents)
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its fixed-format spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(read_table(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *map(count_spans, pii.PII_FORMATS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: ~span["learned"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["learned"]))
        .cast("long")
        .alias("n_learned"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and read every record back through the index.

    Payload size and digest are computed from the bytes for response records, and read from headers for revisits.
    """
    raw_dir = new_scratch_folder(spark, "warc-whole")
    seekable_dir = new_scratch_folder(spark, "warc-seekable")
    warc.write_pages(read_table(spark, data_dir, "pages"), raw_dir)
    if (
        failure := warc.normalise(spark, raw_dir, seekable_dir)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{failure.source} is damaged {failure.error}")
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.regexp_extract("http_head", r"Content-Length: ([0-9]+)", 1).cast(
        "long"
    )
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(warc.payload_digest(F.col("payload")))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and verdicts under the base and standard policies.

    For documents rejected by a single rule, ``n_rescued`` is how many would pass if that rule were disabled.
    """
    ledger_df = stage(quality.ledger(read_table(spark, data_dir, "documents")))
    # Safe to broadcast: one row per rule.
    impact = F.broadcast(
        quality.ablations(ledger_df).selectExpr(
            "rule AS failed_rules", "n_changed AS n_rescued"
        )
    )
    verdicts = (
        quality.apply_policy(ledger_df)
        .withColumn("base_failed", ~quality.BASE.accepts())
        .join(impact, "failed_rules", "left")
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(
        *leading, *(name for name in verdicts.columns if name not in leading)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and mark which document to keep in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("row_key")


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to every sequence of every document."""
    return packing.plan_batches(
        read_table(spark, data_dir, "documents"), Tokenizer(spark)
    ).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using :data:`URL_RULES`, falling back to host reputation based on page quality."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(pages, url_filter.label_pages(pages), URL_RULES)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated corpus size for each token length."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.with_suffix_sums(
        token_counts.compute_length_histogram(docs, Tokenizer(spark))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count at a word 5-gram Jaccard threshold of 0.75."""
    return jaccard.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    size = mixing.word_count()
    rates = mixing.compute_sampling_rates(
        mixing.assign_weights_round_robin(mixing.compute_source_sizes(docs, size))
    )
    return mixing.sample_copy_counts(
        docs, rates, F.struct("doc_id", size.alias("size"))
    ).selectExpr(
        "doc.*",
        "source_size",
        "target",
        "doc.size * copies AS taken",
        "source",
        "rate",
        "copies",
    )
