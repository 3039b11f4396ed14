"""Prepare training text. Inputs and outputs are Parquet tables or directories of WARC files."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import scratch
from roadflow.llm import (
    chat,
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
from roadflow.session import get_spark_session

log = logging.getLogger(__name__)

_POLICIES = {
    policy.version: policy
    for policy in (quality.BASE, quality.STANDARD, quality.STRICT)
}


def _ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute quality metrics once per document and record which rules it fails."""
    return quality.ledger(spark.read.parquet(args.input))


def _ablations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the effect of each rule under each policy, using a stored quality ledger."""
    return quality.ablations(spark.read.parquet(args.input), *_POLICIES.values())


def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that pass a quality policy."""
    return quality.filter_by_policy(
        spark.read.parquet(args.input), _POLICIES[args.policy]
    )


def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(spark.read.parquet(args.input))


def _near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return jaccard.drop_near_duplicates(
        spark.read.parquet(args.input),
        width=args.width,
        space=jaccard.JaccardSpace(args.percent),
    )


def _personal_data(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect PII spans in each document."""
    seeds = spark.read.parquet(args.seeds) if args.seeds else None
    return pii.detect_pii(spark.read.parquet(args.input), seeds).documents


def _urls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Allow or block each page based on URL rules and host reputation."""
    pages = spark.read.parquet(args.input)
    outcomes = (
        spark.read.parquet(args.outcomes)
        if args.outcomes
        else url_filter.label_pages(pages)
    )
    rules = [
        url_filter.UrlRule(action, host, slash + path)
        for action in (url_filter.BLOCK, url_filter.ALLOW)
        for host, slash, path in (rule.partition("/") for rule in getattr(args, action))
    ]
    return url_filter.classify_urls(pages, outcomes, rules, args.max_bad_share)


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    docs = spark.read.parquet(args.input)
    weights = (
        F.when(F.col("source") == source, float(weight))
        for source, weight in args.weight
    )
    sources = mixing.compute_source_sizes(docs, mixing.word_count()).withColumn(
        "weight", F.coalesce(*weights, F.lit(1.0))
    )
    return mixing.mix(
        docs,
        mixing.compute_sampling_rates(sources, args.scale, args.max_repeats),
        args.seed,
    )


def _tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the document count, quantile and truncated corpus size for each length in tokens."""
    histogram = token_counts.compute_length_histogram(
        spark.read.parquet(args.input), Tokenizer(spark, args.tokenizer)
    )
    return token_counts.with_suffix_sums(histogram)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build padded batches of token IDs."""
    docs = spark.read.parquet(args.input)
    tokenizer = Tokenizer(spark, args.tokenizer)
    plan = packing.plan_batches(
        docs, tokenizer, args.context, args.token_budget, args.buckets, args.seed
    )
    return packing.fill_batches(docs, stage(plan), tokenizer, args.pad_id)


def _chat(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format conversations whose turns contain typed parts or plain text."""
    turns = spark.read.parquet(args.input)
    return chat.format_conversations(
        turns if "parts" in turns.columns else chat.text_turns(turns)
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC files, deduplicating identical payloads."""
    warc.write_pages(spark.read.parquet(args.input), args.output)


def _normalise(spark: SparkSession, args: Namespace) -> None:
    """Make gzipped WARC files seekable. If any are corrupt, process the rest and then fail."""
    corrupt_df = warc.normalise(spark, args.input, args.output).filter(
        "error IS NOT NULL"
    )
    if example := corrupt_df.first():
        raise OSError(
            f"{corrupt_df.count()} archives are damaged, such as {example.source} {example.error}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="python -m roadflow.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not needed with spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, run: Callable, **defaults: float) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a new folder")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return subparser

    add_job("ledger", _ledger)
    add_job("ablations", _ablations)
    add_job("filter", _filter).add_argument(
        "--policy", choices=_POLICIES, default=quality.STANDARD.version
    )
    add_job("dedup", _dedup)
    add_job("near-dedup", _near_dedup, width=5, percent=75)
    add_job("personal-data", _personal_data).add_argument(
        "--seeds", help="a table of known identifiers: value, kind"
    )
    urls_parser = add_job("urls", _urls, max_bad_share=0.5)
    urls_parser.add_argument(
        "--outcomes",
        help="a table of url and bad; by default pages are labelled by their quality",
    )
    for action in (url_filter.ALLOW, url_filter.BLOCK):
        urls_parser.add_argument(
            f"--{action}", action="append", default=[], metavar="HOST[/PATH]"
        )
    mix_parser = add_job("mix", _mix, scale=1.0, max_repeats=3, seed=0)
    mix_parser.add_argument(
        "--weight",
        action="append",
        default=[],
        nargs=2,
        metavar=("SOURCE", "N"),
        help="others weigh 1",
    )
    pack_parser = add_job(
        "pack", _pack, context=4096, token_budget=65_536, buckets=16, pad_id=0, seed=0
    )
    for job_parser in (add_job("tokens", _tokens), pack_parser):
        job_parser.add_argument(
            "--tokenizer", help="a vocabulary file; by default one in TOKENIZER_DIR"
        )
    add_job("chat", _chat)
    add_job("archive", _archive)
    add_job("normalise", _normalise)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    try:
        spark = spark or get_spark_session(master=args.master)
        with scratch.tidied(spark):
            if (result := args.run(spark, args)) is not None:
                result.write.parquet(args.output)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
