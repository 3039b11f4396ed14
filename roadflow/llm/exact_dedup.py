"""Exact deduplication using a binomial tree merge of sorted runs of digests.

Each partition sorts its digests into runs. In each round, ranks that differ only in their last digit
exchange runs: each receives one digest range from all its peers, merges the runs, and keeps the preferred
row for each text. Digest ranges split as ranks merge, so each range has its own tree and root, and no task
holds more data than a leaf. From the first level on, a heavily duplicated text takes only one entry per run.

Text is hashed without truncation, extra columns have no effect regardless of name, and empty input produces
empty output.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.columns import WHITESPACE_PATTERN, null_to_empty, row_key
from roadflow.llm.staging import select_kept_rows, stage
from roadflow.operators.common import salted_join
from roadflow.session import get_shuffle_partitions

_DIGEST_BYTES = 32


class DedupEntry(NamedTuple):
    """The current preferred row of a duplicate group. Entries sort by fingerprint, then most preferred first."""

    identity: bytes
    shortness: int
    unnamed: bool
    keep_id: int
    keep_row: int
    group_size: int


_ENTRY_TYPES = (pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64())
_RUN_TYPE = pa.list_(pa.struct(zip(DedupEntry._fields, _ENTRY_TYPES)))
_RUNS_SCHEMA = pa.schema({"rank": pa.int64(), "lane": pa.int64(), "run": _RUN_TYPE})


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, leaf_rows: int = 100_000
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag, ``text_sha256`` and ``row_key``.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts form
    one group. The longest original text is kept, with ties broken by the smallest ``doc_id`` (nulls last).
    Exactly one row per group is ``kept``, even among identical rows. ``fan_in`` is the radix of the merge
    trees, and ``leaf_rows`` is the approximate maximum number of entries a task merges at once.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    text = null_to_empty("text")
    fingerprints = stage(
        docs.select(
            "doc_id",
            row_key(),
            _fingerprint(F.regexp_replace(text, WHITESPACE_PATTERN, "")).alias(
                "identity"
            ),
            F.length(text).cast("long").alias("n_chars"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    min_leaves = max(
        fingerprints.count() / leaf_rows, get_shuffle_partitions(docs.sparkSession)
    )
    groups = stage(_tree_merge(fingerprints, fan_in, min_leaves))
    return salted_join(fingerprints, groups, "identity").select(
        "doc_id",
        F.when(~F.col("unnamed"), F.col("keep_id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, _DIGEST_BYTES))).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that :func:`find_exact_duplicates` keeps for each group, with all its columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs))


def merge_sorted_runs(runs: Iterable[Iterable[DedupEntry]]) -> Iterator[DedupEntry]:
    """Merge sorted runs, keeping the preferred entry for each fingerprint.

    To guard against digest collisions, entries are combined only if their length and secondary hash also match.
    """
    for _, group in groupby(heapq.merge(*runs), key=lambda entry: entry.identity):
        best = next(group)
        num_duplicates = sum(entry.group_size for entry in group)
        yield (
            best._replace(group_size=best.group_size + num_duplicates)
            if num_duplicates
            else best
        )


def _fingerprint(normalized_text: Column) -> Column:
    """Return the SHA-256 digest, followed by the byte length and an independent hash to detect collisions."""
    length = F.hex(F.octet_length(normalized_text))
    checksum = F.hex(F.xxhash64(normalized_text))
    return F.unhex(
        F.concat(
            F.sha2(normalized_text, 256),
            F.lpad(length, 8, "0"),
            F.lpad(checksum, 16, "0"),
        )
    )


def _tree_merge(fingerprints: DataFrame, fan_in: int, min_leaves: float) -> DataFrame:
    depth = 1
    while fan_in**depth < min_leaves:
        depth += 1

    def partition_run(run: Iterable[DedupEntry], rank: int, level: int) -> pa.Table:
        """Split a run into the next level's digest ranges, each keyed by its destination rank and lane."""
        num_lanes = fan_in ** (level + 1)
        slices = groupby(
            run, key=lambda entry: int.from_bytes(entry.identity[:8]) * num_lanes >> 64
        )
        rows = [
            {"rank": rank // fan_in, "lane": lane, "run": list(entries)}
            for lane, entries in slices
        ]
        return pa.Table.from_pylist(rows, _RUNS_SCHEMA)

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = merge_sorted_runs([sorted(_iter_entries(batch.columns[1:]))])
            yield from partition_run(run, batch["rank"][0].as_py(), 0).to_batches()

    def merge_level(runs: DataFrame, level: int) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            run = merge_sorted_runs(
                _iter_entries(run.values.flatten()) for run in group["run"]
            )
            return partition_run(run, group["rank"][0].as_py(), level)

        return runs.groupBy("rank", "lane").applyInArrow(
            merge_group, from_arrow_schema(_RUNS_SCHEMA)
        )

    runs = fingerprints.selectExpr(
        f"pmod(xxhash64(row), {fan_in**depth}) AS rank",
        "identity",
        "-n_chars AS shortness",
        "doc_id IS NULL AS unnamed",
        "coalesce(doc_id, 0L) AS keep_id",
        "row",
        "1L AS group_size",
    ).mapInArrow(build_leaf_runs, from_arrow_schema(_RUNS_SCHEMA))
    for level in range(1, depth + 1):
        runs = merge_level(runs, level)
    return runs.select(F.inline("run"))


def _iter_entries(columns: Iterable[pa.Array]) -> Iterator[DedupEntry]:
    return map(DedupEntry._make, zip(*(column.to_pylist() for column in columns)))
