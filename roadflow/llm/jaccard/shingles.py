"""Build shingle sets ordered by corpus-wide document frequency.

One row per shingle would shuffle several times the corpus size. Instead, documents are stored in batches, and
each batch looks up its distinct shingles through :mod:`.frequencies`. A task needs roughly 20 times the batch
size in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.columns import null_to_empty, row_key
from roadflow.llm.jaccard.frequencies import (
    COUNT_REQUEST_SCHEMA,
    Exchange,
    compute_frequency_levels,
    decode_frequency_levels,
)
from roadflow.llm.staging import stage
from roadflow.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20
_BATCHES_PER_RANGE = 3
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.binary(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "n_probes": pa.int32(),
        "shingles": pa.list_(pa.int64()),
    }
)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles. Lowercasing and splitting follow ASCII rules."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_shingle_profiles(
    docs: DataFrame, width: int, percent: int, batch_bytes: int, fan_out: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key`` and ``n_shingles``, plus shingle sets for match candidates.

    A document that shares less than ``percent`` of its shingles with the rest of the corpus cannot match any
    other, and has a null ``digest``. Candidates have a digest of their size and shared ``shingles``, and at
    least one row per digest stores those shingles, rarest first. Any two matching sets share a shingle within
    the first ``n_probes`` of each.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key(),
        null_to_empty("text").cast("binary").alias("text"),
    )
    packed = texts.mapInArrow(partial(_pack_batches, limit=batch_bytes), "docs binary")
    # Materialize so that both passes and any retried tasks see the same batches.
    batches = stage(packed.withColumn("batch", F.monotonically_increasing_id()))
    num_ranges = max(
        batches.count() // _BATCHES_PER_RANGE, get_shuffle_partitions(docs.sparkSession)
    )
    exchange = Exchange.reaching(num_ranges, fan_out)
    requests = batches.mapInArrow(
        partial(_count_shingles, width=width, exchange=exchange),
        from_arrow_schema(COUNT_REQUEST_SCHEMA),
    )

    def build_profiles(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return _profile_batch(batch, responses, width, percent)

    cogrouped = batches.groupBy("batch").cogroup(
        compute_frequency_levels(requests, exchange).groupBy("sender")
    )
    return stage(
        cogrouped.applyInArrow(build_profiles, from_arrow_schema(_PROFILE_SCHEMA))
    )


def _pack_batches(batches: Batches, limit: int) -> Batches:
    """Regroup rows into batches of about ``limit`` bytes and compress them. Oversized texts are not split."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for batch in batches:
            end_offsets = offset + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            batch_ids, starts = np.unique(end_offsets // limit, return_index=True)
            yield from zip(
                batch_ids,
                (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
            )
            offset = end_offsets[-1]

    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for _, group in groupby(iter_slices(), key=lambda item: item[0]):
        docs = pa.Table.from_batches(rows for _, rows in group)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as stream:
            stream.write_table(docs)
        yield pa.record_batch({"docs": [sink.getvalue().to_pybytes()]})


def _unpack_batch(packed: pa.Scalar, width: int) -> tuple[pa.Table, list[np.ndarray]]:
    docs = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    return docs.drop_columns("text"), [
        hash_shingles(text.as_py(), width) for text in docs["text"]
    ]


def _count_shingles(batches: Batches, width: int, exchange: Exchange) -> Batches:
    for rows in batches:
        for packed, batch_id in zip(rows["docs"], rows["batch"].to_pylist()):
            shingles, counts = np.unique(
                np.concatenate(_unpack_batch(packed, width)[1]), return_counts=True
            )
            yield from exchange.parcels(batch_id, shingles, counts).to_batches()


def _profile_batch(
    batch: pa.Table, responses: pa.Table, width: int, percent: int
) -> pa.Table:
    docs, shingle_sets = _unpack_batch(batch["docs"][0], width)
    levels = decode_frequency_levels(responses)[
        np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    ]
    rows, seen_digests = docs.to_pylist(), set()
    for row, shingles, doc_levels in zip(
        rows, shingle_sets, np.split(levels, np.cumsum([len(s) for s in shingle_sets]))
    ):
        row["n_shingles"] = size = len(shingles)
        n_shared = np.count_nonzero(doc_levels)
        min_overlap = -(-size * percent // 100)
        if n_shared >= max(min_overlap, 1):
            rarest_first = shingles[
                np.argsort(doc_levels, kind="stable")[-n_shared:]
            ].view(np.int64)
            row |= {
                "digest": xxhash.xxh3_128_digest(rarest_first, size),
                "n_probes": n_shared - min_overlap + 1,
            }
            if row["digest"] not in seen_digests:
                seen_digests.add(row["digest"])
                row["shingles"] = rarest_first
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)
