"""Compute shingle document frequencies without materializing one row per shingle.

Each document batch partitions its sorted shingles and their counts by hash range, sending one count request
per range. The range's owner sums the counts and responds with one byte per shingle, so a shingle that appears
in every document costs only one entry per batch.

The number of ranges grows with the corpus, so direct requests would eventually shrink to single shingles.
Instead, each sender has a bounded fan-out, and relays merge the requests for a wide range and repartition them
into narrower ones. Responses follow the same route in reverse. Each task therefore holds only a few batches'
worth of shingles, and the number of hops is logarithmic in the corpus size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.staging import stage

# At the default batch size, one hop handles about 50 GB of text and two hops handle 200 TB.
FAN_OUT = 4096

COUNT_REQUEST_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "sender": pa.int64(),
        "prints": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"owner": pa.int64(), "sender": pa.int64(), "levels": pa.binary()}
)


@dataclass(frozen=True)
class Exchange:
    """A shuffle topology with ``hops`` stages, each splitting a hash range into ``cuts`` subranges."""

    cuts: int
    hops: int

    @classmethod
    def reaching(cls, num_ranges: int, fan_out: int = FAN_OUT) -> Self:
        """Return the exchange with the fewest hops for about ``num_ranges`` ranges, limited to ``fan_out``."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = 1
        while fan_out**hops < num_ranges:
            hops += 1
        return cls(min(math.ceil(num_ranges ** (1 / hops)), fan_out), hops)

    def parcels(
        self, sender: int, shingles: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Partition sorted, distinct shingles and their counts into one request per hash range at ``hop``.

        An intermediate range has one owner per final range it covers, and senders are hashed across those
        owners. Within a final range, a shingle is identified by its low 32 bits; a collision can only
        overestimate its frequency.
        """
        owners_per_range = self.cuts ** (self.hops - hop)
        final_ranges = (shingles >> np.uint64(1)) // np.uint64(
            2**63 // self.cuts**self.hops + 1
        )
        ranges, starts = np.unique(
            final_ranges.astype(np.int64) // owners_per_range, return_index=True
        )
        owners = (
            ranges * owners_per_range
            + xxhash.xxh3_64_intdigest(sender.to_bytes(8)) % owners_per_range
        )
        columns = shingles.astype(
            np.uint32 if hop == self.hops else np.uint64
        ), counts.clip(max=255).astype(np.uint8)
        slices = [slice(*bounds) for bounds in pairwise([*starts, len(shingles)])]
        payloads = ([values[part].tobytes() for part in slices] for values in columns)
        return pa.table(
            [owners, [sender] * len(slices), *payloads], COUNT_REQUEST_SCHEMA
        )


def compute_frequency_levels(
    parcels: DataFrame, exchange: Exchange, hop: int = 1
) -> DataFrame:
    """Return one response per count request in ``parcels``.

    Group the responses by ``sender`` and read them with :func:`decode_frequency_levels`.
    """
    if hop == exchange.hops:
        return parcels.groupBy("owner").applyInArrow(
            _aggregate_requests, from_arrow_schema(_RESPONSE_SCHEMA)
        )

    def relay_requests(requests: pa.Table) -> pa.Table:
        shingles, totals, _ = _merge_counts(requests, np.uint64)
        return exchange.parcels(requests["owner"][0].as_py(), shingles, totals, hop + 1)

    relays = stage(parcels).groupBy("owner")
    responses = stage(
        compute_frequency_levels(
            relays.applyInArrow(
                relay_requests, from_arrow_schema(COUNT_REQUEST_SCHEMA)
            ),
            exchange,
            hop + 1,
        )
    )
    return relays.cogroup(responses.groupBy("sender")).applyInArrow(
        _relay_responses, from_arrow_schema(_RESPONSE_SCHEMA)
    )


def decode_frequency_levels(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into a log-scaled count per shingle. Only a count of 1 maps to level 0.

    All senders receive the same level for a shingle, so levels give a consistent ordering across documents.
    """
    return _concat_buffers(answers.sort_by("owner")["levels"], np.uint8)


def _concat_buffers(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _merge_counts(
    parcels: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their total counts, and each request entry's index into those shingles."""
    shingles, inverse = np.unique(
        _concat_buffers(parcels["prints"], dtype), return_inverse=True
    )
    return (
        shingles,
        np.bincount(inverse, _concat_buffers(parcels["counts"], np.uint8)),
        inverse,
    )


def _aggregate_requests(parcels: pa.Table) -> pa.Table:
    _, totals, inverse = _merge_counts(parcels, np.uint32)
    return _build_responses(
        parcels, (6 * np.log2(totals)).clip(max=255).astype(np.uint8)[inverse]
    )


def _relay_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    *_, inverse = _merge_counts(parcels, np.uint64)
    return _build_responses(parcels, decode_frequency_levels(answers)[inverse])


def _build_responses(parcels: pa.Table, levels: np.ndarray) -> pa.Table:
    end_offsets = np.cumsum([len(counts) for counts in parcels["counts"].to_pylist()])
    payloads = [part.tobytes() for part in np.split(levels, end_offsets[:-1])]
    return pa.table([parcels["owner"], parcels["sender"], payloads], _RESPONSE_SCHEMA)
