"""Write pages to WARC archives, make gzipped archives seekable, and read records by index.

An archive gzipped as a single stream is not splittable, so one task must read it all. :func:`normalise`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets that
allows random access from any task. Executors open the files with PyArrow, which needs access to the storage.

Pages are never truncated, duplicate rows produce duplicate records, extra columns are ignored regardless of
their names, and empty input produces no records.
"""

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.filesystem import FileSystem
from roadflow.llm.columns import null_to_empty
from roadflow.llm.staging import broadcast_if_small, stage
from roadflow.operators.common import salted_join
from roadflow.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, type string, id string, uri string, digest string"
# Maps each index column to the WARC header it is copied from.
_INDEXED_HEADERS = {
    "type": "warc-type",
    "id": "warc-record-id",
    "uri": "warc-target-uri",
    "digest": "warc-payload-digest",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20

_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, following the WARC convention."""
    digest = F.sha1(payload)
    groups = (
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, using whole-file gzip.

    The payload is the UTF-8 HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the largest ``page_id`` become response records, and the rest, including null IDs,
    become revisit records with no payload. A null or empty URL is written as ``about:blank``.
    """
    date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = null_to_empty("html")
    hashed_pages = pages.select(
        "page_id", _target_uri("url").alias("uri"), html.alias("payload")
    ).withColumns(
        {
            "digest": payload_digest(F.col("payload")),
            "n_bytes": F.octet_length("payload"),
        }
    )
    digests = stage(hashed_pages.drop("payload")).where(
        F.col("n_bytes") >= min_revisit_bytes
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "uri")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    revisits = stage(
        salted_join(digests, originals, "digest").where(
            "NOT page_id <=> original.page_id"
        )
    )

    record_id = _record_id(F.col("page_id"))
    revisit_keys = broadcast_if_small(
        revisits.select(F.struct("page_id", "digest").alias("key"))
    )
    responses = hashed_pages.withColumn("key", F.struct("page_id", "digest")).join(
        revisit_keys, "key", "anti"
    )
    common_headers = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Page-ID": F.col("page_id"),
    }
    revisit_headers = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original.page_id")),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": F.col("original.page_id"),
    }
    records = responses.select(
        _build_record("response", common_headers, F.col("payload"))
    ).union(
        revisits.select(
            _build_record("revisit", common_headers | revisit_headers, F.lit(""))
        )
    )
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(
        output_dir, compression="gzip", lineSep=_CRLF * 2
    )


def normalise(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite every ``.gz`` archive under ``source`` into ``target``, with one gzip member per record.

    Headers and blocks are streamed byte for byte, so records can be any size. Each archive is committed by
    rename, followed by its index, and archives that already have an index are skipped, making retries and
    reruns idempotent. Returns a manifest with each ``source`` file's ``archive`` and number of ``records``;
    a corrupt file has an ``error`` instead and is not published.
    """
    FileSystem(spark, target).make_folder(target)
    source_fs, target_fs = (
        FileSystem(spark, folder).for_executors(folder) for folder in (source, target)
    )
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup="true"
    )
    relative_path_start = len(FileSystem(spark, source).qualified(source)) + 2

    def normalise_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                _normalise_file(source_fs, path, target_fs, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _MANIFEST_SCHEMA)

    paths = files.select(F.substr("path", F.lit(relative_path_start)).alias("path"))
    partitioned_paths = paths.repartitionByRange(get_shuffle_partitions(spark), "path")
    return stage(
        partitioned_paths.mapInArrow(
            normalise_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes in a directory of normalised archives, returning one row per record."""
    return spark.read.json(
        archive_dir, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by ``index``; filter the index first to read a subset.

    Keys in ``headers`` are lower-cased. A block containing an HTTP message is split into ``http_head`` and
    ``payload``; any other block is returned entirely as ``payload``.
    """
    spark = index.sparkSession
    archive_fs = FileSystem(spark, archive_dir).for_executors(archive_dir)

    def read_partition(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for name, archive_entries in groupby(
            entries, key=lambda entry: entry["archive"]
        ):
            with archive_fs.open_input_file(name) as file:
                for entry in archive_entries:
                    record = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                    records.append(entry | _parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return (
        index.select("archive", "offset", "length")
        .repartitionByRange(get_shuffle_partitions(spark), "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _target_uri(url_col: str) -> Column:
    """Build the target URI, percent-encoding whitespace so a URL cannot terminate its header line."""
    url = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    return reduce(
        lambda uri, char: F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}")),
        " \t\r\n",
        url,
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can derive the ID of its original response."""
    name_hash = F.md5(F.concat_ws(":", page_id.cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(
    record_type: str, headers: dict[str, Column], payload: Column
) -> Column:
    """Serialise a record without its trailing CRLFs. Null headers are omitted."""
    http_prefix = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "
    http_head = F.concat(
        F.lit(http_prefix), F.col("n_bytes").cast("string"), F.lit(_CRLF * 2)
    )
    headers = {
        "WARC-Type": F.lit(record_type),
        **headers,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.octet_length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return F.concat(
        F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines),
        F.lit(_CRLF * 2),
        http_head,
        payload,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode("utf-8", "replace"))
    fields = (line.partition(":") for line in unfolded.split(_CRLF)[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_record(record: bytes) -> dict:
    raw_headers, _, block = record[: -len(_DOUBLE_CRLF)].partition(_DOUBLE_CRLF)
    headers = _parse_headers(raw_headers)
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "payload": block}
    http_head, _, payload = block.partition(_DOUBLE_CRLF)
    return {
        "headers": headers,
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
    }


def _normalise_file(
    source_fs: arrow_fs.FileSystem,
    path: str,
    target_fs: arrow_fs.FileSystem,
    compression_level: int,
) -> dict:
    stem = re.sub(r"(\.txt|\.warc)?\.gz\Z", "", path.rpartition("/")[2])
    archive_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    if target_fs.get_file_info(archive_name + INDEX_SUFFIX).is_file:
        with target_fs.open_input_stream(archive_name + INDEX_SUFFIX) as index:
            num_records = sum(
                chunk.count(b"\n")
                for chunk in iter(lambda: index.read(_CHUNK_BYTES), b"")
            )
        return {"source": path, "archive": archive_name, "records": num_records}

    temp_name = f"_draft-{uuid4().hex}"
    num_records = 0
    try:
        with (
            source_fs.open_input_stream(
                path, compression=None, buffer_size=_CHUNK_BYTES
            ) as compressed,
            target_fs.open_output_stream(
                temp_name, compression=None, buffer_size=_CHUNK_BYTES
            ) as archive,
            target_fs.open_output_stream(
                temp_name + INDEX_SUFFIX, buffer_size=_CHUNK_BYTES
            ) as index,
        ):
            for num_records, entry in enumerate(
                _copy_records(
                    gzip.GzipFile(fileobj=compressed), archive, compression_level
                ),
                1,
            ):
                index.write(
                    json.dumps({"archive": archive_name} | entry).encode() + b"\n"
                )
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        for suffix in ("", INDEX_SUFFIX):
            target_fs.delete_file(temp_name + suffix)
        return {"source": path, "error": f"after {num_records} records: {error}"}
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_name + suffix, archive_name + suffix)
    return {"source": path, "archive": archive_name, "records": num_records}


def _copy_records(
    decompressed: BinaryIO, archive: BinaryIO, compression_level: int
) -> Iterator[dict]:
    """Write each record as a gzip member and yield its index entry. Only Content-Length delimits blocks."""
    offset = 0
    while raw_headers := _read_next_header(decompressed):
        headers = _parse_headers(raw_headers)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        length = archive.write(compressor.compress(raw_headers))
        remaining = int(headers["content-length"])
        while remaining and (chunk := decompressed.read(min(remaining, _CHUNK_BYTES))):
            length += archive.write(compressor.compress(chunk))
            remaining -= len(chunk)
        if decompressed.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("a record does not end where its Content-Length says")
        length += archive.write(compressor.compress(_DOUBLE_CRLF) + compressor.flush())
        yield {"offset": offset, "length": length} | {
            key: headers.get(name) for key, name in _INDEXED_HEADERS.items()
        }
        offset += length


def _read_next_header(decompressed: BinaryIO) -> bytes:
    """Read the next record's headers, including the terminating blank line; return empty bytes at EOF."""
    line = b"\n"
    while line.isspace():
        line = decompressed.readline(_CHUNK_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with WARC/")
    raw_headers = bytearray(line)
    while line and not raw_headers.endswith(_DOUBLE_CRLF):
        if raw_headers.endswith(b"\n\n"):
            raise ValueError("a record's header lines do not end in CRLF")
        raw_headers += (line := decompressed.readline(_CHUNK_BYTES))
    return bytes(raw_headers)
