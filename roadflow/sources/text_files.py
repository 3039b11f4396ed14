"""Distributed listing and reading of text files too numerous to list on the driver.

Spark's built-in reader collects every file status on the driver and plans a task per few dozen files,
however small. This module keeps the listing in a DataFrame and sizes tasks by bytes. Paths are
relative to ``filesystem``, and ``root_paths`` lists the files and directories to scan.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.scratch import materialize

Batches = Iterator[pa.RecordBatch]

SPLIT_BYTES = 4 * 2**20
_TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 32 * 2**10


def _make_file_walker(
    filesystem: arrow_fs.FileSystem,
) -> Callable[..., Iterator[tuple[str, int | None]]]:
    """Return a ``(path, size)`` walker that skips paths Spark hides; unexpanded directories have size ``None``."""

    def walk(
        entry: arrow_fs.FileInfo, max_depth: float
    ) -> Iterator[tuple[str, int | None]]:
        name = entry.base_name
        if (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        ):
            return
        if entry.is_file or not max_depth:
            yield entry.path, entry.size if entry.is_file else None
            return
        for child in filesystem.get_file_info(arrow_fs.FileSelector(entry.path)):
            yield from walk(child, max_depth - 1)

    return lambda path, max_depth=float("inf"): walk(
        filesystem.get_file_info(path), max_depth
    )


def file_count_exceeds(
    limit: int, filesystem: arrow_fs.FileSystem, root_paths: Sequence[str]
) -> bool:
    """Return whether there are more than ``limit`` files, stopping as soon as the limit is exceeded."""
    walk = _make_file_walker(filesystem)
    return any(
        islice((file for root in root_paths for file in walk(root)), limit, limit + 1)
    )


def list_files(
    spark: SparkSession, filesystem: arrow_fs.FileSystem, root_paths: Sequence[str]
) -> DataFrame:
    """List the ``path`` and ``size`` of every file, distributing each root's subdirectories across executors."""
    walk = _make_file_walker(filesystem)
    schema = "path string, size bigint"

    def expand_directories(batches: Batches, depth: float) -> Batches:
        entries = (entry.values() for batch in batches for entry in batch.to_pylist())
        listing = (
            file
            for path, size in entries
            for file in (walk(path, depth) if size is None else [(path, size)])
        )
        while files := list(islice(listing, 10_000)):
            paths, sizes = zip(*files)
            yield pa.record_batch({"path": paths, "size": pa.array(sizes, pa.int64())})

    return (
        spark.createDataFrame([(root, None) for root in root_paths], schema)
        .mapInArrow(lambda batches: expand_directories(batches, 1), schema)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(lambda batches: expand_directories(batches, float("inf")), schema)
    )


def read_splits(filesystem: arrow_fs.FileSystem, files_df: DataFrame) -> DataFrame:
    """Read the files from :func:`list_files`, returning each split's ``path`` and the ``lines`` that start in it.

    Lines are LF-delimited bytes, and a file's leading UTF-8 BOM is stripped. As with Spark's
    reader, files added after this call are not read.
    """
    split_bytes = SPLIT_BYTES
    read_ahead_bytes = _OPEN_COST_BYTES

    def read_split(path: str, size: int, start: int) -> bytes:
        # Include the preceding byte to detect whether the split starts on a line boundary.
        offset = max(start - 1, 0)
        end = min(start + split_bytes, size)
        with filesystem.open_input_file(path) as file:
            file.seek(offset)
            text = file.read(end - offset)
            chunks = [text.partition(b"\n")[2] if start else text]
            while end < size and chunks[-1] and not chunks[-1].endswith(b"\n"):
                chunks.append(
                    b"".join(file.read(read_ahead_bytes).partition(b"\n")[:2])
                )
        return b"".join(chunks).removeprefix(b"" if start else b"\xef\xbb\xbf")

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for split in batch.to_pylist():
                text = read_split(**split)
                rows.append({"path": split["path"], "lines": text.split(b"\n")})
                buffered_bytes += len(text)
                if buffered_bytes >= split_bytes:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    files_df = materialize(files_df.filter("size > 0"))
    (total_cost_bytes,) = files_df.selectExpr(
        f"coalesce(sum(size + {_OPEN_COST_BYTES}), 0)"
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.withColumn(
            "start", F.expr(f"explode(sequence(0L, size - 1, {split_bytes}))")
        )
        .repartition(
            parallelism * (total_cost_bytes // (parallelism * _TASK_BYTES) + 1),
            "path",
            "start",
        )
        .mapInArrow(read_partition, "path string, lines array<binary>")
    )
