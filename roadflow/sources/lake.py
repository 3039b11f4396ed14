"""The raw data lake of JSON Lines files, stored as a folder tree or packed into a table.

Both forms expose the same two views: ``files()`` returns ``file_path``, ``size_bytes`` and
``modified_at`` for every file, and ``lines()`` returns ``file_path`` and ``line`` for every non-blank
line of the live data files. See :mod:`roadflow.functions.layout` for the path layout.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from datetime import date
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.filesystem import FileSystem, literal
from roadflow.functions import layout, payload
from roadflow.operators.common import with_pushdown_barrier
from roadflow.sources import text_files
from roadflow.sources.journal import CommitJournal
from roadflow.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

REWRITE_WRITER_ID = "rewrite"
# Up to this many files, moving them on the driver is faster than running a Spark job.
FEW_FILES = 1000
# Maximum file count for Spark's built-in reader, which keeps its file index on the driver.
INDEXED_FILES = 1000

# A staged file's target folder is encoded as one partition value, using characters Spark does not escape.
_NESTED, _FLAT = "/=%", ";@,"

_LARGE_PACKED_FILE_BYTES = 4 * 2**20
_DAY_DEPTH = layout.DAY_FOLDER.count("/")


def _split_lines(files_df: DataFrame) -> DataFrame:
    # Terminate the last line with CRLF so that its own trailing CR, if any, is preserved.
    return files_df.selectExpr(
        "file_path", r"explode(split(content || '\r\n', '\n')) AS value"
    )


def _clean_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Strip the CR from CRLF line endings and drop lines containing only spaces and tabs."""
    line_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    is_non_blank = r"startswith(line, '{') OR btrim(line, ' \t') <> ''"
    return raw_lines_df.selectExpr("file_path", f"{line_expr} AS line").filter(
        is_non_blank
    )


def _day_folder(day: date) -> str:
    return layout.DAY_FOLDER % tuple(day.isoformat().split("-"))


def _decode_staged_folder(staged_name: str) -> str:
    return staged_name.removeprefix("to=").translate(str.maketrans(_FLAT, _NESTED))


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its ten parsed reading fields, all null for a malformed line."""
    parsed_df = with_pushdown_barrier(
        lines_df.withColumn("sent", payload.parse_raw_fields(F.col("line"))), "sent"
    )
    fields_df = parsed_df.withColumn(
        "fields", payload.parse_stored_fields(F.col("line"), F.col("sent"))
    )
    return fields_df.select(
        *(name for name in lines_df.columns if name != "line"), "fields.*"
    )


class Lake:
    """A data lake stored as a folder tree."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._names = f"{self.root}/{layout.NAMES_FOLDER}register"

    def exists(self) -> bool:
        return self._files.exists(self.root)

    def has_archive(self) -> bool:
        return self._files.exists(f"{self.root}/{layout.ARCHIVE_FOLDER}")

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the lines of all live data files, or only those in the partitions for ``days``.

        The same reader streams files of any size, splitting large ones across tasks. A file's
        leading byte-order mark and trailing CR are stripped.
        """
        return self._scan(
            self._all_roots() if days is None else self._day_roots("", days), days
        )

    def archived_lines(self, days: Collection[date]) -> DataFrame:
        """Read the lines of the archived files for ``days``, with their original live paths."""
        return self._read(
            self._day_roots(layout.ARCHIVE_FOLDER, days), layout.ARCHIVE_FOLDER
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the given live data :meth:`files`, which must be few enough to index in one job."""
        paths = (
            literal(f"{self.root}/{path}")
            for (path,) in files_df.select("stored_path").collect()
        )
        return self._read_indexed(list(paths))

    def files(self) -> DataFrame:
        """List every file with its ``stored_path``, including hidden and empty files.

        A single task discovers the day folders, then the executors list their contents in parallel.
        """
        fs = self.for_executors()
        schema = "stored_path string, is_file boolean, size_bytes bigint, modified_at timestamp"

        def walk(entry: dict, max_depth: float) -> Iterator[dict]:
            if entry["is_file"] or not max_depth:
                yield entry
                return
            for info in fs.get_file_info(
                arrow_fs.FileSelector(entry["stored_path"], allow_not_found=True)
            ):
                child = {"stored_path": info.path, "is_file": info.is_file}
                yield from walk(
                    child | {"size_bytes": info.size or 0, "modified_at": info.mtime},
                    max_depth - 1,
                )

        def list_tree(batches: Batches, max_depth: float) -> Batches:
            root_entries = (entry for batch in batches for entry in batch.to_pylist())
            descendants = (
                entry
                for root_entry in root_entries
                for entry in walk(root_entry, max_depth)
            )
            while entries := list(islice(descendants, 10_000)):
                yield pa.RecordBatch.from_pylist(entries)

        root_df = self.spark.range(0, 1, 1, 1).selectExpr(
            "'' AS stored_path", "false AS is_file"
        )
        listing_df = (
            root_df.mapInArrow(lambda batches: list_tree(batches, _DAY_DEPTH), schema)
            .repartition(self.spark.sparkContext.defaultParallelism, "stored_path")
            .mapInArrow(lambda batches: list_tree(batches, float("inf")), schema)
            .filter(~F.col("stored_path").rlike(r"(?<![^/])\.[^/]+\.crc\z"))
            .filter(~F.col("stored_path").startswith(layout.NAMES_FOLDER))
        )
        return self._with_file_path(listing_df).select(
            "file_path", "size_bytes", "modified_at", "stored_path"
        )

    def move(self, moves_df: DataFrame) -> int:
        """Rename files from ``stored_path`` to ``target`` on the executors and return the number moved.

        Files whose target already exists are skipped, which also makes task retries idempotent.
        """
        fs = self.for_executors()

        def rename_files(batches: Batches) -> Batches:
            moved_count = 0
            for move in (row for batch in batches for row in batch.to_pylist()):
                if fs.get_file_info(move["target"]).type == arrow_fs.FileType.NotFound:
                    fs.create_dir(move["target"].rpartition("/")[0])
                    fs.move(move["stored_path"], move["target"])
                    moved_count += 1
            yield pa.record_batch({"moved": [moved_count]})

        repartitioned_df = moves_df.select("stored_path", "target").repartition(
            self.spark.sparkContext.defaultParallelism, "stored_path"
        )
        return (
            repartitioned_df.mapInArrow(rename_files, "moved bigint")
            .agg(F.sum("moved"))
            .first()[0]
            or 0
        )

    def append(
        self,
        lines_df: DataFrame,
        writer: str,
        load: str,
        validate: Callable[[DataFrame], None] | None = None,
        busy_folders: DataFrame | None = None,
    ) -> None:
        """Append each ``line`` to its ``folder``, writing one new file per folder and task.

        The write is idempotent per ``writer`` and ``load``, and files are named after the load.
        ``validate`` receives the staged ``stored_folder`` and ``line`` rows before they are visible to
        readers, and can abort the load by raising. Loads from :data:`REWRITE_WRITER_ID` overwrite their
        folders instead of appending. ``busy_folders`` may hold a few distinct ``folder`` values, whose
        names are then encoded once rather than for each line.
        """

        def write_draft(draft_folder: str) -> None:
            target_col = layout.replace_all(
                layout.stored_path("folder"), *zip(_NESTED, _FLAT)
            )
            output_df = lines_df
            if busy_folders is not None:
                output_df = lines_df.join(
                    F.broadcast(
                        busy_folders.select("folder", target_col.alias("encoded"))
                    ),
                    "folder",
                    "left",
                )
                target_col = F.coalesce("encoded", target_col)
            # Readers strip a file's leading byte-order mark and one CR before an LF, so pad to preserve both.
            line_col = F.expr(
                r"if(startswith(line, '\uFEFF'), '\n', '') || line || if(endswith(line, '\r'), '\r', '')"
            )
            output_df.select(target_col.alias("to"), line_col).write.partitionBy(
                "to"
            ).text(draft_folder, "none")
            if self._files.matches_any(
                f"{literal(draft_folder)}/*{layout.ALIAS_MARKER}*"
            ):
                self.register_names(lines_df.select("folder"))
            if validate:
                staged_df = self.spark.read.schema("line string, to string").text(
                    draft_folder, lineSep="\n"
                )
                validate(
                    staged_df.select(
                        F.translate("to", _FLAT, _NESTED).alias("stored_folder"), "line"
                    )
                )

        self._journal(writer).apply(load, write_draft)

    def recover(self, writer: str) -> None:
        """Finish publishing any interrupted load from ``writer``."""
        self._journal(writer).recover()

    def for_executors(self) -> arrow_fs.FileSystem:
        """Return a file system rooted at the lake that can be serialized to Python workers."""
        return self._files.for_executors(self.root)

    def register_names(self, paths_df: DataFrame) -> None:
        """Add the aliased folders and file names in a single column of paths to the alias registry."""
        _, *name_cols = layout.split_path(paths_df.columns[0])
        names_df = paths_df.select(
            F.explode(F.array(*name_cols)).alias("plain")
        ).distinct()
        mapping_df = names_df.select(
            layout.stored_path("plain").alias("stored"), "plain"
        )
        new_aliases_df = mapping_df.filter(
            F.col("stored").contains(layout.ALIAS_MARKER)
        )
        if self._files.exists(self._names):
            new_aliases_df = new_aliases_df.subtract(self._registered())
        new_aliases_df.write.mode("append").parquet(self._names)

    def _registered(self) -> DataFrame:
        return (
            self.spark.read.schema("stored string, plain string")
            .parquet(self._names)
            .distinct()
        )

    def _with_file_path(self, df: DataFrame) -> DataFrame:
        """Add ``file_path`` by decoding ``stored_path`` and resolving any aliases."""
        if not self._files.exists(self._names):
            return df.withColumn("file_path", layout.decode_path(F.col("stored_path")))
        path_col, *part_cols = layout.split_path("stored_path")
        for name, part_col in zip(("long_folder", "long_name"), part_cols):
            registry_df = self._registered().toDF("stored", name)
            df = df.join(registry_df, part_col == F.col("stored"), "left").drop(
                "stored"
            )
            path_col = F.concat(
                path_col, F.coalesce(name, layout.decode_path(part_col))
            )
        return df.withColumn("file_path", path_col)

    def _scan(self, roots: list[str], days: Collection[date] | None) -> DataFrame:
        """Read live folders, plus any that an interrupted rewrite has moved out but not yet replaced."""
        pending_loads = self._journal(REWRITE_WRITER_ID).pending()
        day_prefixes = ("",) if days is None else tuple(map(_day_folder, days))
        for load, ready_folder in pending_loads.items():
            folders = (
                _decode_staged_folder(name)
                for name in self._files.children(ready_folder)
            )
            superseded_root = f"{self.root}/{layout.SUPERSEDED_FOLDER}{load}/"
            superseded_folders = (
                superseded_root + folder
                for folder in folders
                if folder.startswith(day_prefixes)
            )
            roots = [
                *roots,
                *map(literal, filter(self._files.exists, superseded_folders)),
            ]
        return self._read(
            roots, f"(?:{layout.SUPERSEDED_FOLDER}[^/]++/)?" if pending_loads else ""
        )

    def _read(self, roots: list[str], prefix_pattern: str) -> DataFrame:
        """Read lines from the data files under the ``roots`` globs. Large listings run on the executors."""
        relative_roots = [
            path.removeprefix(self.root).lstrip("/")
            for root in roots
            for path in self._files.matches(root)
        ]
        if not self._too_many_to_index(relative_roots):
            return self._read_indexed(roots, prefix_pattern)
        fs, path_col = self.for_executors(), F.col("path")
        at_scan_depth = path_col.rlike(
            rf"\A{prefix_pattern}(?:[^/]++/){{{layout.SCAN_DEPTH}}}[^/]++\z"
        )
        files_df = text_files.list_files(self.spark, fs, relative_roots).filter(
            at_scan_depth & path_col.endswith(layout.DATA_SUFFIX)
        )
        stored_path_col = F.substring_index(path_col, "/", -layout.SCAN_DEPTH - 1)
        splits_df = self._with_file_path(
            text_files.read_splits(fs, files_df).withColumn(
                "stored_path", stored_path_col
            )
        )
        raw_lines_df = splits_df.selectExpr("file_path", "explode(lines) AS value")
        return _clean_lines(
            raw_lines_df.withColumn("value", F.col("value").cast("string"))
        )

    def _too_many_to_index(self, relative_roots: list[str]) -> bool:
        try:
            return bool(relative_roots) and text_files.file_count_exceeds(
                INDEXED_FILES, self.for_executors(), relative_roots
            )
        except (pa.ArrowException, OSError) as error:
            log.warning(
                "PyArrow cannot list %s, so the application will index its files: %s",
                self.root,
                error,
            )
            return False

    def _read_indexed(self, roots: list[str], prefix_pattern: str = "") -> DataFrame:
        if not roots:
            return empty_dataframe(self.spark, "file_path string, line string")
        url_col = F.col("_metadata.file_path")
        segment_pattern = "(?:[^/]++/++)"
        root_depth = len(list(filter(None, self.root.split("/"))))
        read_options = {
            "pathGlobFilter": f"*{layout.DATA_SUFFIX}",
            "recursiveFileLookup": "true",
        }
        raw_lines_df = (
            self.spark.read.text(roots, lineSep="\n", **read_options)
            .filter(
                url_col.rlike(
                    rf"\A{segment_pattern}{{{root_depth}}}{prefix_pattern}{segment_pattern}{{{layout.SCAN_DEPTH}}}[^/]++\z"
                )
            )
            .withColumn(
                "stored_path",
                layout.decode_path(
                    F.substring_index(url_col, "/", -layout.SCAN_DEPTH - 1)
                ),
            )
        )
        return _clean_lines(self._with_file_path(raw_lines_df))

    def _day_roots(self, prefix: str, days: Collection[date]) -> list[str]:
        folders = (
            f"{self.root}/{prefix}{_day_folder(day)}" for day in sorted(set(days))
        )
        return [literal(folder) for folder in folders if self._files.exists(folder)]

    def _all_roots(self) -> list[str]:
        # Spark lists many roots on the executors, but would walk a single root with this layout on the driver.
        roots = self._files.folders(literal(self.root) + "/[!_.]*" * _DAY_DEPTH)
        # Internal folders are only searched down to scan depth, so a large archive adds no listing cost.
        internal_files_glob = (
            f"{literal(self.root)}/_{'*/' * layout.SCAN_DEPTH}*{layout.DATA_SUFFIX}"
        )
        return (
            [*roots, internal_files_glob]
            if self._files.matches_any(internal_files_glob)
            else roots
        )

    def _journal(self, writer: str) -> CommitJournal:
        publish = (
            partial(self._publish_on_executors, replacing=True)
            if writer == REWRITE_WRITER_ID
            else self._publish
        )
        return CommitJournal(
            self._files, f"{self.root}/{layout.TEMPORARY_FOLDER}_{writer}", publish
        )

    def _publish_on_executors(
        self, ready_folder: str, load: str, replacing: bool
    ) -> None:
        """Rename staged files and append them to their live folders, or overwrite those if ``replacing``."""
        fs, ready_folder = self.for_executors(), ready_folder.removeprefix(
            f"{self.root}/"
        )
        decode_table = str.maketrans(_FLAT, _NESTED)
        suffix = layout.DATA_SUFFIX
        superseded_root = f"{layout.SUPERSEDED_FOLDER}{load}"

        def list_children(folder: str, *prefixes: str) -> list[arrow_fs.FileInfo]:
            entries = fs.get_file_info(
                arrow_fs.FileSelector(folder, allow_not_found=True)
            )
            return [entry for entry in entries if entry.base_name.startswith(prefixes)]

        def move(source: str, target: str) -> None:
            fs.create_dir(target.rpartition("/")[0])
            fs.move(source, target)

        def list_staged(_: Batches) -> Batches:
            yield pa.record_batch(
                {
                    "name": pa.array(
                        (e.base_name for e in list_children(ready_folder, "to=")),
                        pa.string(),
                    )
                }
            )

        def publish_folder(staged_folder: str, live_folder: str) -> None:
            live_exists = (
                fs.get_file_info(live_folder).type != arrow_fs.FileType.NotFound
            )
            target_folder = (
                live_folder if live_exists and not replacing else staged_folder
            )
            # Safe to retry: files that were already published are no longer in the staged folder.
            part_files = list_children(staged_folder, "part-", "batch_")
            for part_file in part_files:
                final_name = part_file.base_name.replace(
                    "part-", f"batch_{load}_"
                ).replace(".txt", suffix)
                if (staged_folder, part_file.base_name) != (target_folder, final_name):
                    fs.move(part_file.path, f"{target_folder}/{final_name}")
            if part_files and target_folder == staged_folder:
                if live_exists:
                    move(live_folder, f"{superseded_root}/{live_folder}")
                move(staged_folder, live_folder)

        def publish(batches: Batches) -> Batches:
            for batch in batches:
                for name in batch["name"].to_pylist():
                    publish_folder(
                        f"{ready_folder}/{name}",
                        name.removeprefix("to=").translate(decode_table)[:-1],
                    )
                yield batch

        staged_names_df = self.spark.range(0, 1, 1, 1).mapInArrow(
            list_staged, "name string"
        )
        repartitioned_df = staged_names_df.repartition(
            self.spark.sparkContext.defaultParallelism, "name"
        )
        repartitioned_df.mapInArrow(publish, "name string").count()

    def _publish(self, ready_folder: str, load: str) -> None:
        """Move staged files into their live folders. A new folder is published atomically."""
        if self._files.count_files(ready_folder) > FEW_FILES:
            self._publish_on_executors(ready_folder, load, replacing=False)
            return
        for name in self._files.children(ready_folder):
            staged_folder = f"{ready_folder}/{name}"
            live_folder = f"{self.root}/{_decode_staged_folder(name)}"
            target_folder = (
                live_folder if self._files.exists(live_folder) else staged_folder
            )
            for part_name in self._files.children(staged_folder):
                final_name = part_name.replace("part-", f"batch_{load}_").replace(
                    ".txt", layout.DATA_SUFFIX
                )
                if (staged_folder, part_name) != (target_folder, final_name):
                    self._files.move(
                        f"{staged_folder}/{part_name}", f"{target_folder}/{final_name}"
                    )
            if target_folder == staged_folder:
                self._files.move(staged_folder, live_folder)


class PackedLake:
    """A data lake stored as a table of ``file_path``, ``modified_at`` and ``content``, such as a backup."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    def files(self) -> DataFrame:
        return self.table.selectExpr(
            "file_path",
            "bigint(coalesce(octet_length(content), 0)) AS size_bytes",
            "modified_at",
        )

    def lines(self) -> DataFrame:
        """Read the lines of all live data files, rebalancing large files to avoid skew during parsing.

        The content is already decoded text, so a byte-order mark or a final CR is kept in its line.
        """
        live_df = self.table.filter(layout.is_live_data_file("file_path"))
        is_large = F.octet_length("content") > _LARGE_PACKED_FILE_BYTES
        rebalanced_df = _split_lines(live_df.filter(is_large)).hint("rebalance")
        return _clean_lines(
            _split_lines(live_df.filter(~is_large)).union(rebalanced_df)
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the lines of the given subset of :meth:`files`."""
        return PackedLake(
            self.table.join(files_df.select("file_path"), "file_path", "semi")
        ).lines()

    def unpack(self, root: str) -> Lake:
        """Write every file into the new folder ``root``, on the executors."""
        lake = Lake(self.table.sparkSession, root)
        if lake.exists():
            raise FileExistsError(root)
        fs = lake.for_executors()

        def write_files(batches: Batches) -> Batches:
            created_folders = set()
            for batch in batches:
                for path, content in zip(
                    batch["stored_path"].to_pylist(), batch["content"]
                ):
                    folder = path.rpartition("/")[0]
                    if folder not in created_folders:
                        fs.base_fs.create_dir(fs.base_path + folder)
                        created_folders.add(folder)
                    with fs.open_output_stream(path, compression=None) as file:
                        file.write(content.as_buffer())
                yield batch.select(["stored_path"])

        files_df = self.table.select(
            layout.encode_file_path("file_path").alias("stored_path"),
            F.expr("coalesce(content, '') AS content"),
        )
        alias_count = F.count_if(F.col("stored_path").contains(layout.ALIAS_MARKER))
        if (
            files_df.mapInArrow(write_files, "stored_path string")
            .agg(alias_count)
            .first()[0]
        ):
            lake.register_names(self.table.select("file_path"))
        return lake
