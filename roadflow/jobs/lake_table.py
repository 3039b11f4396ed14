"""A typed Parquet table of the lake's data, partitioned by date to allow partition pruning."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.filesystem import FileSystem
from roadflow.functions import clock, layout
from roadflow.schemas import READING_SCHEMA, READING_FIELDS, column_names
from roadflow.scratch import materialize
from roadflow.sources.journal import CommitJournal
from roadflow.sources.lake import Lake, PackedLake, parse_readings
from roadflow.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

_DATE_COLUMNS = ("year", "month", "day")
# Schema and partition columns of each subtable. Every subtable is further partitioned by load ID.
_SUBTABLES = {
    "readings": (
        f"file_path string, {READING_SCHEMA}, ingestion_time timestamp, year int, month int, day int, hour int",
        _DATE_COLUMNS,
    ),
    "quarantine": ("file_path string, line string", ()),
    "loaded": ("file_path string", ()),
}


class LakeTable:
    """Subtables of readings, malformed lines and loaded file paths. Each load appends to all in one commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)
        self._journal = CommitJournal(self._files, f"{folder}/_loads", self._publish)

    def read(self) -> DataFrame:
        """Return all parsed readings with their partition date, event hour as written and ingestion time."""
        return self._read("readings")

    def quarantine(self) -> DataFrame:
        """Return the lines from which no reading field could be parsed."""
        return self._read("quarantine")

    def load(self, lake: Lake | PackedLake, files_per_load: int = 200_000) -> int:
        """Ingest all unloaded data files, regardless of age, and return their count. Resumes interrupted loads."""
        self._journal.recover()
        live_files = lake.files().filter(layout.is_live_data_file("file_path"))
        new_files = materialize(
            live_files.join(self._read("loaded"), "file_path", "anti")
        )
        num_files = new_files.count()
        num_batches = -(-num_files // files_per_load)
        for batch_index in range(num_batches):
            self._add(
                lake,
                new_files.filter(
                    F.pmod(F.xxhash64("file_path"), F.lit(num_batches)) == batch_index
                ),
            )
        log.info("loaded %d new files", num_files)
        return num_files

    def _add(self, lake: Lake | PackedLake, files: DataFrame) -> None:
        load_id = uuid4().hex[:12]
        partition_values = layout.partition_values(layout.parent_folder("file_path"))
        file_metadata = files.select(
            "file_path",
            F.col("modified_at").alias("ingestion_time"),
            *(partition_values[name].alias(name) for name in _DATE_COLUMNS),
        )
        event_hour = F.expr(
            "coalesce(try_cast(substring(event_time, 12, 2) AS int), 0)"
        )
        parsed_df = materialize(
            parse_readings(lake.lines_of(files).withColumn("text", F.col("line")))
            .join(file_metadata, "file_path")
            .withColumn(
                "hour",
                F.when(
                    clock.parse_event_time(F.col("event_time")).isNotNull(), event_hour
                ),
            )
            .withColumn(
                "line",
                F.expr(
                    f"if({' AND '.join(f'{n} IS NULL' for n in READING_FIELDS)}, text, NULL)"
                ),
            )
            .drop("text")
        )
        subtable_dfs = {
            "readings": parsed_df.filter("line IS NULL"),
            "quarantine": parsed_df.filter("line IS NOT NULL"),
            "loaded": files,
        }

        def write_subtables(staging_dir: str) -> None:
            for name, (schema, partitions) in _SUBTABLES.items():
                df = subtable_dfs[name].select(
                    *column_names(schema), F.lit(load_id).alias("load")
                )
                df.hint("rebalance", *partitions).write.partitionBy(
                    *partitions, "load"
                ).parquet(f"{staging_dir}/{name}")

        self._journal.apply(load_id, write_subtables)

    def _read(self, name: str) -> DataFrame:
        """Read a subtable, including the pending files of any partially published load."""
        schema = _SUBTABLES[name][0]
        df = empty_dataframe(self.spark, schema)
        for root in (self.folder, *self._journal.pending().values()):
            if self._files.exists(f"{root}/{name}"):
                stored_df = self.spark.read.schema(f"{schema}, load string").parquet(
                    f"{root}/{name}"
                )
                df = df.union(stored_df.select(*column_names(schema)))
        return df

    def _publish(self, staging_dir: str, load_id: str) -> None:
        for name, (_, partitions) in _SUBTABLES.items():
            for path in self._files.descendants(
                f"{staging_dir}/{name}", len(partitions) + 1
            ):
                self._files.move(
                    f"{staging_dir}/{name}{path}", f"{self.folder}/{name}{path}"
                )
