"""Crash-safe output tables with idempotent writes, readable by ``spark.read`` as plain partitioned files."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.filesystem import FileSystem
from roadflow.operators.common import latest
from roadflow.schemas import column_names
from roadflow.sources.journal import CommitJournal
from roadflow.sources.tables import empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_name(columns: Sequence[str]) -> Column:
    segments = (
        f"'{name}=' || coalesce(string({name}), '{NULL_PARTITION}')" for name in columns
    )
    return F.expr(" || '/' || ".join(segments))


def partition_names(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the distinct partition names in ``df``, such as ``date=2024-02-28``."""
    names_df = df.select(*columns).distinct().select(_partition_name(columns))
    return [name for (name,) in names_df.collect()]


class BatchTable:
    """An append-only table with one directory per batch ID, each committed atomically and exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        number_column: str = "batch_id",
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, {number_column} bigint"
        self._format = file_format
        self._column = number_column
        self._files = FileSystem(spark, path)

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self._files.children(self.path)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch unless it already exists.

        ``df`` is evaluated either way, because a stateful stream must fully process a replayed batch.
        """
        staging_dir = f"{self.path}/_draft-{uuid4().hex}"
        target_dir = f"{self.path}/{self._column}={batch_id}"
        df.write.save(staging_dir, format=self._format, ignoreNullFields=False)
        if self._files.exists(target_dir):
            self._files.remove_own(staging_dir)
        else:
            self._files.move(staging_dir, target_dir)

    def read(self) -> DataFrame:
        """Read all batches, with the batch ID as the last column."""
        if not self._files.exists(self.path):
            return empty_dataframe(self.spark, self._schema)
        return self.spark.read.load(self.path, format=self._format, schema=self._schema)


class PartitionedTable:
    """A single-writer Parquet table that is updated by swapping whole partitions.

    Spark's dynamic partition overwrite deletes a partition before its replacement is in place, so a
    crash can lose data. This class stages all new partitions before the first swap, and the next
    writer completes an interrupted swap; until then :meth:`read` reads the remaining partitions from
    staging. A replaced partition is deleted only if this instance wrote it; partitions from earlier
    runs are archived under ``_superseded``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_cols: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partitions = tuple(partition_cols)
        self._files = FileSystem(spark, path)
        self._journal = CommitJournal(self._files, f"{path}/_loads", self._swap_in)
        self._own_loads: set[str] = set()
        self._own_partitions: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table as of its latest load, even if that load's commit was interrupted."""
        if not self._files.exists(self.path):
            return empty_dataframe(self.spark, self._schema)
        df = self._scan(self.path)
        for staging_dir in self._journal.pending().values():
            pending = [
                unquote(partition[1:]) for partition in self._partitions_in(staging_dir)
            ]
            df = df.filter(~_partition_name(self._partitions).isin(pending)).union(
                self._scan(staging_dir)
            )
        return df

    def read_for_update(self, partitions: Sequence[str]) -> DataFrame:
        """Recover any interrupted load, then read ``partitions``, given in :func:`partition_names` format."""
        self._journal.recover()
        return self.read().filter(_partition_name(self._partitions).isin(*partitions))

    def has_load(self, load: str) -> bool:
        """Recover any interrupted load, then return whether ``load`` has been committed."""
        return self._journal.is_done(load)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the :func:`partition_names` of ``df`` for this table's partition columns."""
        return partition_names(df, self._partitions)

    def replace(
        self, df: DataFrame, load: str | None = None, covering: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``; passing a ``load`` ID makes the write idempotent.

        Partitions in ``covering`` are also overwritten, and left empty if ``df`` has no rows for them.
        """

        def write_staged(staging_dir: str) -> None:
            rebalanced_df = df.hint("rebalance", *self._partitions)
            rebalanced_df.write.partitionBy(*self._partitions).parquet(staging_dir)
            for partition in covering:
                self._files.make_folder(f"{staging_dir}/{partition}")
            self._own_loads.add(load_id)

        load_id = load or uuid4().hex
        self._journal.apply(load_id, write_staged)

    def replace_changed(
        self, df: DataFrame, covering: Sequence[str], ignored_cols: Sequence[str] = ()
    ) -> None:
        """Like :meth:`replace`, but skip partitions that are unchanged apart from ``ignored_cols``.

        ``covering`` must list every partition in ``df``. Partitions are compared by row count and checksum.
        """
        partition_name = _partition_name(self._partitions)
        if self._files.exists(self.path):
            row_struct = F.struct(
                *(
                    column
                    for column in column_names(self._schema)
                    if column not in ignored_cols
                )
            )
            checksum = F.sum(F.xxhash64(F.to_json(row_struct)).cast("decimal(20)"))
            sides = (df, self.read_for_update(covering))
            new, old = (
                set(side.groupBy(partition_name).agg(F.count("*"), checksum).collect())
                for side in sides
            )
            covering = sorted({partition for partition, *_ in new ^ old})
            df = df.filter(partition_name.isin(covering))
        if covering:
            self.replace(df, covering=covering)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        load: str | None = None,
    ) -> None:
        """Merge ``updates_df`` into the table, keeping the latest row per key according to ``order``.

        Only affected partitions are read and rewritten. Each key must map to a single partition.
        """
        self._journal.recover()
        try:
            if self._files.children(self.path):
                existing_df = self.read_for_update(
                    self.partitions_of(updates_df.persist())
                )
            else:
                # With no partitions to prune, the updates are evaluated only once and need no caching.
                existing_df = empty_dataframe(self.spark, self._schema)
            self.replace(latest(existing_df.unionByName(updates_df), keys, order), load)
        finally:
            updates_df.unpersist()

    def _scan(self, directory: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(directory)
            .select(*column_names(self._schema))
        )

    def _partitions_in(self, directory: str) -> list[str]:
        return self._files.descendants(directory, len(self._partitions))

    def _swap_in(self, staging_dir: str, load: str) -> None:
        for partition in self._partitions_in(staging_dir):
            target_dir = self.path + partition
            if self._files.exists(target_dir):
                if partition in self._own_partitions:
                    self._files.remove_own(target_dir)
                else:
                    self._files.move(
                        target_dir, f"{self.path}/_superseded/{load}{partition}"
                    )
            self._files.move(staging_dir + partition, target_dir)
            if load in self._own_loads:
                self._own_partitions.add(partition)
