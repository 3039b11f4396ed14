"""Shared helpers for staging intermediate tables, broadcast joins, global row numbering and row selection."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.columns import row_key
from roadflow.scratch import materialize, new_scratch_folder, tidied

BROADCAST_BYTES = 32 * 2**20

# Applied while a table is being staged, unless already set on the session.
STAGING_CONF = {
    # Upstream shuffle files are no longer needed once the table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default Arrow batch size suits narrow rows, not full documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_conf_ref_counts: Counter = Counter()
_conf_lock = Lock()


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`STAGING_CONF` to the session until the last thread using it exits the context."""
    with _conf_lock:
        keys = [
            key
            for key in STAGING_CONF
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, STAGING_CONF[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared scratch directory to truncate lineage and survive executor loss."""
    with _use_staging_conf(rows.sparkSession):
        return materialize(rows)


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`stage` the result of ``build`` and delete the intermediate scratch tables it created."""
    output_dir = new_scratch_folder(spark, "rows")
    with tidied(spark):
        rows = build()
        with _use_staging_conf(spark):
            rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a staged table is small enough to broadcast, based on its JSON-serialized size."""
    return (
        stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Broadcast a table if small, to avoid shuffling the texts it is joined to. Assumes unskewed join keys."""
    return F.broadcast(stored) if is_broadcastable(stored) else stored


def with_global_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a zero-based global ``position`` in the given order, without a single-partition sort."""
    partitioned = stage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "range_id": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, regardless of input size.
    sizes = partitioned.groupBy("range_id").agg(
        F.count("*").alias("n"), F.min("position").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("range_id")) - F.col("n") - F.col("first")
    return (
        partitioned.join(
            F.broadcast(sizes.select("range_id", offset.alias("shift"))), "range_id"
        )
        .withColumn("position", F.col("position") + F.col("shift"))
        .drop("range_id", "shift")
    )


def select_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` that ``verdicts`` marks as ``kept``.

    ``verdicts`` has one row per document. Only rejected or duplicate keys are joined to the documents.
    """
    rejected_or_duplicate = stage(
        verdicts.groupBy("row_key")
        .agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept"))
        .filter("n > 1 OR NOT kept")
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("doc"))
    kept_docs = keyed_docs.join(
        broadcast_if_small(rejected_or_duplicate.select("row_key")), "row_key", "anti"
    )
    duplicate_keys = rejected_or_duplicate.filter("kept").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "row_key", "semi"
        )
        kept_docs = kept_docs.union(
            duplicate_docs.groupBy("row_key").agg(F.min_by("doc", F.to_json("doc")))
        )
    return kept_docs.select("doc.*")
