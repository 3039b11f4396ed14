"""Base classes and lifecycle management for streaming jobs: start, pause, resume and shutdown."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.filesystem import FileSystem
from roadflow.functions import clock
from roadflow.functions.numbers import percentage, round_two_places
from roadflow.operators.messages import validate_messages
from roadflow.sources.stores import BatchTable
from roadflow.sources.topic import Topic

log = logging.getLogger(__name__)

# These jobs never drop late data, so they have no watermark and state is unbounded. RocksDB keeps
# state on disk instead of the heap. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cached batches are mostly distinct payloads, so hashing them for dictionary encoding is wasted work.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_start_lock = Lock()
_POLL_SECONDS = 0.1
# Storage format version of the job folders.
_FORMAT_VERSION = "2"

BATCH_AUDIT_SCHEMA = (
    "topic_partition int, messages bigint, accepted bigint, first_offset bigint, next_offset bigint, "
    "last_broker_time timestamp, started_at timestamp, flushed_at timestamp"
)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset :data:`_STATE_SETTINGS` while a query starts and copies the session config."""
    with _start_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that read a topic and store their checkpoint and outputs in ``folder``.

    ``batch_size`` limits the micro-batch size, in a unit defined by the topic; the default limit depends
    on the number of shuffle partitions. ``interval_seconds`` is the trigger interval.

    A new instance using the same folder resumes from the existing checkpoint.
    """

    default_interval_seconds = 10.0
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        *,
        batch_size: int | None = None,
        interval_seconds: float | None = None,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.folder = folder
        self.batch_size = batch_size
        self.interval_seconds = interval_seconds or self.default_interval_seconds
        self._checkpoint = f"{folder}/checkpoint"
        self.identity = self._claim_folder()

    def transform(self, messages_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return messages_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    def start(self, until_idle: bool = False) -> StreamingQuery:
        """Start the query in the background. With ``until_idle``, stop after the currently available messages."""
        writer = (
            self.transform(self.topic.stream(self.spark, self.batch_size))
            .writeStream.foreachBatch(self.store)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
        )
        if until_idle:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            )
        with _use_state_defaults(self.spark):
            return writer.start()

    def drain(self) -> Self:
        """Process all messages currently in the topic, then stop."""
        drain_concurrently(self)
        return self

    def run_until(self, shutdown: Event) -> None:
        """Run until ``shutdown`` is set, then drain any messages that arrived since the last batch."""
        with _running_queries([self], until_idle=False) as (query,):
            while not query.awaitTermination(_POLL_SECONDS) and not shutdown.is_set():
                pass
        self.drain()

    def settled(self, key: str, default: str) -> str:
        """Return the folder's metadata value for ``key``, persisting ``default`` if none exists yet."""
        fs = FileSystem(self.spark, self.folder)
        metadata_path = f"{self.folder}/_{key}"
        if not fs.children(metadata_path):
            fs.make_folder(f"{metadata_path}/{default}")
        return fs.children(metadata_path)[0]

    def _claim_folder(self) -> str:
        """Validate and initialize the folder, and return the persistent random ID that namespaces its batch IDs."""
        fs = FileSystem(self.spark, self.folder)
        existing_ids = fs.children(f"{self.folder}/_identity")
        if (
            self.settled("format", "1" if existing_ids else _FORMAT_VERSION)
            != _FORMAT_VERSION
        ):
            raise RuntimeError(
                f"{self.folder} holds state in another version's format; start in a new folder"
            )
        if existing_ids and not fs.exists(self._checkpoint):
            raise RuntimeError(
                f"{self.folder} has lost its checkpoint, so new batches would be mistaken for "
                "stored ones; start in a new folder"
            )
        fs.make_folder(self._checkpoint)
        return self.settled("identity", uuid4().hex[:12])


@contextmanager
def _running_queries(
    jobs: Sequence[StreamJob], until_idle: bool
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(until_idle))
        yield queries
    finally:
        for query in queries:
            query.stop()


def drain_concurrently(*jobs: StreamJob) -> None:
    """Run jobs concurrently until each has processed the messages currently in its topic."""
    with _running_queries(jobs, until_idle=True) as queries:
        for query in queries:
            query.awaitTermination()


def step_concurrently(*jobs: StreamJob) -> None:
    """Run jobs concurrently and stop them once each has completed a micro-batch."""
    with _running_queries(jobs, until_idle=False) as queries:
        for query in queries:
            while (
                not query.awaitTermination(_POLL_SECONDS) and query.lastProgress is None
            ):
                pass


def get_batch_audit_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the batch audit table of the :class:`Consumer` that uses ``folder``."""
    return BatchTable(spark, f"{folder}/receipts", BATCH_AUDIT_SCHEMA)


class Consumer(StreamJob):
    """A job that validates every message and writes an audit record per batch and partition.

    The audit records also provide the job's metrics and persist across restarts. ``verdict`` names the
    boolean column that marks a message as accepted; ``needs`` lists the other columns :meth:`deliver` uses.
    """

    name: str
    verdict: str
    needs: tuple[str, ...]

    @property
    def receipts(self) -> BatchTable:
        return get_batch_audit_table(self.spark, self.folder)

    @abstractmethod
    def deliver(self, validated_df: DataFrame, batch_id: int) -> None:
        """Idempotently write the outputs for one batch of validated messages.

        The first scan parses and caches the batch. It must finish before any other scan starts,
        because concurrent scans would each parse the messages again.
        """

    def transform(self, messages_df: DataFrame) -> DataFrame:
        validated_df = validate_messages(
            messages_df,
            with_stored=any(name.startswith("stored.") for name in self.needs),
        )
        return validated_df.select(*messages_df.columns, self.verdict, *self.needs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        observation = Observation()
        batch_df.persist()
        try:
            self.deliver(batch_df, batch_id)
            audit_df = batch_df.groupBy("topic_partition").agg(
                F.expr("count(*) AS messages"),
                F.expr(f"count_if({self.verdict}) AS accepted"),
                F.expr("min(topic_offset) AS first_offset"),
                F.expr("max(topic_offset) + 1 AS next_offset"),
                F.expr("max(broker_time) AS last_broker_time"),
                F.expr(f"timestamp_seconds({start_time}D) AS started_at"),
                F.expr(f"timestamp_seconds({time.time()}D) AS flushed_at"),
            )
            sum_exprs = (
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("messages", "accepted")
            )
            self.receipts.add(
                audit_df.coalesce(1).observe(observation, *sum_exprs), batch_id
            )
        finally:
            batch_df.unpersist()
        message_count = observation.get["messages"]
        accepted_count = observation.get["accepted"]
        log.info(
            "%s batch %d: %d messages, %d accepted, %d rejected, %.0f messages/s",
            *(
                self.name,
                batch_id,
                message_count,
                accepted_count,
                message_count - accepted_count,
            ),
            message_count / (time.time() - start_time),
        )

    def totals(self) -> DataFrame:
        """Return a one-row summary of all runs, timed from the start of the first batch to the end of the last."""
        totals_df = self.receipts.read().select(
            F.expr("coalesce(sum(messages), 0) AS messages"),
            F.expr("coalesce(sum(accepted), 0) AS accepted"),
            F.expr("coalesce(sum(messages - accepted), 0) AS rejected"),
            F.expr("count(DISTINCT batch_id) AS batches"),
            (
                clock.micros_between("min(started_at)", "max(flushed_at)")
                / clock.SECOND
            ).alias("elapsed_seconds"),
        )
        rate_columns = {
            "messages_per_second": round_two_places(
                F.try_divide("messages", "elapsed_seconds")
            ),
            "valid_percentage": percentage("accepted", "messages"),
        }
        return totals_df.withColumns(rate_columns).fillna(0.0)
