"""Kafka and file-backed message topics. Both produce rows matching :data:`roadflow.schemas.MESSAGE_SCHEMA`."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.filesystem import FileSystem
from roadflow.schemas import MESSAGE_SCHEMA
from roadflow.session import get_shuffle_partitions
from roadflow.sources.tables import stream_parquet

DEFAULT_TOPIC = "traffic-events"
_MESSAGES_PER_TASK = 500_000

# A message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 22
# monotonically_increasing_id() stores the per-partition row number in this many low bits.
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """A partitioned log of raw messages."""

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""

    def retained(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        """Read the currently retained messages, optionally starting at ``since_ms`` (epoch milliseconds)."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish the ``payload`` column as unkeyed messages."""


def _message_id(partition: Column, offset: Column) -> Column:
    return (F.shiftleft(offset, _PARTITION_BITS) + partition).alias("message_id")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. ``batch_size`` is measured in messages."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, batch_size: int | None = None, since_ms: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if since_ms is None:
            options["startingOffsets"] = "earliest"
        else:
            options |= {
                "startingTimestamp": str(since_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options, defaulting to Snappy compression and ``acks=all``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy",
            **self.options,
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        return records_df.select(
            _message_id(F.col("partition"), F.col("offset")),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").cast("string").alias("payload"),
        )

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        options = self.read_options(
            batch_size or _MESSAGES_PER_TASK * get_shuffle_partitions(spark)
        )
        return self.as_messages(spark.readStream.load(format="kafka", **options))

    def retained(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.read_options(since_ms=since_ms))
        )

    def publish(self, payloads_df: DataFrame) -> None:
        payloads_df.selectExpr("payload AS value").write.save(
            format="kafka", **self.write_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and running without a broker.

    ``batch_size`` is measured in files.
    """

    path: str

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, batch_size)

    def retained(self, spark: SparkSession, since_ms: int | None = None) -> DataFrame:
        messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        if since_ms is None:
            return messages_df
        return messages_df.filter(f"broker_time >= timestamp_millis({since_ms})")

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have IDs, partitions, offsets and broker timestamps."""
        messages_df.write.mode("append").parquet(self.path)

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish payloads, mapping each Spark partition to its own topic partition to avoid a shuffle."""
        spark = payloads_df.sparkSession
        start_offset = 0
        if FileSystem(spark, self.path).exists(self.path):
            start_offset = (
                self.retained(spark)
                .selectExpr("coalesce(max(topic_offset) + 1, 0)")
                .first()[0]
            )
        row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        records_df = payloads_df.select(
            F.spark_partition_id().alias("topic_partition"),
            (row_number + start_offset).alias("topic_offset"),
            F.current_timestamp().alias("broker_time"),
            "payload",
        )
        self.append(
            records_df.select(
                _message_id(F.col("topic_partition"), F.col("topic_offset")), "*"
            )
        )


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,...][/name][?option=value&...]`` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(
            url.netloc, url.path.strip("/") or DEFAULT_TOPIC, dict(parse_qsl(url.query))
        )
    return FolderTopic(address)


def split_by_arrival_time(messages_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages into ``num_batches`` equal arrival-time intervals, earliest first.

    The log is stored in arrival order, so each batch is repartitioned to avoid skew.
    """
    min_micros, max_micros = messages_df.selectExpr(
        "coalesce(unix_micros(min(broker_time)), 0)",
        "coalesce(unix_micros(max(broker_time)), 0)",
    ).first()
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    ]
    predicates = (
        f"broker_time >= timestamp_micros({start}) AND broker_time < timestamp_micros({end})"
        for start, end in pairwise(boundaries)
    )
    num_partitions = get_shuffle_partitions(messages_df.sparkSession)
    return [
        messages_df.filter(predicate).repartition(num_partitions, "message_id")
        for predicate in predicates
    ]


def replay(
    messages_df: DataFrame, topic: FolderTopic, num_batches: int
) -> Iterator[int]:
    """Append each batch from :func:`split_by_arrival_time` to a topic, yielding its index so consumers can run."""
    for batch_index, batch_df in enumerate(
        split_by_arrival_time(messages_df, num_batches)
    ):
        topic.append(batch_df)
        yield batch_index
