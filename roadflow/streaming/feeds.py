"""Streaming jobs that append to an ``output`` table with exactly-once semantics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import incidents, ingest_stats, messages, roads
from roadflow.operators.readings import deduplicate
from roadflow.schemas import READING_SCHEMA, READING_FIELDS
from roadflow.session import get_shuffle_partitions
from roadflow.sources.stores import BatchTable
from roadflow.sources.topic import Topic
from roadflow.streaming.job import StreamJob

_MIN_SALT_BUCKETS = 8


class AppendStream(StreamJob):
    """Appends each micro-batch to an output table with the given ``schema``."""

    schema: str

    @cached_property
    def output(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/output", self.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return all rows committed so far."""
        return self.output.read().drop("batch_id")


class AlertStream(AppendStream):
    """Emits an alert for every valid reading that indicates congestion."""

    schema = (
        "message_id bigint, zone string, road_id string, congestion_level string, "
        "current_occupancy double, avg_speed double, vehicle_count int, timestamp string, "
        "alert_time timestamp"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages.alerts(messages.get_valid_readings(stream_df))


class DeduplicatedReadingStream(AppendStream):
    """Deduplicates valid readings, no matter how late a duplicate arrives.

    Uses an aggregation rather than ``dropDuplicates`` so that bursts of retries are combined before
    the shuffle. A reading is new if its earliest and latest batch timestamps are equal.
    """

    schema = READING_SCHEMA
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            messages.get_valid_readings(stream_df)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*READING_FIELDS)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )


class QualityCounterStream(AppendStream):
    """Emits cumulative data quality counters for the ingestor and lake writer after every batch."""

    schema = (
        "messages_processed bigint, valid_messages bigint, invalid_messages bigint, "
        "messages_written bigint, messages_failed bigint, valid_percentage double, "
        "last_broker_time timestamp"
    )
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return ingest_stats.counters(messages.validate_messages(stream_df))

    def result(self) -> DataFrame:
        """Return the latest counters; ``output`` retains a snapshot for every batch."""
        latest_batch_id = max(self.output.numbers(), default=-1)
        return (
            self.output.read().filter(f"batch_id = {latest_batch_id}").drop("batch_id")
        )


class IncidentMatchStream(AppendStream):
    """Joins alerts with incidents from the ``reports`` stream, regardless of arrival order.

    Each road's alerts are salted into ``salts`` buckets, by default a third of the shuffle partition count.
    The join state depends on this value, so it is saved in ``folder`` on the first run and reused on restart.
    """

    schema = (
        "incident_id bigint, message_id bigint, road_id string, kind string, "
        "event_timestamp timestamp, congestion_level string"
    )

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        reports: DataFrame,
        salts: int = 0,
        **kwargs,
    ) -> None:
        super().__init__(spark, topic, folder, **kwargs)
        self._reports = reports
        self.salts = int(
            self.settled(
                "salts",
                str(
                    salts or max(get_shuffle_partitions(spark) // 3, _MIN_SALT_BUCKETS)
                ),
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return incidents.match_alerts(
            messages.get_valid_readings(stream_df), self._reports, salts=self.salts
        )


class SlowTrafficStream(AppendStream):
    """Emits valid readings below half the baseline speed for their road and hour.

    Baselines are computed once from ``history`` and stored, so they are stable across batches and restarts.
    """

    schema = (
        "message_id bigint, road_id string, event_timestamp timestamp, average_speed double, "
        "baseline_speed double, speed_ratio double"
    )

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        history: DataFrame,
        **kwargs,
    ) -> None:
        super().__init__(spark, topic, folder, **kwargs)
        self._history = history
        self._baselines = BatchTable(
            spark, f"{folder}/baselines", roads.SPEED_BASELINE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        readings_df = messages.get_valid_readings(stream_df)
        return readings_df.select(
            "message_id", "road_id", "event_timestamp", "average_speed"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._baselines.numbers():
            self._baselines.add(roads.speed_baselines(deduplicate(self._history)), 0)
        # Join per micro-batch so AQE can pick the strategy from runtime sizes and split skewed road partitions.
        super().store(
            roads.filter_slower_than_baseline(batch_df, self._baselines.read()),
            batch_id,
        )
