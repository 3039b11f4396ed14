"""Consumer lag monitoring."""

import logging
from collections.abc import Mapping
from functools import reduce
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.sources.stores import BatchTable
from roadflow.sources.topic import Topic
from roadflow.streaming.job import get_batch_audit_table

log = logging.getLogger(__name__)

LAG_SCHEMA = (
    "checked_at timestamp, consumer string, topic_partition int, flushes bigint, messages bigint, "
    "busy_seconds double, last_batch bigint, last_flush_at timestamp, last_broker_time timestamp, "
    "next_offset bigint, messages_per_second double, backlog bigint, lag_seconds double, "
    "is_stalled boolean, is_behind boolean"
)
_TOTAL_COLUMNS = ("flushes", "messages", "busy_seconds")
_LATEST_COLUMNS = ("last_batch", "last_flush_at", "last_broker_time", "next_offset")


def _seconds_between(start: str, end: str) -> Column:
    return clock.micros_between(start, end) / clock.SECOND


def _accumulate_progress(previous_df: DataFrame, new_audit_df: DataFrame) -> DataFrame:
    """Merge new audit records into a consumer's per-partition progress from the previous check."""
    flushes_df = new_audit_df.select(
        "topic_partition",
        F.expr("1L AS flushes"),
        "messages",
        _seconds_between("started_at", "flushed_at").alias("busy_seconds"),
        F.expr("batch_id AS last_batch"),
        F.expr("flushed_at AS last_flush_at"),
        "last_broker_time",
        "next_offset",
    )
    return (
        flushes_df.union(previous_df.select(*flushes_df.columns))
        .groupBy("topic_partition")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            *(F.max(name).alias(name) for name in _LATEST_COLUMNS),
        )
    )


class LagMonitor:
    """Compares consumers' audit records with the topic and writes each check to a table in ``folder``.

    ``consumers`` maps consumer names to their folders. The monitor needs no access to the running jobs,
    so it can run in a separate application and detect a crashed consumer. A consumer is behind on a
    partition if its oldest unread message arrived more than ``max_lag_seconds`` before the newest, or if
    it is stalled. A consumer with a backlog is stalled if it has never flushed, has not flushed since a
    check that already found a backlog, or has left messages waiting longer than ``max_lag_seconds``
    without a flush. To avoid false alerts, use a check interval longer than the consumers' flush interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        consumers: Mapping[str, str],
        folder: str,
        max_lag_seconds: float = 600,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.checks = BatchTable(spark, folder, LAG_SCHEMA, number_column="check_no")
        self._receipts = {
            name: get_batch_audit_table(spark, path) for name, path in consumers.items()
        }
        self._max_lag_seconds = max_lag_seconds

    def check(self) -> DataFrame:
        """Record and return lag metrics per consumer and partition, logging a warning for each lagging consumer."""
        last_check_no = max(self.checks.numbers(), default=0)
        previous_df = self.checks.read().filter(f"check_no = {last_check_no}")
        lag_dfs = (
            self._standing(name, previous_df.filter(F.col("consumer") == name))
            for name in self._receipts
        )
        self.checks.add(reduce(DataFrame.union, lag_dfs), last_check_no + 1)
        current_df = self.checks.read().filter(f"check_no = {last_check_no + 1}")
        lagging_df = (
            current_df.filter("is_behind")
            .groupBy("consumer")
            .agg(F.sum("backlog"), F.max("lag_seconds"))
        )
        for consumer, backlog, lag_seconds in lagging_df.collect():
            log.warning(
                "%s is behind by %d messages and up to %.0f s",
                consumer,
                backlog,
                lag_seconds,
            )
        return current_df

    def run_until(self, shutdown: Event, interval_seconds: float = 60) -> None:
        """Run a check immediately, then every ``interval_seconds`` until ``shutdown`` is set."""
        self.check()
        while not shutdown.wait(interval_seconds):
            self.check()

    def _standing(self, consumer: str, previous_df: DataFrame) -> DataFrame:
        """Compute a consumer's lag, skipping audit records and messages already processed as of the previous check."""
        last_batch_id, since_ms = previous_df.selectExpr(
            "coalesce(max(last_batch), -1)",
            "if(every(flushes > 0), unix_millis(min(last_broker_time)), NULL)",
        ).first()
        progress_df = _accumulate_progress(
            previous_df,
            self._receipts[consumer].read().filter(f"batch_id > {last_batch_id}"),
        )
        # Small enough to broadcast: one offset per topic partition.
        offsets_df = F.broadcast(progress_df.select("topic_partition", "next_offset"))
        backlog_df = (
            self.topic.retained(self.spark, since_ms)
            .join(offsets_df, "topic_partition", "left")
            .filter("next_offset IS NULL OR topic_offset >= next_offset")
            .groupBy("topic_partition")
            .agg(
                F.count("*").alias("backlog"),
                _seconds_between("min(broker_time)", "max(broker_time)").alias(
                    "lag_seconds"
                ),
                F.min("broker_time").alias("oldest_unread"),
            )
        )
        previous_flushes_df = previous_df.filter("backlog > 0").selectExpr(
            "topic_partition", "flushes AS earlier_flushes"
        )
        wait_seconds = _seconds_between(
            "greatest(oldest_unread, last_flush_at)", "current_timestamp()"
        )
        never_flushed = not self._receipts[consumer].numbers()
        is_idle = (
            F.expr("flushes <=> earlier_flushes")
            | (wait_seconds > self._max_lag_seconds)
            | never_flushed
        )
        return (
            progress_df.join(backlog_df, "topic_partition", "full")
            .join(previous_flushes_df, "topic_partition", "left")
            .fillna(0, [*_TOTAL_COLUMNS, "backlog", "lag_seconds"])
            .withColumn("is_stalled", (F.col("backlog") > 0) & is_idle)
            .select(
                F.current_timestamp().alias("checked_at"),
                F.lit(consumer).alias("consumer"),
                "topic_partition",
                *_TOTAL_COLUMNS,
                *_LATEST_COLUMNS,
                F.expr(
                    "round(try_divide(messages, busy_seconds), 2) AS messages_per_second"
                ),
                "backlog",
                "lag_seconds",
                "is_stalled",
                F.expr(
                    f"is_stalled OR lag_seconds > {self._max_lag_seconds} AS is_behind"
                ),
            )
        )
