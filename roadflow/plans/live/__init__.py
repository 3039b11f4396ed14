"""Streaming queries over the topic. Each consumes the whole topic and returns the final stored state."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.ingest_stats import get_consumer_positions
from roadflow.plans import inputs
from roadflow.schemas import TABLE_SCHEMAS
from roadflow.scratch import new_scratch_folder
from roadflow.sources.lake import Lake
from roadflow.sources.tables import stream_parquet, table_path
from roadflow.sources.topic import FolderTopic, split_by_arrival_time, replay
from roadflow.streaming import boards, feeds
from roadflow.streaming.consumers import Ingestor, LakeWriter
from roadflow.streaming.job import Consumer, drain_concurrently, step_concurrently
from roadflow.streaming.monitor import LagMonitor


def _run_stream_job(
    job_class: type[feeds.AppendStream | boards.MaterializedView],
    spark: SparkSession,
    data_dir: str,
    *job_args,
) -> DataFrame:
    return (
        job_class(
            spark,
            inputs.topic(data_dir),
            new_scratch_folder(spark, "stream"),
            *job_args,
        )
        .drain()
        .result()
    )


def _create_consumers(
    spark: SparkSession, topic: FolderTopic, folder: str, **batch_options
) -> list[Consumer]:
    return [
        Ingestor(spark, topic, f"{folder}/ingestor", **batch_options),
        LakeWriter(
            spark,
            topic,
            f"{folder}/writer",
            Lake(spark, f"{folder}/lake"),
            **batch_options,
        ),
    ]


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each valid, congested reading as it arrives."""
    return _run_stream_job(feeds.AlertStream, spark, data_dir)


def stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of valid, invalid, written and failed messages."""
    return _run_stream_job(feeds.QualityCounterStream, spark, data_dir)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings by dropping producer retries."""
    return _run_stream_job(feeds.DeduplicatedReadingStream, spark, data_dir)


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone KPIs over a one-hour sliding event-time window, accepting arbitrarily late data."""
    return _run_stream_job(boards.ZoneWindowView, spark, data_dir)


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per sensor, flagging sensors that have stopped reporting."""
    return _run_stream_job(boards.SensorStatusView, spark, data_dir)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into one record per road and congestion episode."""
    return _run_stream_job(boards.AlertSessionView, spark, data_dir)


def stream_incident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alerts to incidents reported on the same road around the same time."""
    table_name = "incident_reports"
    reports_df = stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
    return _run_stream_job(feeds.IncidentMatchStream, spark, data_dir, reports_df)


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings below half the baseline speed for their road and hour."""
    return _run_stream_job(
        feeds.SlowTrafficStream, spark, data_dir, inputs.history(spark, data_dir)
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop both consumers halfway, restart them, and account for every message per partition."""
    topic = FolderTopic(new_scratch_folder(spark, "topic"))
    folder = new_scratch_folder(spark, "consumers")
    for segment in split_by_arrival_time(inputs.topic(data_dir).retained(spark), 2):
        topic.append(segment)
    half_file_count = len(topic.retained(spark).inputFiles()) // 2
    step_concurrently(
        *_create_consumers(
            spark, topic, folder, batch_size=half_file_count, interval_seconds=86_400
        )
    )

    restarted_consumers = _create_consumers(spark, topic, folder)
    drain_concurrently(*restarted_consumers)
    position_dfs = (
        get_consumer_positions(consumer.receipts.read()).select(
            F.lit(consumer.name).alias("consumer"), "*"
        )
        for consumer in restarted_consumers
    )
    return reduce(DataFrame.union, position_dfs)


def consumer_lag_monitor(
    spark: SparkSession, data_dir: str, bursts: int = 2
) -> DataFrame:
    """Replay the topic in bursts and report each consumer's flushes, throughput and lag per partition."""
    topic = FolderTopic(new_scratch_folder(spark, "topic"))
    folder = new_scratch_folder(spark, "consumers")
    consumers = _create_consumers(spark, topic, folder)
    monitor = LagMonitor(
        spark,
        topic,
        {consumer.name: consumer.folder for consumer in consumers},
        f"{folder}/lag",
    )
    for _ in replay(inputs.topic(data_dir).retained(spark), topic, bursts):
        monitor.check()
        drain_concurrently(*consumers)
    monitor.check()
    return monitor.checks.read()
