"""Test that streams reach the same final state regardless of message order, batch boundaries and crashes."""

import json
import logging
import random
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadflow.operators import kpis
from roadflow.operators.ingest_stats import get_consumer_positions
from roadflow.operators.readings import prepare
from roadflow.plans import inputs, live
from roadflow.schemas import TABLE_SCHEMAS
from roadflow.sources.lake import Lake, parse_readings
from roadflow.sources.tables import stream_parquet
from roadflow.sources.topic import FolderTopic
from roadflow.streaming import boards, feeds
from roadflow.streaming.consumers import Ingestor, KpiRefresher, LakeWriter
from roadflow.streaming.job import step_concurrently
from roadflow.streaming.monitor import LagMonitor
from tests.support import (
    Stop,
    arrow_table,
    as_messages,
    assert_same_rows,
    at,
    run_sql_definition,
    read_folder_contents,
    make_dataframe,
    to_lake_rows,
    payload,
    make_reading,
    spark_jobs,
)

JOBS = {
    "stream_ingest": Ingestor,
    "stream_landing": LakeWriter,
    "stream_kpi_refresh": KpiRefresher,
    "congestion_alerts": feeds.AlertStream,
    "stream_dedup": feeds.DeduplicatedReadingStream,
    "stream_quality": feeds.QualityCounterStream,
    "stream_incident_matches": feeds.IncidentMatchStream,
    "stream_baseline_deviation": feeds.SlowTrafficStream,
    "stream_zone_windows": boards.ZoneWindowView,
    "stream_sensor_status": boards.SensorStatusView,
    "stream_alert_sessions": boards.AlertSessionView,
}


def drop_column(column, rows):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


@pytest.mark.overlap
@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_by_out_of_order_batches_and_crash(
    spark, odd_dir, tmp_path, name
):
    def write_input_batch(batch_index):
        for table_name in ("topic_messages", "incident_reports"):
            table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
            shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
            (tmp_path / table_name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[batch_index::3]),
                tmp_path / table_name / f"{batch_index}.parquet",
            )

    def create_job():
        lake = Lake(spark, f"{tmp_path}/lake")
        history_df = inputs.history(spark, odd_dir)
        reports_df = stream_parquet(
            spark, f"{tmp_path}/incident_reports", TABLE_SCHEMAS["incident_reports"]
        )
        extra_args = {
            LakeWriter: [lake],
            KpiRefresher: [lake, history_df],
            feeds.SlowTrafficStream: [history_df],
            feeds.IncidentMatchStream: [reports_df],
        }
        topic = FolderTopic(f"{tmp_path}/topic_messages")
        return JOBS[name](
            spark,
            topic,
            f"{tmp_path}/job",
            *extra_args.get(JOBS[name], []),
            batch_size=1,
        )

    write_input_batch(0)
    create_job().drain()
    write_input_batch(1)
    write_input_batch(2)
    failing_job = create_job()
    original_store = failing_job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise Stop

    failing_job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        failing_job.drain()

    job = create_job().drain()
    expected = run_sql_definition(name, odd_dir)
    if name == "stream_ingest":
        assert_same_rows(job.validated.read().select(*expected[0]), expected)
        rejected_df = (
            job.dead_letters.read()
            .where("timestamp IS NOT NULL")
            .drop("timestamp", "batch_id")
        )
        assert_same_rows(rejected_df, run_sql_definition("dead_letters", odd_dir))
    elif name == "stream_landing":
        assert_same_rows(
            parse_readings(job.lake.lines()).drop("file_path"),
            drop_column("folder", expected),
        )
    elif name == "stream_kpi_refresh":
        assert_same_rows(
            job.kpis.read("zone_metrics").drop("processing_time"), expected
        )
    else:
        assert_same_rows(job.result().drop("alert_time"), expected)

    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/2").read_text()
    if name in ("stream_ingest", "stream_landing"):
        positions = [
            row
            for row in run_sql_definition("stream_resume", odd_dir)
            if row["consumer"] == job.name
        ]
        assert_same_rows(
            get_consumer_positions(job.receipts.read()),
            drop_column("consumer", positions),
        )
        assert job.totals().first().batches == 3


def make_topic(tmp_path):
    """Return an empty topic and a function that publishes payloads to it, one file per call."""
    topic_dir, sent_payloads = tmp_path / "topic", []
    topic_dir.mkdir()

    def send(*payloads):
        table = arrow_table(
            "topic_messages", as_messages(payloads, first_id=len(sent_payloads))
        )
        sent_payloads.extend(payloads)
        pq.write_table(table, topic_dir / f"{len(sent_payloads)}.parquet")

    return FolderTopic(str(topic_dir)), send


@pytest.mark.overlap
def test_late_alert_merges_sessions_across_midnight(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    job = boards.AlertSessionView(spark, topic, str(tmp_path / "job"))
    send(*(payload(at(minutes=minute), occupancy_rate=99) for minute in (-30, 30)))
    assert job.drain().result().count() == 2
    send(payload(at(), occupancy_rate=70))
    merged = {
        "first_alert": at(minutes=-30),
        "last_alert": at(minutes=30),
        "alerts": 3,
        "critical_alerts": 2,
    }
    assert_same_rows(job.drain().result().select(*merged), [merged])


@pytest.mark.overlap
def test_late_reading_updates_only_its_utc_date_partition(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    job = KpiRefresher(spark, topic, str(tmp_path / "job"), lake)
    send(payload(at(days=0)), payload(at(days=1)))
    job.drain()
    original_files = read_folder_contents(tmp_path / "job/road_metrics/date=2024-02-12")
    send(payload(event_time="2024-02-12T23:30:00-05:00", occupancy_rate=99))
    job.drain()

    assert (
        original_files
        and read_folder_contents(tmp_path / "job/road_metrics/date=2024-02-12")
        == original_files
    )
    for table_name in ("zone_metrics", "road_metrics", "hourly_metrics"):
        counts_df = job.kpis.read(table_name).groupBy("date").sum("total_measurements")
        assert dict(counts_df.collect()) == {"2024-02-12": 1, "2024-02-13": 2}
    assert [row.date for row in job.kpis.read("congestion_hotspots").collect()] == [
        "2024-02-13"
    ]


@pytest.mark.overlap
def test_partial_batch_is_flushed_on_shutdown(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    shutdown = Event()
    writer = LakeWriter(
        spark, topic, str(tmp_path / "job"), lake, interval_seconds=86_400
    )
    send(payload())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(writer.run_until, shutdown)
        try:
            while not (
                future.done() or (tmp_path / "job/checkpoint/commits/0").exists()
            ):
                time.sleep(0.1)
            send(payload(), "not JSON")
        finally:
            shutdown.set()
        future.result()
    assert lake.lines().count() == 2
    totals = writer.totals().first().asDict()
    assert totals.pop("messages_per_second") == pytest.approx(
        3 / totals.pop("elapsed_seconds"), abs=0.01
    )
    assert totals == {
        "messages": 3,
        "accepted": 2,
        "rejected": 1,
        "batches": 2,
        "valid_percentage": 66.67,
    }


@pytest.mark.overlap
def test_rejects_job_folder_with_missing_checkpoint(spark, tmp_path):
    topic, _ = make_topic(tmp_path)
    Ingestor(spark, topic, str(tmp_path / "job"))
    (tmp_path / "job/checkpoint").rmdir()
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        Ingestor(spark, topic, str(tmp_path / "job"))


@pytest.mark.overlap
def test_rejects_job_folder_in_legacy_format(spark, tmp_path):
    (tmp_path / "job/_identity/0123").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="another version"):
        Ingestor(spark, make_topic(tmp_path)[0], str(tmp_path / "job"))


def test_lag_monitor_reports_backlog_and_logs_warning(spark, tmp_path, caplog):
    topic, send = make_topic(tmp_path)
    ingestor = Ingestor(spark, topic, str(tmp_path / "job"))
    monitor = LagMonitor(
        spark, topic, {"ingestor": ingestor.folder}, str(tmp_path / "lag"), 200
    )
    send(*[payload()] * 4)
    ingestor.drain()
    send(*[payload()] * 5)
    with caplog.at_level(logging.WARNING):
        lag_rows = monitor.check().orderBy("topic_partition").collect()

    columns = (
        "flushes",
        "messages",
        "next_offset",
        "backlog",
        "lag_seconds",
        "is_behind",
    )
    assert [tuple(row[name] for name in columns) for row in lag_rows] == [
        (1, 2, 2, 3, 240.0, True),
        (1, 2, 2, 2, 120.0, False),
    ]
    assert all(row.messages_per_second > 0 for row in lag_rows)
    assert "ingestor is behind by 3 messages" in caplog.text

    ingestor.drain()
    caught_up_rows = (
        monitor.check().orderBy("topic_partition").select(*columns).collect()
    )
    assert list(map(tuple, caught_up_rows)) == [
        (2, 5, 5, 0, 0.0, False),
        (2, 4, 4, 0, 0.0, False),
    ]


@pytest.mark.overlap
def test_each_lag_check_accounts_for_all_published_messages(spark, odd_dir):
    lag_pdf = live.consumer_lag_monitor(spark, odd_dir).toArrow().to_pandas()
    total = len(run_sql_definition("validate_strict", odd_dir))
    for _, checks_pdf in lag_pdf.groupby("consumer"):
        sums = (
            checks_pdf.groupby("check_no")[["messages", "backlog"]]
            .sum()
            .values.tolist()
        )
        initial_lag = sums[0][1]
        assert 0 < initial_lag < total and sums == [
            [0, initial_lag],
            [initial_lag, total - initial_lag],
            [total, 0],
        ]


@pytest.mark.overlap
def test_ingestor_publishes_to_validated_and_dead_letter_topics(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    output_topics = [
        FolderTopic(str(tmp_path / name)) for name in ("validated", "errors")
    ]
    send(payload(vehicle_count="7"), "not JSON")
    Ingestor(spark, topic, str(tmp_path / "job"), *output_topics).drain()
    (valid,), (error,) = (
        [json.loads(row.payload) for row in t.retained(spark).collect()]
        for t in output_topics
    )
    assert (valid["vehicle_count"], valid["day"]) == (7, 12) and valid["ingestion_time"]
    assert (error["original_data"], error["error"]) == ("not JSON", "Validation failed")


@pytest.mark.parametrize("seconds", [0.0, 0.3, 0.8])
def test_lake_writer_interrupted_mid_batch_writes_exactly_once(
    spark, tmp_path, seconds
):
    topic, send = make_topic(tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    delivery_started = Event()
    payloads = [payload(zone=f"Z{i % 9}", timestamp=i) for i in range(90)]
    send(*payloads)

    class SpyLakeWriter(LakeWriter):
        def deliver(self, batch_df, batch_id):
            delivery_started.set()
            super().deliver(batch_df, batch_id)

    query = SpyLakeWriter(spark, topic, str(tmp_path / "job"), lake).start()
    assert delivery_started.wait(120)
    time.sleep(seconds)
    query.stop()
    LakeWriter(spark, topic, str(tmp_path / "job"), lake).drain()
    assert sorted(row.line for row in lake.lines().collect()) == sorted(payloads)


@pytest.mark.overlap
def test_step_processes_only_one_micro_batch(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    send(payload(), payload())
    send(payload(), payload())
    ingestor = Ingestor(
        spark, topic, str(tmp_path / "job"), batch_size=1, interval_seconds=86_400
    )
    step_concurrently(ingestor)
    assert ingestor.totals().first().messages == 2
    assert ingestor.drain().totals().first().messages == 4


@pytest.mark.overlap
def test_stalled_consumer_with_any_backlog_is_flagged_as_lagging(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    ingestor = Ingestor(spark, topic, str(tmp_path / "job"))
    monitor = LagMonitor(
        spark, topic, {"ingestor": ingestor.folder}, str(tmp_path / "lag")
    )

    def get_lagging_partitions():
        return [
            row.topic_partition for row in monitor.check().where("is_behind").collect()
        ]

    send(payload())
    assert get_lagging_partitions() == [0]
    send(*[payload()] * 6)
    assert ingestor.drain().receipts.read().count() == 2
    send(payload())
    assert [get_lagging_partitions(), get_lagging_partitions()] == [[], [1]]


def test_incident_matching_preserves_salt_count_across_restarts(spark, tmp_path):
    topic, _ = make_topic(tmp_path)
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "3000")
    jobs = (
        feeds.IncidentMatchStream(session, topic, str(tmp_path / "job"), None)
        for session in (large_session, spark)
    )
    assert [job.salts for job in jobs] == [1000, 1000]


def test_kpi_refresher_parses_once_and_matches_lake_aggregates(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    send(
        payload(),
        payload(vehicle_count=True, average_speed=True),
        payload(vehicle_count=7.9, road_id=5),
        "?",
    )
    job = KpiRefresher(
        spark, topic, str(tmp_path / "job"), Lake(spark, str(tmp_path / "lake"))
    )
    with patch.object(kpis, "condense", wraps=kpis.condense) as condense_spy:
        job.drain()
    assert (
        "from_json"
        not in condense_spy.call_args.args[0]
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert (
        str(
            job.transform(topic.retained(spark))._jdf.queryExecution().optimizedPlan()
        ).count("from_json")
        == 1
    )
    lake_df = kpis.with_counters(prepare(parse_readings(job.lake.lines())))
    assert_same_rows(
        job.kpis.read("road_metrics").drop("processing_time"),
        kpis.road_metrics(lake_df),
    )


# Synthetic test data: a duplicate, a null zone, and null, empty and malformed payloads.
MIXED_PAYLOADS = (payload(), payload(), payload(zone=None), None, "", "{")


@pytest.mark.parametrize(
    ("kind", "accepted", "most_jobs"), [(Ingestor, 2, 4), (LakeWriter, 2, 8)]
)
def test_caching_a_batch_triggers_no_extra_spark_job(
    spark, tmp_path, kind, accepted, most_jobs
):
    topic, send = make_topic(tmp_path)
    send(*MIXED_PAYLOADS)
    extra_args = [Lake(spark, str(tmp_path / "lake"))] if kind is LakeWriter else []
    job = kind(spark, topic, str(tmp_path / "job"), *extra_args)
    batch_df = job.transform(topic.retained(spark))
    with spark_jobs(spark) as jobs:
        job.store(batch_df, 0)
    job.store(batch_df.where("message_id < 0"), 1)
    assert job.totals().select("messages", "accepted").first() == (
        len(MIXED_PAYLOADS),
        accepted,
    )
    assert len(jobs) <= most_jobs


def test_ingestor_retains_raw_payload_only_for_dead_letters(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    send(*MIXED_PAYLOADS)
    job = Ingestor(spark, topic, str(tmp_path / "job")).drain()
    assert job.validated.read().count() == 2
    rejected_df = job.dead_letters.read().orderBy("message_id")
    assert (
        tuple(row.original_data for row in rejected_df.collect()) == MIXED_PAYLOADS[2:]
    )
    transformed_df = job.transform(topic.retained(spark)).orderBy("message_id")
    assert [row.payload for row in transformed_df.collect()] == [
        None,
        None,
        *MIXED_PAYLOADS[2:],
    ]


def test_kpi_tables_share_cached_aggregates(spark, tmp_path):
    topic, send = make_topic(tmp_path)
    send(*MIXED_PAYLOADS)
    history_df = make_dataframe(spark, "lake_readings", to_lake_rows([make_reading()]))
    job = KpiRefresher(
        spark,
        topic,
        str(tmp_path / "job"),
        Lake(spark, str(tmp_path / "lake")),
        history_df,
    )
    original_write, leaf_names = job.kpis.write, []

    def spy_on_write(results, load_id):
        for df in results.values():
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            leaf_names.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
        original_write(results, load_id)

    with patch.object(job.kpis, "write", spy_on_write):
        job.drain()
    assert leaf_names == ["InMemoryRelation"] * 8


@pytest.mark.overlap
@pytest.mark.parametrize("stopped", ["road_metrics", "tallies"])
def test_kpi_refresher_crash_between_table_writes_does_not_double_count(
    spark, tmp_path, stopped
):
    topic, send = make_topic(tmp_path)
    send(
        *MIXED_PAYLOADS,
        payload(occupancy_rate=99),
        payload(at(days=1), road_id=None, occupancy_rate=99),
    )
    history = [
        make_reading(occupancy_rate=99),
        make_reading(zone=None),
        make_reading(event_time=None),
        make_reading(average_speed=None),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    history_df = make_dataframe(spark, "lake_readings", to_lake_rows(history) * 2)

    def create_job():
        return KpiRefresher(spark, topic, str(tmp_path / "job"), lake, history_df)

    def crash_during_load(failing_load_id):
        job = create_job()
        table = job.kpis.tables.get(stopped, job._tallies)
        original_replace = table.replace

        def replace_or_fail(df, load_id):
            if load_id == failing_load_id:
                raise Stop(load_id)
            original_replace(df, load_id)

        with patch.object(table, "replace", replace_or_fail), pytest.raises(
            (Stop, StreamingQueryException), match=failing_load_id
        ):
            job.drain()

    crash_during_load("history")
    crash_during_load("batch-0")
    job = create_job().drain()
    readings_df = history_df.unionByName(
        parse_readings(lake.lines()), allowMissingColumns=True
    )
    for name in job.kpis.tables:
        expected_df = getattr(kpis, name)(kpis.with_counters(prepare(readings_df)))
        assert_same_rows(job.kpis.read(name).drop("processing_time"), expected_df)
