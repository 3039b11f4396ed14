"""Test output tables, topics and scratch storage."""

from types import SimpleNamespace

import pytest

from roadflow import scratch
from roadflow.filesystem import FileSystem
from roadflow.jobs import replays
from roadflow.operators.messages import get_valid_readings
from roadflow.schemas import MESSAGE_SCHEMA, READING_FIELDS
from roadflow.sources.stores import BatchTable, PartitionedTable
from roadflow.sources.topic import (
    FolderTopic,
    KafkaTopic,
    split_by_arrival_time,
    open_topic,
)
from tests.support import (
    as_messages,
    assert_same_rows,
    at,
    read_folder_contents,
    make_dataframe,
    to_lake_rows,
    make_reading,
    spark_jobs,
    stopping_at_move,
)

SCHEMA = "key int, version int, date string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame([*values], SCHEMA).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path), SCHEMA, ["date"])


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_replayed_batch_is_stored_once(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    assert content(table) == []
    table.add(rows((1, 1, "a")), 10)
    table.add(rows((1, 2, "a")), 10)
    table.add(rows((2, 1, "a")), 9)
    assert content(table) == [(1, 1, "a", 10), (2, 1, "a", 9)]
    assert table.numbers() == [9, 10]


def test_upsert_rewrites_only_affected_partitions(tmp_path, rows, reopen):
    table = reopen()
    table.replace(rows((1, 5, "a"), (2, 5, "b"), (3, 5, None)))
    original_files = read_folder_contents(tmp_path / "date=b")
    table.upsert(
        rows((1, 4, "a"), (3, 6, None), (4, 1, "a"), (4, 2, "a")), ["key"], ["version"]
    )
    assert content(table) == [(1, 5, "a"), (2, 5, "b"), (3, 6, None), (4, 2, "a")]
    assert read_folder_contents(tmp_path / "date=b") == original_files


def test_initial_upsert_scans_updates_once(spark, rows, reopen):
    table = reopen()
    updates_df = rows(
        (1, 1, "a"), (1, 2, "a"), (1, 2, "a"), (None, 1, None), (None, 3, None)
    )
    table.upsert(rows(), ["key"], ["version"])
    with spark_jobs(spark) as jobs:
        table.upsert(updates_df.repartition(2), ["key"], ["version"])
    assert_same_rows(table.read(), rows((1, 2, "a"), (None, 3, None)))
    assert len(jobs) <= 4


def test_upsert_preserves_rows_from_interrupted_initial_load(rows, reopen):
    with stopping_at_move(1):
        reopen().upsert(rows((1, 1, "a")), ["key"], ["version"])
    reopen().upsert(rows((2, 1, "a")), ["key"], ["version"])
    assert content(reopen()) == [(1, 1, "a"), (2, 1, "a")]


@pytest.mark.parametrize("moves", range(5))
def test_upsert_is_atomic_when_interrupted_at_any_step(rows, reopen, moves):
    before = [(1, 1, "a"), (2, 1, "a"), (3, 1, "b")]
    after = [(1, 2, "a"), (2, 1, "a"), (3, 1, "b"), (4, 2, "b")]
    reopen().replace(rows(*before))
    with stopping_at_move(moves):
        reopen().upsert(rows((1, 2, "a"), (4, 2, "b")), ["key"], ["version"])
    assert content(reopen()) == (after if moves else before)
    reopen().upsert(rows((5, 1, "a")), ["key"], ["version"])
    assert content(reopen()) == [*(after if moves else before), (5, 1, "a")]


@pytest.mark.parametrize("moves", range(1, 3))
def test_interrupted_load_still_clears_and_overwrites_current_run_partitions(
    rows, reopen, moves
):
    table = reopen()
    table.replace(rows((1, 1, "a:b"), (2, 1, "b"), (3, 1, None)))
    with stopping_at_move(moves):
        table.replace(rows((1, 2, "a:b")), covering=["date=b"])
    assert content(reopen()) == [(1, 2, "a:b"), (3, 1, None)]


def test_named_load_is_idempotent_and_can_clear_partition(rows, reopen):
    reopen().replace(rows((1, 1, "a"), (2, 1, "b")), "first")
    reopen().replace(rows((1, 2, "a")), "second", covering=["date=b"])
    reopen().replace(rows((1, 1, "a"), (2, 1, "b")), "first")
    assert content(reopen()) == [(1, 2, "a")]


def test_replace_retains_superseded_files_only_from_previous_runs(
    tmp_path, rows, reopen
):
    reopen().replace(rows((1, 1, "a")))
    previous_files = read_folder_contents(tmp_path)
    table = reopen()
    table.replace(rows((1, 2, "a")), "second")
    table.replace(rows((1, 3, "a")), "third")
    assert read_folder_contents(tmp_path / "_superseded" / "second") == previous_files
    assert len(read_folder_contents(tmp_path)) == 2 * len(previous_files)


def test_published_readings_round_trip_through_validator(spark, tmp_path):
    readings = [
        make_reading(at(minutes=n), zone='Pré "\\\n\U0001f6a7') for n in range(20)
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        replays.publish(
            make_dataframe(spark, "lake_readings", to_lake_rows(readings)).repartition(
                3
            ),
            topic,
        )
    retained_df = topic.retained(spark)
    assert retained_df.select("message_id").distinct().count() == 40
    assert retained_df.filter("contains(payload, '\\n')").isEmpty()
    assert_same_rows(
        get_valid_readings(retained_df).select(*READING_FIELDS), readings * 2
    )


def test_split_by_arrival_time_returns_each_message_once_in_order(spark):
    messages_df = make_dataframe(spark, "topic_messages", as_messages("abcdefg"))
    batches = [
        "".join(sorted(row.payload for row in df.collect()))
        for df in split_by_arrival_time(messages_df, 3)
    ]
    assert all(batches) and "".join(batches) == "abcdefg"


def test_kafka_url_parsing_options_and_record_conversion(spark):
    topic = open_topic("kafka://one:9092,two:9092?minPartitions=64")
    assert topic.read_options(100) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "traffic-events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "minPartitions": "64",
    }
    assert topic.read_options(since_ms=5)["startingTimestamp"] == "5"
    assert open_topic("kafka://one:9092/replay").write_options()["topic"] == "replay"
    assert open_topic("hdfs://cluster/topic") == FolderTopic("hdfs://cluster/topic")

    records = [(0, 1, at(), "é".encode()), (1, 0, at(), None), (1, 1, at(), b"{}")]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = KafkaTopic.as_messages(spark.createDataFrame(records, schema))
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert [row.payload for row in messages_df.collect()] == ["é", None, "{}"]
    assert messages_df.select("message_id").distinct().count() == 3


def test_scratch_cleanup_removes_only_folders_created_in_context(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.tidied(spark):
        inner_df = scratch.materialize(spark.range(1))
    fs = FileSystem(spark, outer_df.inputFiles()[0])
    assert [fs.exists(df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
