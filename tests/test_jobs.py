"""Filesystem integration tests for the batch jobs: reruns, crash recovery and output files."""

import json
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from roadflow.functions import layout
from roadflow.jobs import kpi_run, merges, replays
from roadflow.jobs.lake_table import LakeTable
from roadflow.plans import inputs
from roadflow.sources.kpi_store import KPI_TABLES, KpiHistory, KpiStore
from roadflow.sources.lake import Lake
from roadflow.sources.tables import read_table
from tests.support import (
    ABSENT,
    as_messages,
    assert_same_rows,
    at,
    run_sql_definition,
    read_folder_contents,
    make_dataframe,
    payload,
    stopping_at_move,
)

DAY_PARTITION = "year=2024/month=02/day=12"


def write_files(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text, encoding="utf-8")


def count_lines_by_folder(lake):
    return Counter(
        (path.rpartition("/")[0], line) for path, line in lake.lines().collect()
    )


def make_lake(spark, tmp_path):
    """Create a small lake with unencoded paths, as an external tool would, and return it with its root."""
    root = tmp_path / "raw lake"
    congested_payload = payload(zone="Val d'Or", occupancy_rate=95.0)
    write_files(
        root,
        {
            f"{DAY_PARTITION}/zone=Nord/batch_1.json": payload() + "\r\n" + payload(),
            f"{DAY_PARTITION}/zone=Val_d'Or/batch_1.json": congested_payload,
            f"{DAY_PARTITION}/zone=Val_d'Or/batch_2.json._COPYING_": congested_payload,
            "year=2024/month=02/day=13/zone=Nord/batch_1.json": payload(at(days=1)),
            "_error/unknown_date/batch_1.json": congested_payload,
        },
    )
    return Lake(spark, str(root)), root


@pytest.mark.overlap
def test_large_file_is_split_across_tasks_without_data_loss(spark, tmp_path):
    root = tmp_path / "raw lake"
    payloads = [payload(timestamp=i) for i in range(30_000)]
    write_files(
        root, {f"{DAY_PARTITION}/zone=Nord/batch_1.json": "\r\n\n".join(payloads)}
    )
    rows = (
        Lake(spark, str(root))
        .lines()
        .selectExpr("line", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.line for row in rows) == sorted(payloads)
    assert len({row.task for row in rows}) > 1


@pytest.mark.overlap
def test_reads_many_partitions_and_nonstandard_folder_names(spark, tmp_path):
    files = {
        f"year={year}/month=01/day=01/zone=Nord/a.json": "x"
        for year in range(1980, 2024)
    }
    files |= {"copy [1]/{a,b}/?/100% sûr/a.json": "y", "copy [1]/{a,b}/c/d/a.json": "z"}
    write_files(tmp_path, files)
    assert sorted(Lake(spark, str(tmp_path)).lines().collect()) == sorted(files.items())


@pytest.mark.overlap
def test_reading_by_date_prunes_other_partitions(spark, tmp_path):
    lake, _ = make_lake(spark, tmp_path)
    lines_df = lake.lines([date(2024, 2, 13), date(2024, 2, 14)])
    assert len(lines_df.inputFiles()) == 1 and lines_df.first().line == payload(
        at(days=1)
    )


@pytest.mark.parametrize("moves", range(4))
def test_retrying_interrupted_append_writes_each_line_once(spark, tmp_path, moves):
    lake, _ = make_lake(spark, tmp_path)
    new_rows = [
        (f"{DAY_PARTITION}/zone=Nord/", "old folder"),
        (f"{DAY_PARTITION}/zone=Sud/", "new folder"),
    ]
    lines_df = spark.createDataFrame(new_rows, "folder string, line string").coalesce(1)
    expected = count_lines_by_folder(lake) + Counter(
        (folder[:-1], line) for folder, line in new_rows
    )
    with stopping_at_move(moves):
        lake.append(lines_df, "writer", "7")
    for _ in range(2):
        lake.append(lines_df, "writer", "7")
    assert count_lines_by_folder(lake) == expected


def test_kpi_job_rerun_replaces_rows_and_appends_report(spark, tmp_path, capsys):
    lake, root = make_lake(spark, tmp_path)
    output_dir = str(tmp_path / "kpis")
    assert kpi_run.run_kpi_job(lake, KpiStore(spark, output_dir))
    assert "EXTRÊME" in capsys.readouterr().out

    write_files(
        root, {f"{DAY_PARTITION}/zone=Val_d'Or/batch_1.json": payload(zone="Val d'Or")}
    )
    store = KpiStore(spark, output_dir)
    kpi_run.run_kpi_job(lake, store, preview=False)
    assert [store.read(name).count() for name in KPI_TABLES] == [3, 3, 3, 0]
    assert (
        spark.read.parquet(f"{output_dir}/zone_metrics")
        .filter("processing_time IS NOT NULL")
        .count()
        == 3
    )
    superseded = read_folder_contents(tmp_path / "kpis/zone_metrics/_superseded")
    assert {path.split("/")[1] for path in superseded} == {"date=2024-02-12"}
    reports = store.reports().drop("processing_time").collect()
    assert list(map(tuple, reports)) == [(lake.root, output_dir, 4, 2, 1, 4)] * 2


@pytest.mark.overlap
def test_kpi_history_retains_every_run(spark, tmp_path):
    lake, root = make_lake(spark, tmp_path)
    store = KpiHistory(spark, str(tmp_path / "kpis"))
    kpi_run.run_kpi_job(lake, store, preview=False)
    first_run_files = read_folder_contents(tmp_path / "kpis")
    write_files(root, {f"{DAY_PARTITION}/zone=Nord/batch_2.json": payload()})
    kpi_run.run_kpi_job(lake, store, preview=False)

    assert first_run_files.items() < read_folder_contents(tmp_path / "kpis").items()
    latest_df = store.read("zone_metrics").select(
        "total_measurements", "first_run", "versions", "revised"
    )
    assert sorted(map(tuple, latest_df.collect())) == [
        (1, 1, 2, False),
        (1, 1, 2, False),
        (3, 1, 2, True),
    ]


@pytest.mark.overlap
@pytest.mark.parametrize(
    "files", [{}, {f"{DAY_PARTITION}/zone=Nord/batch_1.json": " \n"}]
)
def test_kpi_job_writes_nothing_for_empty_input(spark, tmp_path, files):
    root = tmp_path / "raw lake"
    write_files(root, files)
    assert not kpi_run.run_kpi_job(
        Lake(spark, str(root)), KpiStore(spark, str(tmp_path / "kpis"))
    )
    assert not (tmp_path / "kpis").exists()


@pytest.mark.overlap
def test_keyed_upsert_handles_overlapping_and_out_of_order_loads(
    spark, tmp_path, odd_dir
):
    messages_df = inputs.load_raw_messages(spark, odd_dir)
    for condition in ("message_id % 3 > 0", "message_id % 3 < 2"):
        store = merges.KeyedMessages(spark, str(tmp_path))
        store.load(messages_df.filter(condition))
    stored_df = store.table.read().select(
        "folder", "event_key", "message_id", "payload"
    )
    assert_same_rows(stored_df, run_sql_definition("keyed_upsert", odd_dir))


@pytest.mark.overlap
def test_keyed_partition_names_derive_from_encoded_folder(spark, tmp_path):
    # Synthetic zones, with lengths on both sides of the folder name limit. The null zone is never stored.
    zones = [
        None,
        "",
        "..",
        "_x",
        "Pré Vantou",
        "a/zone=b",
        "%2F+*=",
        "z" * 194,
        "z" * 195,
        "é" * 32,
        "é" * 33,
    ]
    store = merges.KeyedMessages(spark, str(tmp_path))
    payloads = [payload(zone=ABSENT), *(payload(zone=zone) for zone in zones)]
    store.load(
        make_dataframe(
            spark, "topic_messages", as_messages([*payloads, *payloads, None, ""])
        )
    )
    expected_key_col = F.translate(
        F.substring_index(layout.stored_path("folder"), "/zone=", -1), "%=/", ",@"
    )
    rows = (
        store.table.read().select("message_id", "zone_key", expected_key_col).collect()
    )
    assert len(rows) == len(payloads) - 1
    assert all(
        message_id >= len(payloads) and zone_key == (expected or None)
        for message_id, zone_key, expected in rows
    )


@pytest.mark.overlap
def test_history_merge_is_idempotent(spark, tmp_path, odd_dir):
    for _ in range(2):
        history = merges.ReadingHistory(spark, str(tmp_path))
        history.initialize(inputs.history(spark, odd_dir))
        merged_df = history.merge(inputs.load_raw_messages(spark, odd_dir))
    first_merge_rows = run_sql_definition("history_merge", odd_dir)
    assert_same_rows(
        merged_df,
        [
            r if r["action"] == "kept" else r | {"action": "unchanged"}
            for r in first_merge_rows
        ],
    )


@pytest.mark.overlap
def test_each_rejected_message_is_recovered_once_or_quarantined(
    spark, tmp_path, odd_dir
):
    messages_df = inputs.load_raw_messages(spark, odd_dir)
    roads_df = read_table(spark, odd_dir, "roads")
    for _ in range(2):
        output_dfs = replays.repair_rejects(messages_df, roads_df, str(tmp_path))
    processed_ids = [
        message_id
        for df in output_dfs
        for (message_id,) in df.select("message_id").collect()
    ]
    assert sorted(processed_ids) == sorted(
        row["message_id"] for row in run_sql_definition("dead_letters", odd_dir)
    )


@pytest.mark.overlap
def test_small_and_large_files_are_read_identically_in_one_scan(spark, tmp_path):
    padding = {"small": "", "large": (" " * 1000 + "\n") * 5000}
    write_files(
        tmp_path,
        {
            f"{DAY_PARTITION}/zone=Z/{name}.json": f"\ufeffa\n{pad}b\rc\r"
            for name, pad in padding.items()
        },
    )
    lines_df = Lake(spark, str(tmp_path)).lines()
    assert Counter(row.line for row in lines_df.collect()) == {"a": 2, "b\rc": 2}
    assert lines_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


@pytest.mark.overlap
def test_appended_lines_and_long_folder_names_round_trip(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    new_rows = [
        (f"{DAY_PARTITION}/zone={'é' * n}/", "\ufeffa\r") for n in (1, 33, 3000)
    ]
    for load_id in "12":
        lake.append(
            spark.createDataFrame(new_rows, "folder string, line string"),
            "writer",
            load_id,
        )
    assert count_lines_by_folder(lake) == {
        (folder[:-1], line): 2 for folder, line in new_rows
    }


def measurements(store):
    return dict(
        store.read("zone_metrics").groupBy("date").sum("total_measurements").collect()
    )


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_interrupted_large_append_resumes_on_executors(spark, tmp_path, moves):
    lake = Lake(spark, str(tmp_path))
    folders = (f"{DAY_PARTITION}/zone=Known/", f"{DAY_PARTITION}/zone=New/")
    write_files(tmp_path, {f"{folders[0]}old.json": "old"})
    expected = count_lines_by_folder(lake) + Counter(
        (folder[:-1], line) for folder in folders for line in "01"
    )
    lines_df = spark.range(0, 2, 1, 2).selectExpr(
        f"explode(array{folders}) AS folder", "string(id) AS line"
    )
    with stopping_at_move(moves):
        lake.append(lines_df, "writer", "7")
    with patch("roadflow.sources.lake.FEW_FILES", 0):
        lake.append(lines_df, "writer", "7")
    assert (
        count_lines_by_folder(lake) == expected
        and not (tmp_path / "_superseded").exists()
    )


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_table_load_resumes_and_ingests_each_file_once(spark, tmp_path, moves):
    (lake, root), table = make_lake(spark, tmp_path), LakeTable(
        spark, str(tmp_path / "table")
    )
    write_files(root, {f"{DAY_PARTITION}/zone=[N]/cut.json": "{"})
    with stopping_at_move(moves):
        table.load(lake)
    assert (table.read().count(), table.quarantine().count()) == (
        (4, 1) if moves else (0, 0)
    )
    write_files(
        root,
        {
            "year=2020/month=01/day=01/zone=Nord/old.json": payload(
                event_time="2024-02-12T07+05:00"
            )
        },
    )
    assert [table.load(lake, files_per_load=3) for _ in range(2)] == [
        1 if moves else 5,
        0,
    ]
    counts_by_time = Counter(
        map(tuple, table.read().select("year", "day", "hour").collect())
    )
    assert counts_by_time == {(2024, 12, 0): 3, (2024, 13, 0): 1, (2020, 1, 7): 1}
    assert list(map(tuple, table.quarantine().collect())) == [
        (f"{DAY_PARTITION}/zone=[N]/cut.json", "{")
    ]
    plan = table.read().filter("day = 13")._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
