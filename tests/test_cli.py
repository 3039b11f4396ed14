"""Test that the CLI runs every job and reports failures through its exit code."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest

from roadflow import cli
from roadflow.sources.kpi_store import KpiStore
from tests.support import (
    as_messages,
    at,
    read_folder_contents,
    to_lake_rows,
    payload,
    make_reading,
    write_tables,
)

pytestmark = pytest.mark.overlap

# Each entry lists the commands to run in order and the directory the last command must write files to.
SCRIPTS = {
    "ingest": (
        ["publish {history} {out}/topic", "ingest {out}/topic {out}/job --once"],
        "job/validated",
    ),
    "kpis": (
        [
            "land {topic} {out}/job {out}/lake --once",
            "kpis {out}/lake {out}/k --append",
        ],
        "k/reports",
    ),
    "compact": (
        ["backfill {topic} {out}/lake", "compact {out}/lake {out}/small"],
        "small/year=2024",
    ),
    "archive": (
        ["backfill {topic} {out}/lake", "archive {out}/lake 2024-03-01"],
        "lake/_archive",
    ),
    "rebuild": (["rebuild {out}/lake {out}/k 2024-02-12 2024-02-13"], "k/reports"),
    "load": (
        ["backfill {topic} {out}/lake", "load {out}/lake {out}/table"],
        "table/readings/year=2024",
    ),
    "storage": (["inventory {data}", "storage {data} --output {out}/report"], "report"),
    "refresh": (
        ["refresh {topic} {out}/job {out}/lake --once --batch-size 1"],
        "job/zone_metrics",
    ),
    "matches": (
        ["incident-matches {topic} {out} {data}/incident_reports.parquet --once"],
        "output",
    ),
    "slow": (["slow-traffic {topic} {out} {history} --once"], "output"),
    "repair": (["repair {topic} {out} {data}/roads.parquet"], "quarantine"),
    "upsert": (["upsert {topic} {out}"], "day=2024-02-12"),
    "merge": (["merge {topic} {out} {history}"], "date=2024-02-12"),
    "lag": (["lag {topic} {out}/log {out}/job --once"], "log"),
    "query": (["query zone_metrics {data} --output {out}/result"], "result"),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"),
        lake_readings=to_lake_rows([make_reading()]),
        topic_messages=as_messages([payload(at(hours=1), occupancy_rate=90), "?"]),
    )


@pytest.mark.parametrize("name", SCRIPTS)
def test_commands_succeed_and_write_output(spark, data, tmp_path, name):
    commands, output_dir = SCRIPTS[name]
    input_paths = {
        "topic": f"{data}/topic_messages.parquet",
        "history": f"{data}/lake_readings.parquet",
    }
    for command in commands:
        argv = [
            arg.format(data=data, out=tmp_path, **input_paths)
            for arg in command.split()
        ]
        assert cli.main(argv, spark) == 0
    assert read_folder_contents(tmp_path / output_dir)


def test_system_rerun_does_not_double_count(spark, data, tmp_path):
    argv = [
        "system",
        f"{data}/topic_messages.parquet",
        f"{tmp_path}/kpis",
        f"{tmp_path}/lake",
    ]
    assert [cli.main(argv, spark) for _ in range(2)] == [0, 0]
    store = KpiStore(spark, f"{tmp_path}/kpis")
    assert [row.records_processed for row in store.reports().collect()] == [1, 1]
    assert [
        row.congestion_events for row in store.read("congestion_hotspots").collect()
    ] == [1]


def test_periodic_kpi_job_does_not_supersede_its_own_tables(spark, tmp_path):
    partition_dir = tmp_path / "lake/year=2024/month=02/day=12/zone=Nord"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.json").write_text(payload())

    def stop_after_one_more_file(seconds):
        should_stop = (partition_dir / "2.json").exists()
        (partition_dir / "2.json").write_text(payload())
        return should_stop

    with patch.object(
        cli,
        "_shutdown_on_signal",
        lambda: SimpleNamespace(wait=stop_after_one_more_file),
    ):
        assert (
            cli.main(
                ["kpis", f"{tmp_path}/lake", f"{tmp_path}/kpis", "--every", "300"],
                spark,
            )
            == 0
        )
    assert (
        KpiStore(spark, f"{tmp_path}/kpis")
        .read("zone_metrics")
        .first()
        .total_measurements
        == 2
    )
    assert not list(tmp_path.rglob("_superseded"))


def test_error_returns_nonzero_exit_code(spark, tmp_path):
    assert cli.main(["query", "zone_metrics", str(tmp_path / "missing")], spark) == 1
