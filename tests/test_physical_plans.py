"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from roadflow.operators import messages, sensors
from roadflow.plans import catalog, inputs
from roadflow.sources.stores import PartitionedTable
from roadflow.sources.tables import read_table
from tests.support import at, write_tables

QUERIES = catalog.get_all_queries()
ANALYSES = [
    name
    for area in ("sensors", "congestion", "roads")
    for name in catalog.get_queries(area)
]
KPIS = [
    "zone_metrics",
    "road_metrics",
    "hourly_metrics",
    "congestion_hotspots",
    "road_summary",
]


def get_physical_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.mark.overlap
@pytest.mark.parametrize(
    "name", [*ANALYSES, *KPIS, "kpi_rollup", "validator_disagreement"]
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.findall("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.overlap
@pytest.mark.parametrize("name", KPIS)
def test_kpi_uses_one_pruned_scan_and_one_shuffle(spark, odd_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.findall("sensor_id|lane|ingestion_time|reading_id", read_schema)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_sum" in plan


def test_filters_do_not_duplicate_parsing(spark, odd_dir):
    plan = get_physical_plan(QUERIES["enrich_calendar"](spark, odd_dir))
    assert (
        plan.count("from_json")
        == plan.count("parseJson")
        == plan.count("0001-01-01T")
        == 1
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, capsys):
    # The JVM does not JIT-compile methods over 8000 bytes; interpreting them halves throughput.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    messages.alerts(
        messages.get_valid_readings(inputs.load_raw_messages(session, odd_dir))
    ).explain("codegen")
    messages.with_event_key(
        inputs.load_validation_results(session, odd_dir).where("lands")
    ).explain("codegen")
    QUERIES["congestion_hotspots"](session, odd_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_deduplication_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    plan = get_physical_plan(QUERIES["peak_hours"](spark, odd_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<reading_id:bigint,sensor_id:string,road_id:string,vehicle_count:int,event_time:string>"
    ]
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(sensor_id,\)\)", plan)


def test_duplicate_readings_are_dropped_before_shuffle(spark, odd_dir):
    plan_tree = get_physical_plan(inputs.load_current_readings(spark, odd_dir)).split(
        "\n\n"
    )[0]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit", plan_tree)


@pytest.mark.overlap
@pytest.mark.parametrize("name", ["sensor_outages", "congestion_transitions"])
def test_merging_time_buckets_scans_once_and_reuses_exchange(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("Initial Plan")[0]
    assert final_plan.count("Scan parquet") == final_plan.count("ReusedExchange") == 1


def test_read_for_update_uses_partition_pruning(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, date string", ["date"])
    table.replace(spark.range(3).selectExpr("id", "string(id) AS date"))
    assert re.search(
        r"PartitionFilters: .*date=1",
        get_physical_plan(table.read_for_update(["date=1"])),
    )


def test_installation_timeline_is_repartitioned_and_not_broadcast(spark, tmp_path):
    records = [
        {"install_id": n, "sensor_id": f"S{n}", "installed_at": at(minutes=n)}
        for n in range(9)
    ]
    installs_df = read_table(
        spark, write_tables(tmp_path, sensor_installs=records), "sensor_installs"
    )
    timeline_df = sensors.installation_timeline(installs_df)
    assert sorted(row.install.install_id for row in timeline_df.collect()) == list(
        range(9)
    )
    plan = get_physical_plan(timeline_df)
    assert "Broadcast" not in plan
    assert set(re.findall(r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", plan)) == {
        "since",
        "moment",
    }
