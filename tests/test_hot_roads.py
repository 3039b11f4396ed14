"""Tests for data skew (one road has most of the readings) and extreme outliers."""

import pytest

from roadflow.operators import incidents, roads
from roadflow.operators.readings import deduplicate
from roadflow.plans import inputs
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    to_lake_rows,
    make_reading,
)

pytestmark = pytest.mark.overlap


def test_splitting_skewed_hours_preserves_rolling_speed(spark, sample_dir):
    rolling_df = roads.rolling_speed(
        inputs.load_current_readings(spark, sample_dir), rows_per_task=5
    )
    assert_same_rows(rolling_df, run_sql_definition("rolling_road_speed", sample_dir))


def test_skewed_road_hour_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = session.range(36_000).selectExpr(
        "string(id) AS sensor_id",
        "timestamp_millis(id * 100) AS event_timestamp",
        "'ring' AS road_id",
        "false AS is_congested",
        "double(id) AS average_speed",
    )
    rolling_df = roads.rolling_speed(readings_df, rows_per_task=500).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    pdf = rolling_df.toArrow().to_pandas()
    assert (pdf.rolling_speed * 2 == pdf.sensor_id.astype(int)).all()
    assert pdf.task.value_counts(normalize=True).max() < 0.25


def test_incident_impact_ignores_outliers_outside_its_windows(spark):
    start = {"hours": 7, "minutes": 3, "seconds": 2.5}
    speed_by_offset = {
        -2 * 86_400: 3.4e38,
        -3600.000001: 1e15,
        -3600: 60.0,
        -0.000001: 60.2,
        0: 25.0,
        200_000: 25.6,
    }
    speed_by_offset[200_000.000001] = 3.4e38
    readings = [
        make_reading(at(**start, microseconds=1e6 * seconds), average_speed=speed)
        for seconds, speed in speed_by_offset.items()
    ]
    end = at(**start, microseconds=200_000_000_001)
    report = {
        "incident_id": 1,
        "road_id": "R1",
        "started_at": at(**start),
        "cleared_at": end,
    }
    periods_df = incidents.build_incident_periods(
        make_dataframe(spark, "incident_reports", [report])
    )
    row = incidents.compute_incident_impact(
        deduplicate(make_dataframe(spark, "lake_readings", to_lake_rows(readings))),
        periods_df,
    ).first()
    assert (row.readings, row.speed_during, row.speed_before) == (2, 25.3, 60.1)
