"""Test that approximate aggregates stay within their error bounds, even on inputs too large for exact results."""

from collections import defaultdict

import numpy as np
import pytest

from roadflow.operators import summaries
from roadflow.plans import kpis
from tests.support import run_sql_definition

pytestmark = pytest.mark.overlap


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_speed_quantile_rank_error_is_within_one_percent(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    groups = defaultdict(list)
    for row in run_sql_definition("prepare_readings", data_dir):
        if row["average_speed"] is not None:
            groups[row["zone"], row["road_type"]].append(row["average_speed"])

    result = kpis.approx_speed_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.readings for row in result} == {
        key: len(speeds) for key, speeds in groups.items()
    }
    for row in result:
        speeds = np.array(groups[row.zone, row.road_type])
        for name, quantile in summaries.SPEED_QUANTILES.items():
            assert (speeds < row[name]).sum() <= (quantile + 0.01) * len(speeds) + 1
            assert (speeds <= row[name]).sum() >= (quantile - 0.01) * len(speeds) - 1


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_active_sensors_are_counted_once_across_days(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    groups = defaultdict(list)
    for row in run_sql_definition("prepare_readings", data_dir):
        for period in (row["date"], "all") if row["date"] else ():
            groups[row["zone"], period].append(row)

    def count_distinct(rows, column):
        return len({row[column] for row in rows if row[column]})

    expected = {
        key: (
            len(rows),
            count_distinct(rows, "sensor_id"),
            count_distinct(rows, "road_id"),
        )
        for key, rows in groups.items()
    }
    assert {
        row[:2]: row[2:]
        for row in kpis.approx_active_sensors(spark, data_dir).collect()
    } == expected


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(300_000).selectExpr(
        "'Nord' AS zone",
        "string(id % 3) AS date",
        "timestamp_seconds(0) AS event_timestamp",
        "string(id % 200003) AS sensor_id",
        "string(id % 50000) AS road_id",
    )
    estimates, estimates_with_duplicates = (
        summaries.estimate_active_counts(
            summaries.build_daily_sketches(df), "zone"
        ).first()[2:]
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx((200_003, 50_000), rel=0.03)
    )
