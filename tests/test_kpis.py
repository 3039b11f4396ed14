"""Tests for the KPI tables: hand-computed results for six readings, and aggregation invariants."""

import pytest
from pyspark.sql import functions as F

from roadflow.operators import kpis
from roadflow.operators.readings import prepare
from roadflow.plans import inputs
from roadflow.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    to_lake_rows,
    make_reading,
)

pytestmark = pytest.mark.overlap

COLUMNS = (
    "road_id",
    "road_type",
    "zone",
    "event_time",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
)
SIX_READINGS = [
    ("R0", "autoroute", "Nord", "2024-03-01T08:00:00", 120, 35.0, 90.0),
    ("R0", "autoroute", "Nord", "2024-03-01T08:30:00", 100, 55.0, 72.0),
    ("R0", "autoroute", "Nord", "2024-03-01T09:59:59", 60, 80.0, 50.0),
    ("R5", "boulevard", "Nord", "2024-03-01T12:00:00", 40, 29.9, 70.0),
    ("R6", "avenue", "Sud", "2024-03-01T19:00:00", 30, 20.0, 80.0),
    ("R6", "avenue", "Sud", "2024-03-01T20:00:00", 10, 19.9, 10.0),
]


def aggregate_readings(spark, readings):
    return kpis.with_counters(
        prepare(make_dataframe(spark, "lake_readings", to_lake_rows(readings)))
    )


@pytest.mark.parametrize(
    "table, expected",
    [
        (
            kpis.zone_metrics,
            [
                ("Nord", 80.0, 49.98, 70.5, 4, 320, 75.0),
                ("Sud", 20.0, 19.95, 45.0, 2, 40, 50.0),
            ],
        ),
        (
            kpis.road_metrics,
            [
                ("R0", "autoroute", "Nord", 56.67, 93.33, 3, 2, 66.67),
                ("R5", "boulevard", "Nord", 29.9, 40.0, 1, 1, 100.0),
                ("R6", "avenue", "Sud", 19.95, 20.0, 2, 1, 50.0),
            ],
        ),
        (
            kpis.hourly_metrics,
            [
                ("Nord", 8, 110.0, 45.0, 81.0, 2, "Matin (7h-9h)"),
                ("Nord", 9, 60.0, 80.0, 50.0, 1, "Matin (7h-9h)"),
                ("Nord", 12, 40.0, 29.9, 70.0, 1, "Midi (12h-14h)"),
                ("Sud", 19, 30.0, 20.0, 80.0, 1, "Soir (17h-19h)"),
                ("Sud", 20, 10.0, 19.9, 10.0, 1, "Autre"),
            ],
        ),
        (
            kpis.congestion_hotspots,
            [
                ("Nord", "R0", "autoroute", 2, 81.0, 45.0, 110.0, "EXTRÊME"),
                ("Nord", "R5", "boulevard", 1, 70.0, 29.9, 40.0, "MODÉRÉE"),
                ("Sud", "R6", "avenue", 1, 80.0, 20.0, 30.0, "ÉLEVÉE"),
            ],
        ),
        (kpis.coverage, [(6, 2, 3)]),
    ],
)
def test_kpi_tables_match_hand_computed_values(spark, table, expected):
    counters_df = aggregate_readings(
        spark, [dict(zip(COLUMNS, values)) for values in SIX_READINGS]
    )
    assert sorted(map(tuple, table(counters_df).drop("date").collect())) == expected


def test_severity_uses_rounded_mean(spark):
    means = [70.0, 70.01, 80.0, 80.004, 80.005]
    readings = [
        make_reading(road_id=f"R{i}", average_speed=1.0, occupancy_rate=mean)
        for i, mean in enumerate(means)
    ]
    hotspots = (
        kpis.congestion_hotspots(aggregate_readings(spark, readings))
        .orderBy("road_id")
        .collect()
    )
    assert [row.severity_level for row in hotspots] == [
        "MODÉRÉE",
        *["ÉLEVÉE"] * 3,
        "EXTRÊME",
    ]


def test_zone_snapshot_treats_missing_values_as_zero(spark):
    readings_df = make_dataframe(
        spark, "lake_readings", to_lake_rows([{}, make_reading(zone=None)])
    )
    assert tuple(kpis.zone_snapshot(readings_df).first()) == (
        "Unknown",
        6.0,
        22.75,
        10.25,
        50.0,
        12,
        2,
    )


def test_merged_partial_aggregates_match_full_aggregation(spark, odd_dir):
    prepared_df = inputs.load_prepared_readings(spark, odd_dir)
    is_even = F.col("reading_id") % 2 == 0
    partial_aggregates = [
        kpis.condense(prepared_df.filter(condition).repartition(5))
        for condition in (is_even, ~is_even)
    ]
    for name, kpi_df in kpis.build_kpi_tables(
        kpis.merge_aggregates(*partial_aggregates)
    ).items():
        assert_same_rows(kpi_df, run_sql_definition(name, odd_dir))


def test_preaggregated_input_avoids_shuffle_for_hourly_and_hotspot_tables(
    spark, odd_dir
):
    aggregates_df = materialize(
        kpis.condense(inputs.load_prepared_readings(spark, odd_dir))
    )
    for name, kpi_df in kpis.build_kpi_tables(aggregates_df, summed=True).items():
        has_shuffle = (
            "Exchange" in kpi_df._jdf.queryExecution().executedPlan().toString()
        )
        assert has_shuffle == (name in ("zone_metrics", "road_metrics"))
        assert_same_rows(kpi_df, run_sql_definition(name, odd_dir))
