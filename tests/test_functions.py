"""Boundary and edge-case tests for timestamps, congestion levels, rounding and lake paths, using literal expectations."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions import clock, layout, numbers
from roadflow.operators import kpis
from roadflow.operators.readings import prepare, with_grade
from tests.support import make_dataframe, to_lake_rows, make_reading, collect_rows


def collect_transformed_column(spark, transform, column, readings):
    result_df = transform(
        make_dataframe(spark, "lake_readings", to_lake_rows(readings))
    )
    return [
        row[column]
        for row in collect_rows(result_df.orderBy("reading_id").select(column))
    ]


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_parses_event_times_to_utc(zoned):
    cases = {
        "2024-03-01": (2024, 3, 1),
        "2024-03-01T08": (2024, 3, 1, 8),
        "2024-03-01 08:15Z": (2024, 3, 1, 8, 15),
        "2024-03-01T08+05:30": (2024, 3, 1, 2, 30),
        "2024-03-01T23:30:00-05:00": (2024, 3, 2, 4, 30),
        "2024-03-01T00:00:00-00:30": (2024, 3, 1, 0, 30),
        "2024-03-01T18:00:00.250+18:00": (2024, 3, 1, 0, 0, 0, 250_000),
        "2024-03-10T02:30:00": (2024, 3, 10, 2, 30),
        "2024-11-03T01:30:00.000001": (2024, 11, 3, 1, 30, 0, 1),
        "0001-01-01": (1, 1, 1),
        "9999-12-31T23:59:59.999999": (9999, 12, 31, 23, 59, 59, 999_999),
    }
    actual = collect_transformed_column(
        zoned,
        prepare,
        "event_timestamp",
        [make_reading(event_time=text) for text in cases],
    )
    assert actual == [datetime(*parts, tzinfo=UTC) for parts in cases.values()]


def test_malformed_event_times_are_null(zoned):
    malformed_times = [
        *(
            None,
            "",
            "2024",
            "2024-3-1",
            "2023-02-29",
            "0000-01-01",
            "2024-03-01Z",
            "2024-03-01T",
        ),
        *(
            "2024-03-01T24",
            "2024-03-01T08:60",
            "2024-03-01T08:00:60",
            "2024-03-01T08:00:00.5",
        ),
        *(
            "2024-03-01_08",
            "2024-03-01T08+18:01",
            "2024-03-01T08+0100",
            "2024-03-01\n",
            "today",
        ),
    ]
    assert set(
        collect_transformed_column(
            zoned,
            prepare,
            "date",
            [make_reading(event_time=text) for text in malformed_times],
        )
    ) == {None}


@pytest.mark.parametrize(
    "road_types, occupancies, speeds",
    [
        (["autoroute"], (50, 70, 85), (80, 60, 40)),
        (["boulevard"], (45, 65, 80), (40, 30, 20)),
        (["avenue", "rue", "Autoroute", "other", None], (40, 60, 75), (20, 15, 10)),
    ],
)
def test_value_at_threshold_gets_lower_congestion_level(
    spark, road_types, occupancies, speeds
):
    measurements = [
        (threshold + delta, 200.0)
        for threshold in occupancies
        for delta in (0.0, 0.001)
    ]
    measurements += [
        (0.0, threshold - delta) for threshold in speeds for delta in (0.0, 0.001)
    ]
    readings = [
        make_reading(road_type=road_type, occupancy_rate=occupancy, average_speed=speed)
        for road_type in road_types
        for occupancy, speed in measurements
    ]
    expected_levels = ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]
    assert collect_transformed_column(
        spark, with_grade, "congestion_level", readings
    ) == expected_levels * 2 * len(road_types)


def test_null_or_non_finite_measurement_is_ungraded_and_not_congested(spark):
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    readings = [
        make_reading(occupancy_rate=99.0, average_speed=value)
        for value in invalid_values
    ]
    readings += [
        make_reading(occupancy_rate=value, average_speed=1.0)
        for value in invalid_values
    ]
    assert set(
        collect_transformed_column(spark, with_grade, "congestion_level", readings)
    ) == {None}
    assert set(
        collect_transformed_column(spark, with_grade, "is_congested", readings)
    ) == {False}


def test_maps_hours_to_time_periods(spark):
    hours_df = spark.createDataFrame(
        [(hour,) for hour in [*range(24), None]], "hour int"
    )
    expected = (
        ["Autre"] * 7 + ["Matin (7h-9h)"] * 3 + ["Autre"] * 2 + ["Midi (12h-14h)"] * 3
    )
    expected += ["Autre"] * 2 + ["Soir (17h-19h)"] * 3 + ["Autre"] * 5
    assert [
        label for (label,) in hours_df.select(clock.time_period("hour")).collect()
    ] == expected


def test_rounded_mean_rounds_half_up(spark):
    pairs_df = spark.range(-30_000, 30_000).selectExpr(
        "id", "explode(array(id, id + 1)) AS hundredths"
    )
    means_df = (
        pairs_df.withColumns(numbers.split_fixed_point("hundredths / 100", "x"))
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in ("x_hundredths", "x_rest")),
            F.count("*").alias("n"),
        )
        .select("id", numbers.rounded_mean("x", "n"))
    )
    for pair_id, mean in means_df.collect():
        assert mean == float(
            (Decimal(2 * pair_id + 1) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize("tasks", [4, 64])
def test_mean_of_sixty_million_readings_rounds_half_up(spark, tasks):
    readings_df = spark.range(0, 60_000_000, 1, tasks).selectExpr(
        *(f"'x' AS {name}" for name in (*kpis.ROAD_KEYS, "date")),
        "true AS is_congested",
        "1 AS vehicle_count",
        "if(id = 0, 10.004999999D, 10.005D) AS average_speed",
        "80.005D AS occupancy_rate",
    )
    assert kpis.congestion_hotspots(kpis.with_counters(readings_df)).first()[-4:] == (
        80.01,
        10.0,
        1.0,
        "EXTRÊME",
    )


NAME_STRATEGY = st.text(st.sampled_from("a_.%+*=: é́\n\\'"), max_size=6)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(NAME_STRATEGY, min_size=1, max_size=5), min_size=40, max_size=60)
)
def test_path_encoding_is_safe_and_reversible(spark, segment_lists):
    paths_df = spark.createDataFrame(
        [("/".join(segments),) for segments in segment_lists], "path string"
    )
    encoded_df = paths_df.withColumn("stored", layout.encode_file_path("path"))
    for path, encoded, decoded in encoded_df.withColumn(
        "again", layout.decode_path(F.col("stored"))
    ).collect():
        assert decoded == path
        assert encoded.isascii() and encoded.count("/") == path.count("/")
        assert (
            all(segment and segment[0] != "." for segment in encoded.split("/"))
            and "/_" not in encoded
        )
