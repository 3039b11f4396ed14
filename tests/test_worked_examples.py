"""Boundary-case tests for each analysis, with expected rows calculated by hand independently of its SQL."""

from collections import defaultdict

import pytest

from roadflow.plans import catalog
from tests.support import assert_same_rows, at, to_lake_rows, make_reading, write_tables

ANALYSES = [
    name
    for area in ("sensors", "congestion", "roads")
    for name in catalog.get_queries(area)
]
MONDAY = "2024-02-12"
TUESDAY = "2024-02-13"
DAY = 24 * 60
MICROSECOND_IN_MINUTES = 1 / 60_000_000
MEDIUM, HIGH, CRITICAL = 50.0, 70.0, 90.0


def t(minutes):
    return at(minutes=minutes)


def reading_at(
    minutes, occupancy=20.0, speed=50.0, count=10, sensor="S1", road="R1", **overrides
):
    measures = {
        "occupancy_rate": occupancy,
        "average_speed": speed,
        "vehicle_count": count,
    }
    return make_reading(
        t(minutes), sensor_id=sensor, road_id=road, **measures, **overrides
    )


def make_installs(*rows):
    columns = ("sensor_id", "installed_at", "removed_at", "road_id", "lane")
    return {
        "sensor_installs": [
            {"install_id": n, **dict(zip(columns, row))} for n, row in enumerate(rows)
        ]
    }


def make_skewed_reading(minutes, skew_ms):
    return reading_at(minutes) | {
        "timestamp": reading_at(minutes)["timestamp"] + skew_ms
    }


def make_road_readings(**counts_by_road):
    """Build readings for each road from its (total, congested) reading counts."""
    return [
        reading_at(n, HIGH if n < congested_count else 20.0, sensor=road, road=road)
        for road, (total_count, congested_count) in counts_by_road.items()
        for n in range(total_count)
    ]


# Query name -> (input readings, columns to compare, expected rows).
EXAMPLES = {
    "dedup_readings": (
        [
            reading_at(0),
            reading_at(0, speed=None, event_time="2024-02-12T01:00+01:00"),
            reading_at(0, road=""),
            reading_at(0, sensor="s1"),
        ],
        "sensor_id reading_id average_speed congestion_level copies",
        [("S1", 1, None, None, 2), ("s1", 3, 50.0, "LOW", 1)],
    ),
    "sensor_clock_skew": (
        [
            make_skewed_reading(0, -9000),
            make_skewed_reading(0, 5000),
            make_skewed_reading(1, 5001),
            make_skewed_reading(2, 7000),
            make_skewed_reading(DAY, -5001),
        ],
        "date readings min_skew_ms median_skew_ms max_skew_ms is_skewed",
        [
            (MONDAY, 4, -9000, 5000, 7000, False),
            (TUESDAY, 1, -5001, -5001, -5001, True),
        ],
    ),
    "sensor_outages": (
        [
            reading_at(0),
            reading_at(45, speed=None),
            reading_at(97.5, road="R2"),
            reading_at(97.5 + DAY, road="R2"),
        ],
        "gap_start gap_end road_id road_changed missed_readings",
        [(t(45), t(97.5), "R1", True, 3), (t(97.5), t(97.5 + DAY), "R2", False, 95)],
    ),
    "sensor_availability": (
        [
            reading_at(5),
            reading_at(15, road="R2"),
            reading_at(29),
            reading_at(74),
            reading_at(75),
        ],
        "sensor_id date expected_quarters reported_quarters availability",
        [("S1", MONDAY, 4, 2, 0.5), ("S2", "2024-02-27", 1, 0, 0.0)],
    ),
    "stuck_sensors": (
        [
            reading_at(0),
            reading_at(0),
            reading_at(1),
            reading_at(2),
            reading_at(3, speed=None),
            reading_at(4),
            *(reading_at(n * DAY, 0.0, 0.0, 0) for n in range(1, 5)),
        ],
        "run_start run_end readings vehicle_count",
        [(t(DAY), t(4 * DAY), 4, 0)],
    ),
    "registry_mismatches": (
        [
            reading_at(-MICROSECOND_IN_MINUTES),
            reading_at(0, lane=None),
            reading_at(1, lane="Voie_2"),
            reading_at(10),
            reading_at(20),
            reading_at(0, sensor="S9"),
            reading_at(0, sensor="S2"),
        ],
        "sensor_id event_timestamp problem install_id",
        [
            ("S1", t(-MICROSECOND_IN_MINUTES), "not_installed", None),
            ("S1", t(1), "wrong_lane", 0),
            ("S1", t(10), "wrong_road", 2),
            ("S9", t(0), "unknown_sensor", None),
            ("S2", t(0), "not_installed", None),
        ],
    ),
    "sensor_assignment_history": (
        [
            reading_at(0),
            reading_at(3 * DAY),
            reading_at(4 * DAY, road="R2"),
            reading_at(5 * DAY),
        ],
        "version road_id valid_from valid_to last_seen readings",
        [
            (1, "R1", t(0), t(4 * DAY), t(3 * DAY), 2),
            (2, "R2", t(4 * DAY), t(5 * DAY), t(4 * DAY), 1),
            (3, "R1", t(5 * DAY), None, t(5 * DAY), 1),
        ],
    ),
    "congestion_episodes": (
        [
            reading_at(-2, HIGH),
            reading_at(-1, None, 30.0),
            reading_at(0, CRITICAL),
            reading_at(30, HIGH),
            reading_at(45, HIGH),
            reading_at(46),
            reading_at(47, None),
        ],
        "episode_start episode_end duration_minutes congested_readings critical_readings min_speed",
        [(t(-15), t(15), 30, 2, 1, 30.0), (t(30), t(45), 15, 1, 0, 50.0)],
    ),
    "congestion_transitions": (
        [
            reading_at(0),
            reading_at(20),
            reading_at(21, HIGH),
            reading_at(41 + MICROSECOND_IN_MINUTES),
            reading_at(42, None),
            reading_at(43),
            reading_at(44, HIGH),
            reading_at(45, road="R2"),
        ],
        "from_level to_level transitions probability",
        [("LOW", "LOW", 1, 1 / 3), ("LOW", "HIGH", 2, 2 / 3)],
    ),
    "worst_roads_per_zone": (
        make_road_readings(few=(11, 11), a=(12, 6), B=(12, 6), c=(14, 7), d=(12, 1)),
        "position road_id congested_share",
        [(1, "c", 0.5), (2, "B", 0.5), (3, "a", 0.5)],
    ),
    "recurring_hotspots": (
        [
            reading_at(n * DAY, occupancy)
            for n, occupancy in enumerate([70.01, 80.0, 80.01, 70.0, 90.0, 90.0])
        ]
        + [reading_at(0, 90.0, zone="Sud")],
        "first_date last_date days extreme_days congestion_events",
        [(MONDAY, "2024-02-14", 3, 2, 4)],
    ),
    "grade_mix_by_period": (
        [
            reading_at(420),
            reading_at(421, MEDIUM),
            reading_at(422, None),
            reading_at(600 - MICROSECOND_IN_MINUTES, HIGH),
            reading_at(600, CRITICAL),
            reading_at(-1, zone=None),
        ],
        "zone is_weekend time_period low medium high critical ungraded congested_share",
        [
            ("Nord", False, "Matin (7h-9h)", 1, 1, 1, 0, 1, 0.25),
            ("Nord", False, "Autre", 0, 0, 0, 1, 0, 1.0),
            (None, True, "Autre", 1, 0, 0, 0, 0, 0.0),
        ],
    ),
    "threshold_sensitivity": (
        [reading_at(0, 60.0, 15.0), reading_at(1, None)],
        "occupancy_shift speed_shift road_class readings congested_readings regraded_readings",
        [
            (
                occupancy_shift,
                speed_shift,
                "other",
                1,
                *[int(occupancy_shift < 0 or speed_shift > 0)] * 2,
            )
            for occupancy_shift in (-10, -5, 0, 5, 10)
            for speed_shift in (-5, 0, 5)
        ],
    ),
    "congestion_spillback": (
        [reading_at(minute, HIGH) for minute in (0, 120, 240, 360)]
        + [
            reading_at(minute, HIGH, sensor="S2", road="R2")
            for minute in (0, 150, 255, 405)
        ],
        "from_road_id to_road_id downstream_episodes followed_episodes followed_share avg_lag_minutes",
        [("R2", "R1", 4, 2, 0.5, 22.5), ("R3", "R1", 4, 0, 0.0, None)],
    ),
    "incident_impact": (
        [
            reading_at(-60 - MICROSECOND_IN_MINUTES),
            reading_at(-60, speed=0.0),
            reading_at(0, HIGH, 20.0),
            reading_at(1, speed=None),
            reading_at(60, speed=30.0),
        ],
        "incident_id ended_at readings congested_readings speed_during speed_before speed_ratio",
        [
            (0, t(60), 2, 1, 20.0, 0.0, None),
            (1, t(61), 1, 0, 30.0, 20.0, 1.5),
            (2, t(560), 0, 0, None, None, None),
        ],
    ),
    "road_hourly_series": (
        [
            reading_at(0, HIGH),
            reading_at(60 - MICROSECOND_IN_MINUTES, 30.0, None, 5, "S2"),
            reading_at(60, None, None, None),
        ],
        "hour_start readings sensors avg_vehicle_count avg_speed avg_occupancy_rate is_congested",
        [(t(0), 2, 2, 7.5, 50.0, 50.0, True), (t(60), 1, 1, None, None, None, False)],
    ),
    "speed_gap_fill": (
        [
            reading_at(-120, speed=10.0),
            reading_at(0, speed=None),
            reading_at(240, speed=70.0),
            reading_at(660, speed=5.0),
            reading_at(720, speed=None),
        ],
        "hour_start speed is_filled",
        [(t(60 * hour), 30.0 + 10 * hour, -2 < hour < 4) for hour in range(-2, 5)]
        + [(t(660), 5.0, False)],
    ),
    "peak_hours": (
        [
            reading_at(100, count=8),
            reading_at(300, count=8),
            reading_at(2 * DAY - 16, count=2),
            reading_at(2 * DAY - 1, count=4),
            reading_at(2 * DAY, count=0),
        ],
        "date peak_start peak_vehicles day_vehicles peak_hour_factor",
        [(MONDAY, t(45), 8, 16, 0.25), (TUESDAY, t(2 * DAY - 60), 6, 6, 0.375)],
    ),
    "typical_day_profile": (
        [
            reading_at(0, HIGH, 40.0),
            reading_at(1, count=None),
            reading_at(DAY, speed=60.0, count=5),
            reading_at(2, speed=None),
            reading_at(5 * DAY),
        ],
        "is_weekend readings days avg_speed stddev_speed avg_vehicle_count congested_share",
        [(False, 3, 2, 50.0, 10.0, 7.5, 1 / 3), (True, 1, 1, 50.0, None, 10.0, 0.0)],
    ),
    "speed_reliability": (
        [
            reading_at(0, speed=20.0),
            reading_at(1, speed=40.0),
            reading_at(2, speed=0.0),
            reading_at(420, speed=60.0),
        ],
        "time_period readings p05_speed p50_speed p85_speed free_flow_speed planning_time_index",
        [
            ("Autre", 2, 21.0, 30.0, 37.0, 54.0, 54 / 21),
            ("Matin (7h-9h)", 1, 60.0, 60.0, 60.0, 54.0, 0.9),
        ],
    ),
    "vehicle_delay": (
        [
            reading_at(0, speed=25.0),
            reading_at(1, HIGH, 10.0),
            reading_at(2, speed=90.0),
            reading_at(3, count=0),
            reading_at(4, road="R2"),
        ],
        "road_id zone readings vehicle_km delay_hours congested_delay_hours",
        [("R1", None, 3, 15.0, 0.5, 0.4)],
    ),
    "lane_imbalance": (
        [
            reading_at(0, speed=10.0, count=1, lane=None),
            reading_at(1, count=3),
            reading_at(2, speed=90.0, count=1, lane="Voie_2"),
            reading_at(DAY),
        ],
        "lane vehicles vehicle_share avg_speed speed_ratio",
        [("Voie_1", 4, 0.8, 40.0, 0.8), ("Voie_2", 1, 0.2, 90.0, 1.8)],
    ),
    "rolling_road_speed": (
        [
            reading_at(-30, HIGH, 20.0),
            reading_at(30 - MICROSECOND_IN_MINUTES, speed=None),
            reading_at(30, speed=40.0),
            reading_at(30, speed=60.0, sensor="S2"),
        ],
        "event_timestamp window_readings window_congested rolling_speed",
        [
            (t(-30), 1, 1, 20.0),
            (t(30 - MICROSECOND_IN_MINUTES), 2, 1, 20.0),
            (t(30), 3, 0, 50.0),
            (t(30), 3, 0, 50.0),
        ],
    ),
    "speed_anomalies": (
        [
            reading_at(n, speed=speed)
            for n, speed in enumerate([45.0, *[49.0] * 5, *[51.0] * 5, 56.0])
        ]
        + [
            reading_at(60 + n, speed=speed)
            for n, speed in enumerate([*[49.0] * 5, *[51.0] * 5, 99.0])
        ]
        + [
            reading_at(120 + n, speed=speed)
            for n, speed in enumerate([*[50.0] * 11, 99.0])
        ],
        "event_timestamp median_speed mad_speed score",
        [(t(11), 50.0, 1.0, 4.047)],
    ),
    "flow_occupancy_curve": (
        [reading_at(n, [4.9, 5.0][n % 2]) for n in range(20)]
        + [
            reading_at(20, 100.0, count=99),
            reading_at(21, 100.1),
            reading_at(22, 5.0, None),
        ],
        "band_start readings avg_vehicle_count is_capacity",
        [(0, 10, 10.0, True), (5, 10, 10.0, False), (95, 1, 99.0, False)],
    ),
    "speed_occupancy_fit": (
        [reading_at(n, float(n), 60 - n / 2) for n in range(30)]
        + [reading_at(30 + n, float(n), road="flat") for n in range(30)]
        + [reading_at(60 + n, float(n), float(n), road="few") for n in range(30)],
        "road_id readings free_flow_speed slope r_squared jam_occupancy",
        [("R1", 30, 60.0, -0.5, 1.0, 120.0), ("flat", 30, 50.0, 0.0, None, None)],
    ),
}

OTHER_TABLES = defaultdict(
    dict,
    sensor_availability=make_installs(
        ("S1", t(1), t(45)),
        ("S1", t(30), t(60 + MICROSECOND_IN_MINUTES)),
        ("S2", t(16 * DAY - 15)),
        ("S3",),
    ),
    registry_mismatches=make_installs(
        ("S1", t(0), None, "R1", "Voie_1"),
        ("S1", t(10), t(20), "R1"),
        ("S1", t(10), t(20), "r1"),
        ("S2",),
    ),
    congestion_spillback={
        "road_links": [
            {"from_road_id": road, "to_road_id": "R1"}
            for road in ("R1", "R2", "R2", "R3", None)
        ]
    },
    incident_impact={
        "incident_reports": [
            {"incident_id": n, "road_id": "R1", "started_at": start, "cleared_at": end}
            for n, (start, end) in enumerate(
                [(t(0), t(0)), (t(60), t(61)), (t(500), None), (None, t(9))]
            )
        ]
    },
    vehicle_delay={
        "roads": [
            {"road_id": "R1", "length_m": 500, "speed_limit": 50},
            {"road_id": "R2"},
        ]
    },
)


@pytest.mark.overlap
@pytest.mark.parametrize("name", ANALYSES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    readings, columns, expected_rows = EXAMPLES[name]
    data_dir = write_tables(
        tmp_path, lake_readings=to_lake_rows(readings), **OTHER_TABLES[name]
    )
    result_df = catalog.get_all_queries()[name](spark, data_dir).select(
        *columns.split()
    )
    assert_same_rows(
        result_df,
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )
