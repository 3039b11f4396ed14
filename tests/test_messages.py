"""Tests for message decoding and the strict and storage validators. The malformed payloads are synthetic."""

import json
import random

import pytest

from roadflow.operators import messages
from tests.support import ABSENT, as_messages, make_dataframe, payload, collect_rows

# Each case is (payload, ingestor rejection reason, lake writer rejection reason).
VALIDATION_CASES = [
    (payload(), None, None),
    (payload()[:-5], "decode", "decode"),
    (payload() * 2, "decode", "decode"),
    ("[1]", "decode", "decode"),
    (None, "decode", "decode"),
    (payload(sensor_id=ABSENT), "sensor_id", "missing_key"),
    (payload(sensor_id=""), "sensor_id", None),
    (payload(sensor_id=None), "sensor_id", None),
    (payload(sensor_id=" "), None, None),
    (payload(road_id="", zone=""), "road_id", None),
    (payload(lane=ABSENT), None, None),
    (payload(zone=ABSENT), "zone", None),
    (payload(road_type="chemin"), "road_type", None),
    (payload(vehicle_count=500.9, average_speed=200, occupancy_rate=100), None, None),
    (payload(vehicle_count=1000, average_speed=300), "vehicle_count", None),
    (payload(vehicle_count=1000.5), "vehicle_count", "out_of_range"),
    (payload(vehicle_count=-0.4), None, "out_of_range"),
    (payload(vehicle_count=" 12 "), None, "not_number"),
    (payload(vehicle_count="12.7"), "vehicle_count", "not_number"),
    (payload(vehicle_count=True), None, None),
    (payload(average_speed=200.1), "average_speed", None),
    (payload(average_speed=300.1), "average_speed", "out_of_range"),
    (payload().replace("45.5", "1e999"), "average_speed", "out_of_range"),
    (payload(average_speed=None), "average_speed", "not_number"),
    (payload(average_speed=float("nan")), "decode", "decode"),
    (payload(occupancy_rate=100.1), "occupancy_rate", "out_of_range"),
    (payload(event_time="2024-02-30T00:00:00"), "event_time", "event_time"),
    (payload(timestamp=ABSENT), "timestamp", None),
]


@pytest.fixture
def assess(spark):
    def validate_payloads(*payloads):
        validated_df = messages.validate_messages(
            make_dataframe(spark, "topic_messages", as_messages(payloads))
        )
        return collect_rows(messages.with_event_key(validated_df).orderBy("message_id"))

    return validate_payloads


def test_each_validator_reports_first_failed_rule(assess):
    rows = assess(*(text for text, _, _ in VALIDATION_CASES))
    assert [
        (row["payload"], row["strict_reason"], row["storage_reason"]) for row in rows
    ] == VALIDATION_CASES


def test_values_are_coerced_to_schema_types(assess):
    overrides = {
        "sensor_id": {"b": 1, "a": [2.0]},
        "lane": None,
        "vehicle_count": "+7",
        "average_speed": " 4.5e1",
        "occupancy_rate": True,
        "timestamp": -9.9,
    }
    (row,) = assess(payload(**overrides))
    assert [row[name] for name in overrides] == [
        '{"b":1,"a":[2.0]}',
        "Voie_1",
        7,
        45.0,
        1.0,
        -9,
    ]


def test_partition_folder_uses_local_event_date_and_zone(assess):
    rows = assess(
        payload(event_time="2024-03-01T23:30:00-05:00", zone="Rive Sud/Est"),
        payload(zone=ABSENT),
        payload(zone=None),
        payload(zone=4),
        payload(event_time="2024-3-1"),
    )
    assert [(row["folder"], row["lands"]) for row in rows] == [
        ("year=2024/month=03/day=01/zone=Rive_Sud_Est/", True),
        ("year=2024/month=02/day=12/zone=unknown/", True),
        *[("_error/unknown_date/", False)] * 3,
    ]


def test_event_key_falls_back_to_arrival_time(assess):
    rows = assess(
        payload(sensor_id="a/b", timestamp="17"),
        payload(timestamp=ABSENT),
        payload(timestamp=None),
        payload(sensor_id=42),
    )
    assert [row["event_key"] for row in rows] == [
        "a_b_17.json",
        "S1_1707696060000.json",
        "unknown_1707696120000.json",
        "unknown_1707696180000.json",
    ]


def test_large_and_deeply_nested_payloads_do_not_crash_validation(assess):
    escapes = '\\"\n' * 200_000
    nested = "[" * 200 + "]" * 200
    rows = assess(
        payload(lane=escapes),
        payload(a=escapes, b="\U0001f6a7" * 300_000),
        payload(deep=0).replace('"deep": 0', f'"deep": {nested}'),
        payload(**{f"key{i}": i for i in range(20_000)}),
        "[" * 100_000,
        '{"zone":' * 100_000,
        payload().replace("12,", "1" * 5000 + ","),
    )
    assert [row["lands"] for row in rows] == [True] * 4 + [False] * 3
    assert rows[0]["lane"] == escapes


def parse_strict_json(text):
    def reject_constant(name):
        raise ValueError(name)

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            text,
            parse_constant=reject_constant,
            object_pairs_hook=reject_duplicate_keys,
        )
    except ValueError:
        return None


def test_decoding_fuzzed_payloads_matches_python_json(assess):
    rng = random.Random(7)
    fragments = [
        *"\"\\{}[],: \n\t0.-eu'",
        "",
        "NaN",
        "null",
        "\\u00e9",
        ', "zone": "x"',
        ', "k": 1',
    ]
    payloads = []
    for _ in range(4000):
        text = rng.choice([payload(), payload(firmware="4"), payload(lane=ABSENT)])
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.choice([rng.randrange(len(text)), len(text) - 1, len(text)])
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1]) :]
            )
        payloads.append(text)

    rows = assess(*payloads)
    assert 0.2 < sum(row["status"] == "object" for row in rows) / len(rows) < 0.8
    for row in rows:
        expected = parse_strict_json(row["payload"])
        assert (row["status"] == "object") == isinstance(expected, dict), row["payload"]
        for name in ("sensor_id", "zone", "event_time", "occupancy_rate"):
            assert row[name] == (expected or {}).get(name), row["payload"]
