"""A small dataset of edge-case rows. All data, including the corrupt records, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import ABSENT, as_messages, at, to_lake_rows, payload, make_reading

NAN, INFINITY = float("nan"), float("inf")
ROADS = ["ROCADE-1", "R1", "R2", "R3", "r1", "É5", "\U0001f6a7", "～"]
ZONES = [
    "Nord",
    "nord",
    "Nord ",
    "Pré d'Or/Est",
    "Pré d'Or/Est",
    "Pré_d'Or_Est",
    "",
    None,
]

EDGE_CASE_TIMES = [
    "2024-02-13",
    "2024-02-13T07",
    "2024-02-13T07Z",
    "2024-02-13 07:30-00:30",
    "2024-02-13T23:30:00-05:00",
    "2024-02-13T00:10:00.250+18:00",
    "2024-02-13T00:10:00+18:01",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.999500",
    "2000-01-01T00:00:00",
    "9998-12-31T12:00:00",
    "0002-01-02T12:00:00",
    "1582-10-10T12:00:00",
    "0000-01-01",
    "2024-02-13Z",
    "2024-02-30T00:00:00",
    "2024-02-13T24:00:00",
    "2024-02-13T07:00:60",
    "2024-02-13T07:00:00.5",
    "2024-02-13T07:00:00\n",
    " 2024-02-13",
    "2024-3-1",
    "٢٠٢٤-02-13",
    "inconn",
    "",
    None,
]

EDGE_CASE_VALUES = {
    "sensor_id": ["", " ", "a/b", "42", 42, True, None, ABSENT, {"b": 1, "a": [2]}],
    "road_id": ["", 7, None, ABSENT],
    "road_type": ["Avenue", "chemin", "", None, ABSENT],
    "zone": [
        *ZONES,
        5,
        2.5,
        ABSENT,
        "..",
        "_x",
        "a:b%41+*=#?",
        "\t\n",
        "é" * 300,
        ["Nord"],
        "true",
    ],
    "lane": ["", 2, None, ABSENT, "x" * 5000],
    "vehicle_count": [
        *(
            0,
            500,
            501,
            1000,
            1001,
            -1,
            -0.4,
            12.7,
            500.9,
            1000.5,
            3_000_000_000,
            1e30,
            True,
            False,
        ),
        *(
            "12",
            " 12 ",
            "+12",
            "-3",
            "12.7",
            "1e2",
            "",
            "\t12",
            "٣",
            [12],
            None,
            ABSENT,
        ),
    ],
    "average_speed": [
        *(
            0,
            200,
            200.1,
            300,
            300.1,
            -0.1,
            2.675,
            1e-7,
            True,
            NAN,
            INFINITY,
            None,
            ABSENT,
        ),
        *(
            "9.5",
            " 1e1 ",
            ".5",
            "5.",
            "9,5",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            {"v": 1},
        ),
    ],
    "occupancy_rate": [0, 100, 100.1, 80.005, "77", False, None, ABSENT],
    "event_time": [*EDGE_CASE_TIMES, 1707782400, ABSENT],
    "timestamp": [0, -5, 1.5, 12.0, "17", "n/a", 2**63, True, None, ABSENT],
}


def edge_case_payloads() -> list[str | None]:
    valid = payload()
    body = valid[1:-1]
    malformed = [
        *(
            None,
            "",
            " \t\r\n",
            "{}",
            "null",
            "42",
            '"ping"',
            "[1]",
            f"[{valid}]",
            "1,2",
            "nul",
        ),
        *(
            valid[:60],
            valid[:-1],
            valid + valid,
            valid + " x",
            valid + "]",
            valid + ",1",
        ),
        *(
            valid.replace('"', "'"),
            valid.replace("12,", "012,"),
            valid.replace("Nord", "No\trd"),
        ),
        *(valid.replace("Nord", "No\\qrd"), "{" + body + ",}"),
        "{" + body + ', "zone": "Sud"}',
        "{" + body + ', "zon\\u0065": "Sud"}',
        "{" + body + ', "relay": {"a": 1, "a": 2}}',
    ]
    format_variants = [
        json.dumps(make_reading(), indent=2),
        json.dumps(make_reading(zone="Pré"), separators=(",", ":"), sort_keys=True),
        f"\r\n {valid} \r\n",
        valid.replace('"zone"', '"zon\\u0065"'),
        valid.replace("45.5", "4.55e1"),
        payload(Zone="Sud"),
        payload(firmware="4.2"),
        payload(
            misfit="x", relay={"sensor_id": "other", "zone": None}, note='line\n"NaN" }'
        ),
    ]
    value_variants = [
        payload(at(minutes=7 * i), **{"occupancy_rate": 88.5, key: value})
        for key, values in EDGE_CASE_VALUES.items()
        for i, value in enumerate(values)
    ]
    return [valid, valid, *malformed, *format_variants, *value_variants]


def _generate_readings(rng: random.Random, sensors: int, quarters: int) -> list[dict]:
    """Generate 15-minute sensor readings with occasional gaps, road changes, duplicates and invalid values."""
    rows = []
    for i in range(sensors):
        location = {
            "road_id": ROADS[i % 5],
            "zone": ZONES[i % 4],
            "lane": f"Voie_{i % 3 + 1}",
        }
        road_type = ["autoroute", "boulevard", "avenue", "rue"][i % 4]
        metrics, interval = {}, 0
        while interval < quarters:
            interval += rng.choices([1, 2, 3, 4, 30], [90, 3, 3, 3, 1])[0]
            if rng.random() < 0.02:
                location["road_id"] = rng.choice(ROADS)
            if not metrics or rng.random() < 0.6:
                metrics = {
                    "vehicle_count": rng.choice([0, 5, 5, 20, 60, None]),
                    "average_speed": rng.choice(
                        [0.0, 10.0, 49.975, 50.0, 51.5, 53.125, 130.0, NAN]
                    ),
                    "occupancy_rate": rng.choice(
                        [0.0, 40.0, 70.0, 80.004, 80.006, 100.0, None]
                    ),
                }
            event_time = at(
                minutes=15 * interval, microseconds=rng.choice([0, 0, 1, 450_000_000])
            )
            row = make_reading(
                event_time,
                sensor_id=f"S{i}",
                road_type=road_type,
                **location,
                **metrics,
            )
            row["timestamp"] += rng.choice([0, 3, 5000 * i])
            delay = rng.choice([None, -1, 0, 300, 301, 3600, 86400, 200_000])
            row["ingestion_time"] = (
                None if delay is None else event_time + timedelta(seconds=delay)
            )
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(
                    row | {"average_speed": None, "event_time": row["event_time"] + "Z"}
                )
    return rows


def _build_lake_files(lines: list[str]) -> list[dict]:
    partition = "year=2024/month=02/day=12"
    contents = {
        f"{partition}/zone=Nord/batch_1.json": "\n".join(lines[::2]),
        f"{partition}/zone=Nord/batch_2.json": "\r\n".join(
            [*lines[:3], "", " \t", lines[0][:70]]
        ),
        f"{partition}/zone=Nord/batch_3.json": "",
        f"{partition}/zone=Nord/batch_4.json": None,
        f"{partition}/zone=Nord/batch_5.json._COPYING_": lines[0],
        f"{partition}/zone=Nord/_hidden.json": "42\r\r\n" + '{"zone": "a\\q}\n',
        f"{partition}/zone=/batch_1.json": payload(zone="") + "\n",
        f"{partition}/zone=Pré_d'Or_Est/batch 1.json": payload(zone="Pré d'Or/Est"),
        f"{partition}/zone=a:b%41+*=#?/.batch.json": lines[1],
        **{
            f"{partition}/zone={'é' * n}/batch_{k}.json": payload(zone="é" * n)
            for n in (33, 300)
            for k in (1, 2)
        },
        f"{partition}/zone={'é' * 300}/{'ü' * 300}.json": lines[1],
        f"_archive/{partition}/zone={'è' * 300}/batch_1.json": lines[1],
        "year=2024/month=02/day=28/zone=Nord/batch_1.json": payload(at(days=16)),
        "year=2024/month=02/day=20/zone=Sud/misfiled.json": payload(
            at(days=17), zone="Sud"
        ),
        "_archive/year=2024/month=02/day=27/zone=Nord/a.json": payload(
            event_time="2024-02-27T23:30-01:00"
        ),
        f"{partition}/shallow.json": lines[0],
        f"{partition}/zone=Nord/deep/batch_1.json": lines[0],
        "year=2024/month=02/day=29/zone=Nord/batch_1.json": lines[0],
        "year=2024/month=01/day=32/zone=Nord/batch_1.json": lines[0],
        "../_b//d/e.json": lines[0],
        "_tmp/b/c/d/e.json": lines[0],
        f"_archive/{partition}/zone=Nord/batch_2.json": lines[0],
        "_error/unknown_date/batch_1.json": payload(zone=None),
        "top.json": "é",
        "year=2024/": "",
    }
    return [
        {"file_path": path, "modified_at": at(hours=i), "content": content}
        for i, (path, content) in enumerate(contents.items())
    ]


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng, sensors=9, quarters=96 * 9)
    readings += [
        make_reading(event_time=text, occupancy_rate=90.0) for text in EDGE_CASE_TIMES
    ]
    readings += [
        make_reading(zone=zone, sensor_id=f"Z{n}") for n, zone in enumerate(ZONES)
    ]
    readings += [
        {},
        *(
            make_reading(**{key: blank})
            for key in ("sensor_id", "road_id")
            for blank in ("", None)
        ),
    ]
    readings += [
        make_reading(
            at(seconds=1),
            average_speed=INFINITY,
            occupancy_rate=-INFINITY,
            road_type=None,
            lane=None,
        ),
        make_reading(
            at(seconds=2),
            vehicle_count=-4,
            average_speed=-3.335,
            occupancy_rate=140.0,
            zone="Ouest",
        ),
        make_reading(
            at(seconds=3), vehicle_count=2**31 - 1, road_type="other", timestamp=None
        ),
    ]
    readings = to_lake_rows(readings)
    readings += rng.sample(readings, 40)
    rng.shuffle(readings)

    stream_readings = [
        row
        for row in _generate_readings(rng, sensors=6, quarters=120)
        if row.pop("ingestion_time")
    ]
    stream_payloads = [
        json.dumps(row) for row in stream_readings if row["average_speed"] is not NAN
    ]
    valid_json_payloads = [
        payload(**{key: value})
        for key, values in EDGE_CASE_VALUES.items()
        for value in values
        if value not in (NAN, INFINITY)
    ]
    payloads = stream_payloads + edge_case_payloads()
    rng.shuffle(payloads)

    endpoints = [*ROADS, "U1", "U2", "unlisted", None]
    links = [rng.choices(endpoints, k=2) for _ in range(40)]
    links += [
        ("ROCADE-1", "R1"),
        ("R1", "R2"),
        ("R2", "U1"),
        ("ROCADE-1", "R3"),
        ("R3", "U1"),
    ]

    def sample_timestamp():
        timestamps = [at(minutes=rng.randrange(0, 13000, 5)) for _ in range(5)]
        return rng.choice([None, at(days=-400), *timestamps])

    return {
        "lake_readings": readings,
        "topic_messages": [
            row for row in as_messages(payloads) if row["message_id"] % 97 != 96
        ],
        "lake_files": _build_lake_files(
            stream_payloads + [line for line in valid_json_payloads for _ in range(2)]
        ),
        "roads": [
            {
                "road_id": road_id,
                "road_type": road_type,
                "zone": zone,
                "length_m": length,
                "speed_limit": limit,
            }
            for road_id, road_type, zone, length, limit in [
                ("ROCADE-1", "autoroute", "Nord", 30000, 110),
                ("R1", "rue", "Sud", 1000, 50),
                ("R2", None, None, 1000, None),
                ("R3", "chemin", "", 0, 30),
                ("É5", "rue", "Sud", None, 30),
                ("U1", "rue", "Sud", 1, 30),
                ("U2", "rue", "Sud", -5, 30),
                ("U3", "rue", "Sud", 700, 0),
                ("", "rue", "Sud", 10, 30),
            ]
        ],
        "road_links": [
            {"from_road_id": source, "to_road_id": target} for source, target in links
        ],
        "sensor_installs": [
            {
                "install_id": i,
                "sensor_id": rng.choice(
                    ["S0", "S0", "S1", "S2", "S3", "S4", "S5", "idle", "", None]
                ),
                "road_id": rng.choice([*ROADS[:3], None]),
                "lane": rng.choice(["Voie_1", "Voie_2", None]),
                "installed_at": sample_timestamp(),
                "removed_at": sample_timestamp(),
            }
            for i in range(50)
        ],
        "incident_reports": [
            {
                "incident_id": i,
                "road_id": rng.choice([*ROADS[:4], "U1", "unlisted", None]),
                "kind": rng.choice(["panne", "Panne", None]),
                "started_at": sample_timestamp() if i % 2 else at(minutes=30 * i),
                "cleared_at": sample_timestamp(),
                "reported_at": at(days=i),
            }
            for i in range(40)
        ],
    }
