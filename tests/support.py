"""Helpers for building small test inputs and comparing results."""

import json
import math
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from roadflow.filesystem import FileSystem
from roadflow.plans import catalog
from roadflow.schemas import TABLE_SCHEMAS

MONDAY = datetime(2024, 2, 12, tzinfo=UTC)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from :data:`MONDAY`."""
    return MONDAY + timedelta(**offset)


def make_reading(measured_at: datetime = MONDAY, **overrides) -> dict:
    """Build a valid reading of free-flowing traffic. Set a field to :data:`ABSENT` to omit it."""
    defaults = {
        "sensor_id": "S1",
        "road_id": "R1",
        "road_type": "avenue",
        "zone": "Nord",
        "lane": "Voie_1",
        "vehicle_count": 12,
        "average_speed": 45.5,
        "occupancy_rate": 20.5,
        "event_time": measured_at.replace(tzinfo=None).isoformat(),
        "timestamp": int(measured_at.timestamp() * 1000),
    }
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def payload(measured_at: datetime = MONDAY, **overrides) -> str:
    return json.dumps(make_reading(measured_at, **overrides), ensure_ascii=False)


def to_lake_rows(readings: Iterable[dict]) -> list[dict]:
    """Convert readings to ``lake_readings`` rows, assigning IDs in input order."""
    return [
        {"reading_id": reading_id, **row} for reading_id, row in enumerate(readings)
    ]


def as_messages(payloads: Iterable[str | None], first_id: int = 0) -> list[dict]:
    """Convert payloads to ``topic_messages`` rows, one minute apart and spread over two partitions."""
    return [
        {
            "message_id": message_id,
            "topic_partition": message_id % 2,
            "topic_offset": message_id // 2,
            "broker_time": at(minutes=message_id),
            "payload": text,
        }
        for message_id, text in enumerate(payloads, first_id)
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Missing keys become null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(query_name: str, data_dir: str) -> list[dict]:
    """Run a query's SQL definition in DuckDB and return its rows."""
    return run_sql(catalog.sql(query_name), data_dir).to_pylist()


def _row_sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if type(value) is float]
    return repr([0.0 if type(value) is float else value for value in row]), doubles


def _values_match(left, right) -> bool:
    if type(left) is type(right) is float:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""

    def normalize(rows):
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        names = sorted({name for row in rows for name in row})
        columns = ([row[name] for row in rows] for name in names)
        utc_columns = (
            [v.astimezone(UTC) if type(v) is datetime else v for v in column]
            for column in columns
        )
        return names, sorted(zip(*utc_columns), key=_row_sort_key)

    (names, actual), (expected_names, expected) = normalize(actual), normalize(expected)
    assert names == expected_names
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"first difference in {names}:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def spark_jobs(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Allow ``number`` file renames, then fail all later ones. The block must raise :class:`Stop`."""
    original_move = FileSystem.move
    move_counter = count()

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if next(move_counter) >= number:
            raise Stop
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", failing_move), pytest.raises(Stop):
        yield


@contextmanager
def stopping_on_executors(target: str) -> Iterator[None]:
    """Fail every executor-side rename to the path ``target``. The block must raise the resulting error."""
    original_for_executors = FileSystem.for_executors

    def make_failing_filesystem(fs: FileSystem, folder: str) -> SimpleNamespace:
        executor_fs = original_for_executors(fs, folder)

        def failing_move(source: str, destination: str) -> None:
            if destination == target:
                # Give the other tasks time to finish so that the outcome is deterministic.
                time.sleep(3)
                raise InterruptedError
            executor_fs.move(source, destination)

        return SimpleNamespace(
            get_file_info=executor_fs.get_file_info,
            create_dir=executor_fs.create_dir,
            move=failing_move,
        )

    with patch.object(
        FileSystem, "for_executors", make_failing_filesystem
    ), pytest.raises(PythonException, match="Interrupted"):
        yield


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder`` by relative path, excluding checksum files."""
    paths = (
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}
