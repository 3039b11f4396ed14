"""Test that every query with a SQL definition returns the same rows as that definition."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.plans import catalog
from roadflow.schemas import READING_FIELDS
from tests.support import assert_same_rows, collect_rows, run_sql

pytestmark = pytest.mark.overlap

QUERIES = catalog.get_all_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if catalog.has_sql(name)]


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(spark, data_dirs, name, tables):
    expected = run_sql(catalog.sql(name), data_dirs[tables])
    result = QUERIES[name](spark, data_dirs[tables]).drop(
        catalog.NONDETERMINISTIC_COLUMNS.get(name, "")
    )

    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert len(expected) > 0
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    # peak_travel_times returns one row because a route always includes its origin.
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        name == "peak_travel_times"
    )


def test_published_payloads_have_all_fields_in_wire_order(spark, odd_dir):
    for row in QUERIES["publish_readings"](spark, odd_dir).collect():
        assert list(json.loads(row.payload).items()) == [
            (name, row[name]) for name in READING_FIELDS
        ]


@pytest.mark.parametrize("name", ["stream_ingest", "dead_letters", "congestion_alerts"])
def test_rows_include_processing_timestamp(spark, odd_dir, name):
    start_time = datetime.now(UTC).replace(microsecond=0)
    timestamps = [
        row[catalog.NONDETERMINISTIC_COLUMNS[name]]
        for row in collect_rows(QUERIES[name](spark, odd_dir))
    ]
    assert start_time <= min(timestamps) and max(timestamps) <= datetime.now(UTC)
