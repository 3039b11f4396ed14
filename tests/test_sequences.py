"""Test that bucketed operators match a sequential per-key computation for any bucket width."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.operators import quantiles, sequences
from tests.support import assert_same_rows, at

pytestmark = pytest.mark.overlap

BUCKET_WIDTHS = [clock.MINUTE, 50 * clock.MINUTE, 400 * clock.DAY]


def generate_histories(seed):
    rng = random.Random(seed)
    return {
        key: [
            {
                "key": key,
                "time": at(minutes=minute),
                "level": rng.choice([1, 1, 1, 1, 2, None]),
            }
            for minute in sorted(rng.sample(range(-300, 900), size))
        ]
        for key, size in (("busy", 300), ("sparse", 12), (f"single{seed}", 1))
    }


def table(spark, histories):
    rows = [row for history in histories.values() for row in history]
    return spark.createDataFrame(rows[::-1], "key string, time timestamp, level int")


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_with_previous(spark, width):
    histories = generate_histories(1)
    result_df = sequences.with_previous(table(spark, histories), "key", "time", width)
    expected = [
        {**row, "previous": previous_row and previous_row["time"]}
        for history in histories.values()
        for previous_row, row in zip([None, *history], history)
    ]
    assert_same_rows(result_df.withColumn("previous", F.col("previous.time")), expected)


@pytest.mark.parametrize("min_rows", [1, 4])
@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_find_runs(spark, width, min_rows):
    histories, expected = generate_histories(2), []
    for key, history in histories.items():
        runs = [list(rows) for _, rows in groupby(history, lambda row: row["level"])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            times = {"first_time": run[0]["time"], "last_time": run[-1]["time"]}
            times["next_time"] = next_run and next_run[0]["time"]
            expected.append(
                {
                    "key": key,
                    "level": run[0]["level"],
                    "run": run_number,
                    "rows": len(run),
                    **times,
                }
            )
    result_df = sequences.find_runs(
        table(spark, histories), "key", "time", ["level"], min_rows, width
    )
    assert_same_rows(result_df, [run for run in expected if run["rows"] >= min_rows])


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_totals(spark, width):
    histories = generate_histories(3)
    bucket = clock.slot("time", width)
    result_df = sequences.with_running_totals(
        table(spark, histories), "key", bucket, ["time"], {"total": "level"}
    )
    expected = [
        {**row, "total": sum(frame_row["level"] or 0 for frame_row in history[: i + 1])}
        for history in histories.values()
        for i, row in enumerate(history)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_as_of_join(spark, width):
    histories = generate_histories(4)
    changes = generate_histories(5)
    states_df = table(spark, changes).selectExpr("key", "time", "time AS state")

    def get_last_change_time(row):
        times = (change["time"] for change in changes.get(row["key"], []))
        return max((time for time in times if time <= row["time"]), default=None)

    expected = [
        {**row, "state": get_last_change_time(row)}
        for history in histories.values()
        for row in history
    ]
    assert_same_rows(
        sequences.as_of_join(table(spark, histories), states_df, "key", "time", width),
        expected,
    )


@pytest.mark.parametrize("sort_limit", [100, quantiles.SORT_LIMIT])
@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_percentiles(spark, method, sort_limit):
    rng = np.random.default_rng(1)
    groups = {
        "one": [3.5],
        "two": [-1e300, 1e-300],
        "ties": rng.integers(-2, 3, 500).astype(float).tolist(),
        "wide": (rng.normal(size=2001) * 10.0 ** rng.integers(-3, 9, 2001)).tolist(),
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key string, x double"
    )
    percentiles = {"least": 0, "low": 0.05, "middle": 0.5, "high": 0.85, "greatest": 1}
    histogram_df = quantiles.build_histogram(df, ["key"], "x")
    expected = [
        {"key": key, "size": len(values)}
        | {
            name: float(np.quantile(values, p, method=method))
            for name, p in percentiles.items()
        }
        for key, values in groups.items()
    ]
    result_df = quantiles.exact_percentiles(
        histogram_df, ["key"], percentiles, method == "linear", sort_limit
    )
    assert_same_rows(result_df, expected)
