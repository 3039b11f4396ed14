"""Holdout accuracy and data leakage tests for the forecasts, and brute-force checks for the other models."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from math import dist
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.models import families, faults, forecasts, forest, linear, neighbours
from roadflow.operators.incidents import build_incident_periods
from roadflow.operators.readings import deduplicate
from roadflow.operators.roads import hourly_series
from roadflow.plans import inputs, learned
from roadflow.scratch import materialize
from roadflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    to_lake_rows,
    make_reading,
)

pytestmark = pytest.mark.overlap

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def series(spark, sample_dir):
    return materialize(inputs.load_hourly_series(spark, sample_dir))


@pytest.fixture(scope="module")
def hours(sample_dir):
    return {
        (row["road_id"], row["hour_start"]): row
        for row in run_sql_definition("road_hourly_series", sample_dir)
    }


def held_out_pairs(hourly_rows, column):
    return {
        (road, start): (row[column], hourly_rows[road, start - HOUR][column])
        for (road, start), row in hourly_rows.items()
        if start >= learned.CUTOFF and (road, start - HOUR) in hourly_rows
    }


def keyed(pdf, *columns):
    return dict(
        zip(zip(pdf.road_id, pdf.hour_start), zip(*(pdf[name] for name in columns)))
    )


def perturb_series_from(series_df, start_time):
    should_perturb = F.col("hour_start") >= clock.instant(start_time)
    overrides = {
        "avg_speed": 3.0,
        "avg_occupancy_rate": 99.0,
        "avg_vehicle_count": 1.0,
        "congested_readings": 1,
    }
    return series_df.withColumns(
        {
            name: F.when(should_perturb, overrides[name]).otherwise(F.col(name))
            for name in overrides
        }
    )


def test_speed_forecast_beats_previous_hour_baseline(spark, sample_dir, hours):
    pdf = learned.speed_forecast(spark, sample_dir).toArrow().to_pandas()
    pairs = held_out_pairs(hours, "avg_speed")
    expected = {
        key: pytest.approx(pair) for key, pair in pairs.items() if None not in pair
    }
    assert keyed(pdf, "actual_speed", "previous_speed") == expected
    assert pdf.predicted_speed.between(0, 1000).all()
    mae = (pdf.predicted_speed - pdf.actual_speed).abs().mean()
    assert mae < 0.85 * (pdf.previous_speed - pdf.actual_speed).abs().mean()


def test_congestion_forecast_beats_previous_hour_baseline(spark, sample_dir, hours):
    pdf = learned.congestion_forecast(spark, sample_dir).toArrow().to_pandas()
    assert keyed(pdf, "is_congested", "was_congested") == held_out_pairs(
        hours, "is_congested"
    )
    assert pdf.probability.between(0, 1).all()
    brier_score = ((pdf.probability - pdf.is_congested) ** 2).mean()
    assert brier_score < 0.65 * (pdf.was_congested != pdf.is_congested).mean()


def test_volume_forecast_beats_mean_baseline(spark, sample_dir, series):
    pdf = learned.volume_forecast(spark, sample_dir).toArrow().to_pandas()
    train_pdf = series.toArrow().to_pandas().query("hour_start < @learned.CUTOFF")
    counts = train_pdf.groupby("road_id").avg_vehicle_count
    baselines = counts.mean()[counts.count() >= 72].to_dict()
    assert dict(zip(pdf.road_id, pdf.baseline_count)) == pytest.approx(baselines)
    assert set(pdf.groupby("road_id").hour_start.nunique()) == {120} and len(
        pdf
    ) == 120 * len(baselines)
    assert pdf.predicted_count.between(0, 1000).all()
    mae = (pdf.predicted_count - pdf.actual_count).abs().mean()
    assert mae < 0.5 * (pdf.baseline_count - pdf.actual_count).abs().mean()


def test_incident_scores_beat_occupancy_baseline(spark, sample_dir):
    pdf = learned.incident_detection(spark, sample_dir).toArrow().to_pandas()
    incidents = run_sql_definition("incident_impact", sample_dir)
    for (road, start), (has_incident,) in keyed(pdf, "has_incident").items():
        road_incidents = (row for row in incidents if row["road_id"] == road)
        assert has_incident == any(
            row["started_at"] < start + HOUR and row["ended_at"] > start
            for row in road_incidents
        )

    def compute_roc_auc(scores):
        positives = scores[pdf.has_incident].to_numpy()
        negatives = scores[~pdf.has_incident].to_numpy()
        return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    assert pdf.score.between(0, 1).all()
    assert compute_roc_auc(pdf.score) > max(
        0.85, compute_roc_auc(pdf.avg_occupancy_rate)
    )


@pytest.mark.parametrize(
    "forecast, column",
    [
        (forecasts.forecast_speed, "predicted_speed"),
        (forecasts.forecast_congestion, "probability"),
    ],
)
def test_hourly_forecast_uses_only_earlier_hours(series, forecast, column):
    forecast_time = learned.CUTOFF + 32 * HOUR
    original_df, perturbed_df = (
        forecast(df, learned.CUTOFF)
        .where(F.col("hour_start") <= clock.instant(forecast_time))
        .select("road_id", "hour_start", column)
        for df in (series, perturb_series_from(series, forecast_time))
    )
    assert_same_rows(perturbed_df, original_df)


def test_volume_forecast_uses_only_data_before_cutoff(series):
    original_df, perturbed_df = (
        forecasts.forecast_volume(df, learned.CUTOFF).drop("actual_count")
        for df in (series, perturb_series_from(series, learned.CUTOFF))
    )
    assert_same_rows(perturbed_df, original_df)


def test_reports_after_cutoff_do_not_change_incident_scores(spark, sample_dir, series):
    periods_df = build_incident_periods(
        read_table(spark, sample_dir, "incident_reports")
    )
    all_reports_scores_df, past_reports_scores_df = (
        forecasts.detect_incidents(series, known_periods_df, learned.CUTOFF).drop(
            "has_incident"
        )
        for known_periods_df in (
            periods_df,
            periods_df.where(F.col("started_at") < clock.instant(learned.CUTOFF)),
        )
    )
    assert_same_rows(all_reports_scores_df, past_reports_scores_df)


@pytest.mark.parametrize("days", [-9000, 5])
@pytest.mark.parametrize(
    "name", ["speed_forecast", "congestion_forecast", "incident_detection"]
)
def test_edge_case_predictions_are_valid_with_or_without_training_data(
    spark, odd_dir, name, days
):
    table = getattr(learned, name)(spark, odd_dir, at(days=days)).toArrow()
    predictions = table.columns[-1].to_numpy()
    assert (
        len(predictions) > 100
        and np.isfinite(predictions).all()
        and predictions.min() >= 0
    )


def test_periodic_volume_is_forecast_exactly_despite_dirty_data(spark):
    def get_vehicle_count(hour):
        return 10 + hour % 24 if hour // 24 % 7 < 5 else 4

    periodic = [
        make_reading(at(hours=hour), vehicle_count=get_vehicle_count(hour))
        for hour in range(24 * 12)
    ]
    short_history = [
        make_reading(at(hours=hour), sensor_id="S2", road_id="R2") for hour in range(71)
    ]
    invalid = [
        {},
        make_reading(event_time="?"),
        make_reading(at(days=5), sensor_id="S2", road_id="R2", vehicle_count=None),
    ]
    deduplicated_df = deduplicate(
        make_dataframe(
            spark,
            "lake_readings",
            to_lake_rows(periodic + periodic[:9] + short_history + invalid),
        )
    )
    result = (
        forecasts.forecast_volume(hourly_series(deduplicated_df), at(days=11))
        .orderBy("hour_start")
        .collect()
    )
    expected = [get_vehicle_count(hour) for hour in range(24 * 11, 24 * 16)]
    assert [row.predicted_count for row in result] == pytest.approx(expected)
    assert [row.actual_count for row in result] == expected[:24] + [None] * 96


def test_cluster_profiles_and_neighbours_on_edge_case_data(spark, odd_dir):
    occupancies = defaultdict(lambda: defaultdict(list))
    for row in run_sql_definition("dedup_readings", odd_dir):
        if row["occupancy_rate"] is not None and row["event_timestamp"].weekday() < 5:
            occupancies[row["road_id"]][row["hour_of_day"]].append(
                row["occupancy_rate"]
            )
    profiles = {
        road: [fmean(by_hour[h]) for h in range(24)]
        for road, by_hour in occupancies.items()
        if len(by_hour) == 24
    }

    cluster_rows = learned.road_profile_clusters(spark, odd_dir).collect()
    assert {row.road_id: pytest.approx(row.profile) for row in cluster_rows} == profiles
    neighbour_rows = learned.approx_similar_roads(spark, odd_dir).collect()
    assert len(neighbour_rows) == 3 * len(profiles) > 0
    for road, rank, neighbour, distance in neighbour_rows:
        assert distance == pytest.approx(dist(profiles[road], profiles[neighbour]))
        assert (
            distance
            <= 1.2
            * sorted(dist(profiles[road], profile) for profile in profiles.values())[
                rank
            ]
        )


def profile_table(spark, points):
    rows = [(f"R{i:04}", point.tolist()) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "road_id string, profile array<double>")


def make_blobs(size, num_identical):
    rng = np.random.default_rng(size)
    points = rng.uniform(0, 60, (6, 24))[rng.integers(0, 6, size)] * rng.uniform(
        0.7, 1.3, (size, 1)
    )
    points += rng.normal(0, 2, points.shape)
    points[:num_identical] = points[0]
    return points


@pytest.mark.parametrize(
    "size, twins, slack", [(900, 300, 1.2), (400, 0, 1.0), (3, 0, 1.2), (1, 0, 1.2)]
)
def test_neighbour_distances_are_within_approximation_factor(spark, size, twins, slack):
    points = make_blobs(size, twins)
    rows = neighbours.similar_roads(
        profile_table(spark, points), 3, slack, tile=64
    ).collect()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    sorted_distances = np.sort(distances, axis=1)
    assert (
        len({(row.road_id, row.similar_road_id) for row in rows})
        == len(rows)
        == size * min(3, size - 1)
    )
    for road, rank, neighbour, distance in rows:
        road_idx = int(road[1:])
        neighbour_idx = int(neighbour[1:])
        assert road_idx != neighbour_idx and distance == pytest.approx(
            distances[road_idx, neighbour_idx]
        )
        assert distance <= slack * sorted_distances[road_idx, rank] + 1e-9


@pytest.mark.parametrize(
    "size, twins, rows_per_task",
    [(2000, 700, 300), (400, 0, 9999), (3, 0, 9999), (1, 0, 9)],
)
def test_nearly_all_forest_neighbours_are_within_20_percent_of_exact_distance(
    spark, size, twins, rows_per_task
):
    points = make_blobs(size, twins)
    rows = forest.find_similar_roads(
        profile_table(spark, points), rows_per_task=rows_per_task
    ).collect()
    assert (
        len({(row.road_id, row.similar_road_id) for row in rows})
        == len(rows)
        == size * min(3, size - 1)
    )
    misses = 0
    for road, rank, neighbour, distance in rows:
        distances = np.linalg.norm(points - points[int(road[1:])], axis=1)
        assert road != neighbour and distance == pytest.approx(
            distances[int(neighbour[1:])]
        )
        misses += distance > 1.2 * np.sort(distances)[rank] + 1e-9
    assert misses <= 0.01 * len(rows)


@pytest.mark.parametrize("size", [250, 1000, 4000])
def test_forest_comparison_count_is_bounded_by_n_log_n(spark, size):
    profiles_df = profile_table(
        spark, np.random.default_rng(0).uniform(size=(size, 24))
    )
    neighbours_df = forest.find_leaf_neighbours(
        profiles_df.selectExpr("profile", "road_id point", "array(road_id) roads"),
        3,
        16,
        size,
    )
    (num_comparisons,) = (
        neighbours_df.dropDuplicates(["point", "tree"]).agg(F.sum("compared")).first()
    )
    assert num_comparisons < 12 * size * size.bit_length()


def test_linear_fit_handles_small_samples_and_outliers(spark):
    small_sample_model = linear.fit(
        spark.range(2).selectExpr("id AS x", "id = 1 AS y"),
        "y",
        ["x", "x * x"],
        logistic=True,
    )
    assert min(small_sample_model.weights) > 0
    train_df = spark.range(5000).selectExpr(
        "if(id = 0, 3.4e38, id % 90) AS x", "if(id = 1, 1e300, id % 90 * 2) AS y"
    )
    model = linear.fit(train_df, "y", ["x"])
    assert spark.sql("SELECT 5000 AS x").select(model.prediction()).first()[
        0
    ] == pytest.approx(10_000, rel=0.02)


def assert_valid_clusters(pdf, num_clusters):
    points = np.stack(pdf.profile)
    labels = pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(num_clusters))
    centroids = np.stack(
        [points[labels == label].mean(0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distances.argmin(1) == labels).mean() >= 0.99
    assert (pdf.distance**2).sum() <= 0.5 * (
        (points - points.mean(0)) ** 2
    ).sum() + 1e-9


def test_sample_roads_form_valid_clusters(spark, sample_dir):
    assert_valid_clusters(
        learned.road_profile_clusters(spark, sample_dir).toArrow().to_pandas(), 5
    )


@pytest.mark.parametrize(
    "size, twins, expected", [(600, 200, 5), (300, 296, 5), (30, 28, 3), (4, 4, 1)]
)
def test_clustering_handles_duplicate_profiles(spark, size, twins, expected):
    clustered_df = families.cluster_profiles(
        profile_table(spark, make_blobs(size, twins))
    )
    assert_valid_clusters(clustered_df.toArrow().to_pandas(), expected)


def test_sensors_with_injected_faults_rank_highest(spark):
    # The faults are synthetic; each faulty sensor is named after the fault injected into it.
    fault_injectors = {
        "missing_values": lambda row, n: (
            row | {"average_speed": None} if n % 2 else row
        ),
        "frozen_values": lambda row, n: row
        | {"average_speed": 50.0, "occupancy_rate": 30.0},
        "silence": lambda row, n: None if 20 < n < 80 else row,
        "silence, for good": lambda row, n: row if n < 8 else None,
        "silence, from the start": lambda row, n: None,
        "unreadable_time": lambda row, n: row | {"event_time": "?"},
        "clock_error": lambda row, n: row | {"timestamp": row["timestamp"] // 1000},
        "misregistered": lambda row, n: row | {"lane": "Voie_2"},
        "speed_bias": lambda row, n: row
        | {"average_speed": row["average_speed"] * 1.6},
        "occupancy_bias": lambda row, n: row
        | {"occupancy_rate": row["occupancy_rate"] / 2},
    }
    rng, readings, installs = random.Random(1), [], []
    for i, sensor in enumerate(
        [*fault_injectors, *(f"S{number}" for number in range(60))]
    ):
        sensor_fields = {"sensor_id": sensor, "road_id": f"R{i % 3}", "lane": "Voie_1"}
        installs.append({"install_id": i, "installed_at": at(days=-1), **sensor_fields})
        for n in range(96):
            metrics = {
                "average_speed": rng.uniform(45, 55),
                "occupancy_rate": rng.uniform(25, 35),
            }
            row = make_reading(at(minutes=15 * n), **sensor_fields, **metrics)
            readings.append(
                fault_injectors[sensor](row, n) if sensor in fault_injectors else row
            )

    history_df = make_dataframe(
        spark, "lake_readings", to_lake_rows(filter(None, readings))
    )
    ranked = faults.rank_faults(
        faults.compute_symptoms(
            history_df, make_dataframe(spark, "sensor_installs", installs)
        )
    ).collect()
    assert len(ranked) == 70
    for row in ranked:
        assert row.fault_rank == 1 + sum(
            other.fault_score > row.fault_score for other in ranked
        )
        assert row.main_symptom == (
            row.sensor_id.partition(",")[0]
            if row.sensor_id in fault_injectors
            else None
        )
        assert (row.fault_rank <= len(fault_injectors)) == (
            row.sensor_id in fault_injectors
        )


def test_each_sensor_gets_one_finite_score_on_edge_case_data(spark, odd_dir):
    ranked_pdf = learned.sensor_fault_scoring(spark, odd_dir).toArrow().to_pandas()
    expected_counts = Counter(
        row["sensor_id"] for row in run_sql_definition("dedup_readings", odd_dir)
    )
    reporting_pdf = ranked_pdf[ranked_pdf.readings > 0]
    assert ranked_pdf.sensor_id.is_unique and sorted(
        zip(reporting_pdf.sensor_id, reporting_pdf.readings)
    ) == sorted(expected_counts.items())
    assert (
        ranked_pdf.query("readings == 0").eval("silence + unreadable_time") > 0
    ).all()
    assert np.isfinite(ranked_pdf[["fault_score", *faults.SYMPTOM_SCALES]]).all(
        axis=None
    )
