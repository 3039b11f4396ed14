"""Forecasts and incident scores for each road and hour.

Each model takes a :func:`roadflow.operators.roads.hourly_series`, trains on the hours before
``cutoff``, and returns predictions alongside actual values from ``cutoff`` onwards.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.models.history import with_history_features
from roadflow.models.linear import fit
from roadflow.scratch import materialize

# Prior weight of the network-wide daily seasonality, in equivalent hours of a road's own observations.
_NETWORK_PRIOR = 0.5


def _with_trust_interactions(*features: str) -> list[str]:
    """Return each feature and its interaction with ``trust``, so the model learns how much to rely on history."""
    return [term for feature in features for term in (feature, f"trust * ({feature})")]


def _train_test_split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    df = materialize(df)
    is_before_cutoff = F.col("hour_start") < clock.instant(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def forecast_speed(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict hourly mean speed from the previous hour and the road's historical averages.

    The model learns the rate of mean reversion from the previous speed towards the seasonal average.
    """
    features_df = with_history_features(
        series.select("road_id", "hour_start", "avg_speed"), ["speed"]
    )
    train_df, test_df = _train_test_split(
        features_df.filter("speed IS NOT NULL AND last.speed IS NOT NULL"), cutoff
    )
    features = _with_trust_interactions(
        "speed_usual - last.speed",
        "speed_usual - last.speed_usual",
        "speed_level - last.speed",
    )
    model = fit(train_df, "speed - last.speed", features)
    predicted_change = model.prediction() if model else F.lit(0.0)
    return test_df.select(
        "road_id",
        "hour_start",
        F.col("speed").alias("actual_speed"),
        F.col("last.speed").alias("previous_speed"),
        F.greatest(F.col("last.speed") + predicted_change, F.lit(0.0)).alias(
            "predicted_speed"
        ),
    )


def forecast_congestion(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict hourly congestion probability from the previous hour and historical averages."""
    series = series.drop("sensors", "avg_speed", "avg_vehicle_count")
    train_df, test_df = _train_test_split(
        with_history_features(series, ["share", "occupancy"]).filter(
            "last IS NOT NULL"
        ),
        cutoff,
    )
    features = [
        *_with_trust_interactions(
            "last.share", "share_usual", "occupancy_usual", "int(is_weekend)"
        ),
        "trust",
        "trust * last.share_usual",
        "share_level",
        "last.occupancy",
        "occupancy_usual - last.occupancy_usual",
    ]
    model = fit(train_df, "is_congested", features, logistic=True)
    probability = (
        model.prediction() if model else F.expr("(last.share + share_usual) / 2")
    )
    return test_df.select(
        "road_id",
        "hour_start",
        "is_congested",
        F.expr("last.share >= 0.5 AS was_congested"),
        probability.alias("probability"),
    )


def forecast_volume(
    series: DataFrame, cutoff: datetime, horizon_hours: int = 120, min_hours: int = 72
) -> DataFrame:
    """Forecast hourly vehicle counts over ``horizon_hours`` for roads with at least ``min_hours`` of history.

    A road's mean for each hour of day and day type is shrunk towards the network-wide seasonal profile,
    scaled to the road's baseline. This also covers hours for which the road has no observations.
    """
    calendar_cols = {
        "is_weekend": clock.is_weekend("hour_start"),
        "hour_of_day": clock.utc_hour("hour_start"),
    }
    counts = series.selectExpr(
        "road_id", "hour_start", "avg_vehicle_count AS actual_count"
    ).dropna()
    train_df, test_df = _train_test_split(counts, cutoff)

    road_window = Window.partitionBy("road_id")
    seasonal_stats = (
        train_df.withColumns(calendar_cols)
        .groupBy("road_id", *calendar_cols)
        .agg(F.expr("sum(actual_count) AS total"), F.expr("count(*) AS hours"))
        .withColumn("road_hours", F.sum("hours").over(road_window))
        .withColumn(
            "baseline_count", F.sum("total").over(road_window) / F.col("road_hours")
        )
        .filter(f"road_hours >= {min_hours}")
    )
    seasonal_factors = seasonal_stats.groupBy(*calendar_cols).agg(
        F.expr("try_divide(sum(total), sum(hours * baseline_count)) AS shape")
    )
    first_hour = clock.epoch_micros(cutoff) // clock.HOUR
    prediction_sql = f"""
        (coalesce(total, 0) + {_NETWORK_PRIOR}D * baseline_count * coalesce(shape, 1))
        / (coalesce(hours, 0) + {_NETWORK_PRIOR}D)"""
    return (
        seasonal_stats.groupBy("road_id")
        .agg(F.max("baseline_count").alias("baseline_count"))
        .withColumn(
            "hour",
            F.expr(
                f"explode(sequence({first_hour}L, {first_hour + horizon_hours - 1}L))"
            ),
        )
        .withColumn("hour_start", clock.slot_start(F.col("hour"), clock.HOUR))
        .withColumns(calendar_cols)
        # Safe to broadcast: at most 48 rows (2 day types x 24 hours).
        .join(F.broadcast(seasonal_factors), list(calendar_cols), "left")
        .join(
            seasonal_stats.drop("baseline_count"), ["road_id", *calendar_cols], "left"
        )
        .join(test_df, ["road_id", "hour_start"], "left")
        .selectExpr(
            "road_id",
            "hour_start",
            "actual_count",
            "baseline_count",
            f"greatest({prediction_sql}, 0) AS predicted_count",
        )
    )


def _with_incident_flag(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``has_incident``, which is true if any incident period overlaps the hour."""
    start_hour = clock.slot_start(clock.slot("started_at", clock.HOUR), clock.HOUR)
    incident_starts = periods.groupBy("road_id", start_hour.alias("hour_start")).agg(
        F.max("ended_at").alias("until")
    )
    latest_end = F.max("until").over(
        Window.partitionBy("road_id").orderBy("hour_start")
    )
    return (
        series.unionByName(incident_starts, allowMissingColumns=True)
        .withColumn("has_incident", (latest_end > F.col("hour_start")).eqNullSafe(True))
        .filter("until IS NULL")
        .drop("until")
    )


def detect_incidents(
    series: DataFrame, periods: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score each hour by how likely it is to reflect an incident rather than recurring congestion.

    ``periods`` comes from :func:`roadflow.operators.incidents.build_incident_periods` and is used only for labels.
    """
    measures = ("speed", "occupancy", "flow")
    observed = series.drop("sensors").dropna(subset=["avg_speed", "avg_occupancy_rate"])
    features_df = with_history_features(
        _with_incident_flag(observed, periods), [*measures, "share"]
    )
    train_df, test_df = _train_test_split(features_df.drop("last"), cutoff)
    features = [
        *_with_trust_interactions(
            *(f"log1p({name}) - log1p({name}_usual)" for name in measures)
        ),
        *(f"log1p({name}) - log1p({name}_level)" for name in measures),
        "occupancy",
        "share",
        "share - share_usual",
        "trust",
        "trust * (occupancy - occupancy_usual)",
    ]
    model = fit(train_df, "has_incident", features, logistic=True)
    slowdown = F.expr("least(greatest(1 - try_divide(speed, speed_usual), 0), 1)")
    return test_df.select(
        "road_id",
        "hour_start",
        "avg_occupancy_rate",
        "has_incident",
        (model.prediction() if model else slowdown).alias("score"),
    )
