"""Lag and expanding-window features for each road and hour.

Historical features are computed from strictly earlier hours of the same road. This prevents data
leakage, keeps training and inference inputs consistent, and lets a road added after the model was
fitted accumulate its own history from its first day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import clock

# Short names for the measures of an hourly series.
MEASURES = {
    "speed": "avg_speed",
    "occupancy": "avg_occupancy_rate",
    "flow": "avg_vehicle_count",
    "share": "congested_readings / readings",
}

# Prior weights, in equivalent hours of observations, for shrinking a mean towards the next coarser one.
_ROAD_PRIOR = 0.5
_CLOCK_HOUR_PRIOR = 0.2


def with_history_features(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add historical features for the selected :data:`MEASURES` to an hourly series.

    For each measure, adds its value ``m``, the road's expanding mean ``m_level``, and ``m_usual``, the
    mean for the same hour of day and day type, shrunk towards coarser means when data is sparse.
    ``trust`` grows from 0 to 1 with the number of such observations. ``last`` is a struct of the same
    features lagged by one hour, or null if the road has no row for that hour.
    """
    df = series.withColumns(
        {
            "hour_of_day": clock.utc_hour("hour_start"),
            "is_weekend": clock.is_weekend("hour_start"),
            **{name: F.expr(MEASURES[name]) for name in measures},
        }
    ).repartition("road_id")

    def expanding_window_sql(aggregate: str, keys: str) -> str:
        frame = "ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{aggregate} OVER (PARTITION BY {keys} {frame})"

    def smoothed_mean_sql(name: str, keys: str, prior: str, prior_weight: float) -> str:
        total = expanding_window_sql(f"sum({name})", keys)
        count = expanding_window_sql(f"count({name})", keys)
        return f"((coalesce({total}, 0) + {prior_weight}D * {prior}) / ({count} + {prior_weight}D))"

    hour_keys = "road_id, hour_of_day"
    seasonal_keys = "road_id, hour_of_day, is_weekend"
    features = {
        "trust": f"1 - 1 / (1 + 2 * {expanding_window_sql('count(*)', seasonal_keys)})"
    }
    for name in measures:
        road_mean = features[f"{name}_level"] = expanding_window_sql(
            f"avg({name})", "road_id"
        )
        hour_mean = smoothed_mean_sql(name, hour_keys, road_mean, _ROAD_PRIOR)
        features[f"{name}_usual"] = smoothed_mean_sql(
            name, seasonal_keys, hour_mean, _CLOCK_HOUR_PRIOR
        )

    road_window = Window.partitionBy("road_id").orderBy("hour_start")
    has_previous_hour = F.lag("hour_start").over(road_window) == clock.add_micros(
        "hour_start", -clock.HOUR
    )
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in features.items())
    ).withColumn(
        "last",
        F.when(
            has_previous_hour, F.lag(F.struct(*measures, *features)).over(road_window)
        ),
    )
