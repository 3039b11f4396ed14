"""Ingestion latency metrics and the impact of late-arriving data on published KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.functions.numbers import percentage, rounded_mean
from roadflow.operators.kpis import with_counters

# Inclusive bounds of each delay bucket, in microseconds.
DELAY_CLASSES = {
    "within_5_minutes": (0, 5 * clock.MINUTE),
    "within_hour": (5 * clock.MINUTE + 1, clock.HOUR),
    "within_day": (clock.HOUR + 1, clock.DAY),
}


def arrival_lateness(prepared_df: DataFrame) -> DataFrame:
    """Count readings per zone and date, bucketed by the delay from event time to ingestion time."""
    return (
        prepared_df.withColumn(
            "delay", clock.micros_between("event_timestamp", "ingestion_time")
        )
        .groupBy("zone", "date")
        .agg(
            F.expr("count_if(delay IS NULL) AS unknown_delay"),
            F.expr("count_if(delay < 0) AS early"),
            *(
                F.expr(f"count_if(delay BETWEEN {min_delay} AND {max_delay}) AS {name}")
                for name, (min_delay, max_delay) in DELAY_CLASSES.items()
            ),
            F.expr(f"count_if(delay > {clock.DAY}) AS over_day"),
            F.expr(f"max(delay) / {clock.SECOND} AS max_delay_seconds"),
        )
    )


def find_restatements(prepared_df: DataFrame, grace_minutes: int = 5) -> DataFrame:
    """Return the zone KPIs that changed after the daily cutoff, ``grace_minutes`` past midnight UTC."""
    cutoff = (
        clock.slot("event_timestamp", clock.DAY) + 1
    ) * clock.DAY + grace_minutes * clock.MINUTE
    counters = (
        "readings",
        "congested",
        "speed_hundredths",
        "speed_rest",
        "speed_known",
    )
    totals_df = (
        with_counters(prepared_df.filter("event_timestamp IS NOT NULL"))
        .withColumn(
            "late", (F.unix_micros("ingestion_time") >= cutoff).eqNullSafe(True)
        )
        .groupBy("zone", "date")
        .agg(
            *(F.expr(f"sum(if(late, 0, {name})) AS first_{name}") for name in counters),
            *(F.expr(f"sum({name}) AS final_{name}") for name in counters),
        )
    )
    kpi_cols = [
        kpi_col.alias(f"{version}_{name}")
        for version in ("first", "final")
        for name, kpi_col in {
            "measurements": F.col(f"{version}_readings"),
            "avg_speed": rounded_mean(f"{version}_speed", f"{version}_speed_known"),
            "congestion_rate": percentage(
                f"{version}_congested", f"{version}_readings"
            ),
        }.items()
    ]
    late_count = F.expr("final_readings - first_readings AS late_readings")
    return totals_df.select("zone", "date", late_count, *kpi_cols).filter(
        "late_readings > 0"
    )
