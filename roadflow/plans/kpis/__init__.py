"""KPI queries: graded readings, KPI tables and the jobs that write them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.jobs.kpi_run import (
    PREVIEW_ROWS,
    rebuild_dates,
    run_kpi_job,
    run_topic_to_kpis,
)
from roadflow.operators import kpis, lateness, readings, summaries
from roadflow.plans import inputs
from roadflow.scratch import new_scratch_folder
from roadflow.sources.kpi_store import KpiHistory, KpiStore
from roadflow.sources.lake import Lake
from roadflow.sources.stores import PartitionedTable
from roadflow.sources.tables import table_path
from roadflow.sources.topic import FolderTopic, replay
from roadflow.streaming.consumers import KpiRefresher

_REPORT_COUNTS = (
    "records_processed",
    "zones_count",
    "roads_count",
    "metrics_generated",
)


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its event timestamp, UTC date and hour, and congestion grade."""
    return inputs.load_prepared_readings(spark, data_dir)


def congestion_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each reading from LOW to CRITICAL using the thresholds for its road type."""
    graded_df = readings.with_grade(inputs.history(spark, data_dir))
    return graded_df.select(
        "reading_id", "road_type", "congestion_level", "is_congested"
    )


def congested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared readings graded HIGH or CRITICAL."""
    return (
        inputs.load_prepared_readings(spark, data_dir)
        .filter("is_congested")
        .drop("is_congested")
    )


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages, totals and congestion rate per zone."""
    return kpis.zone_metrics(inputs.tallies(spark, data_dir))


def road_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily speed, volume and congestion rate per road."""
    return kpis.road_metrics(inputs.tallies(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages per zone, labelled with the time-of-day period."""
    return kpis.hourly_metrics(inputs.tallies(spark, data_dir))


def congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's congested roads with their severity."""
    return kpis.congestion_hotspots(inputs.tallies(spark, data_dir))


def extreme_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hotspots at the highest severity level."""
    return kpis.filter_extreme_hotspots(congestion_hotspots(spark, data_dir))


def kpi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five extreme hotspots by congested reading count, as printed by the batch job."""
    return kpis.get_top_hotspots(congestion_hotspots(spark, data_dir), PREVIEW_ROWS)


def zone_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history metrics and road count per zone, treating missing measures as zero."""
    return kpis.zone_snapshot(inputs.history(spark, data_dir))


def road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each road's speed, volume and congestion over the full history."""
    return kpis.road_summary(
        kpis.with_counters(readings.with_grade(inputs.history(spark, data_dir)))
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table with totals for every combination of zone, road type and date."""
    return kpis.rollup(inputs.load_prepared_readings(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily KPIs with those from seven days earlier."""
    return kpis.week_over_week(zone_metrics(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay per zone to show how long daily KPIs must accept late data."""
    return lateness.arrival_lateness(inputs.load_prepared_readings(spark, data_dir))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and restated values of zone KPIs changed by late data after the daily close."""
    return lateness.find_restatements(inputs.load_prepared_readings(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per zone and road type."""
    return summaries.speed_quantiles(
        readings.with_grade(inputs.history(spark, data_dir))
    )


def approx_heavy_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that each account for at least 0.2 percent of all congested readings."""
    return summaries.find_heavy_hitter_roads(
        readings.with_grade(inputs.history(spark, data_dir))
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per zone and day, then estimate active sensors and roads per day and overall."""
    table = PartitionedTable(
        spark,
        new_scratch_folder(spark, "activity"),
        summaries.ACTIVITY_SCHEMA,
        ["date"],
    )
    table.replace(
        summaries.build_daily_sketches(inputs.load_prepared_readings(spark, data_dir))
    )
    sketches_df = table.read().withColumn(
        "period", F.expr("explode(array(date, 'all'))")
    )
    return summaries.estimate_active_counts(sketches_df, "zone", "period")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a JSON run report for the reading history and read back its counts."""
    store = KpiStore(spark, new_scratch_folder(spark, "kpis"))
    counters_df = kpis.with_counters(
        readings.with_grade(inputs.history(spark, data_dir))
    )
    store.add_report(
        kpis.coverage(counters_df).filter("records_processed > 0"),
        table_path(data_dir, "lake_readings"),
    )
    return store.reports().select(*_REPORT_COUNTS)


def kpi_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on unarchived lake data and return its report with the four tables' row counts."""
    store = KpiStore(spark, new_scratch_folder(spark, "kpis"))
    run_kpi_job(inputs.unpack_lake(spark, data_dir), store, with_archive=False)
    tables = {
        "zone_rows": "zone_metrics",
        "road_rows": "road_metrics",
        "hourly_rows": "hourly_metrics",
        "hotspot_rows": "congestion_hotspots",
    }
    row_counts = {
        name: store.read(table).agg(F.count("*")).scalar()
        for name, table in tables.items()
    }
    return store.reports().select(*_REPORT_COUNTS).withColumns(row_counts)


def kpi_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 28),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Build KPIs from unarchived data, backfill a date range including the archive, and return the hourly table."""
    lake = inputs.unpack_lake(spark, data_dir)
    store = KpiStore(spark, new_scratch_folder(spark, "kpis"))
    run_kpi_job(lake, store, preview=False, with_archive=False)
    rebuild_dates(lake, store, first_day, last_day)
    return store.read("hourly_metrics").drop("processing_time")


def topic_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the topic through a new lake to KPI tables, and return the hotspots."""
    lake_root = new_scratch_folder(spark, "lake")
    output_dir = new_scratch_folder(spark, "kpis")
    store = run_topic_to_kpis(spark, inputs.topic(data_dir), lake_root, output_dir)
    return store.read("congestion_hotspots").drop("processing_time")


def stream_kpi_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the KPI tables from history, refresh them as messages arrive, and return the zone table."""
    topic = FolderTopic(new_scratch_folder(spark, "topic"))
    lake = Lake(spark, new_scratch_folder(spark, "lake"))
    history_df = inputs.history(spark, data_dir)
    refresher = KpiRefresher(
        spark, topic, new_scratch_folder(spark, "kpis"), lake, history_df
    )
    for _ in replay(inputs.topic(data_dir).retained(spark), topic, num_batches):
        refresher.drain()
    return refresher.kpis.read("zone_metrics").drop("processing_time")


def kpi_append_latest(
    spark: SparkSession,
    data_dir: str,
    previous_run_dates: Sequence[date] = (date(2024, 2, 17), date(2024, 2, 22)),
) -> DataFrame:
    """Append road KPI snapshots as of each previous run date and now, then read the latest versions."""
    store = KpiHistory(spark, new_scratch_folder(spark, "kpis"))
    counters_df = inputs.tallies(spark, data_dir)
    cutoff_filters = [
        F.col("ingestion_time") < clock.instant(day) for day in previous_run_dates
    ]
    for snapshot_df in (*map(counters_df.where, cutoff_filters), counters_df):
        store.write({"road_metrics": kpis.road_metrics(snapshot_df)})
    return store.read("road_metrics").drop("processing_time")
