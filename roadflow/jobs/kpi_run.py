"""The KPI batch job, run standalone or downstream of the lake writer."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import layout
from roadflow.operators import kpis
from roadflow.operators.readings import prepare
from roadflow.scratch import materialize
from roadflow.session import run_concurrently
from roadflow.sources.kpi_store import KpiStore
from roadflow.sources.lake import Lake, parse_readings
from roadflow.sources.stores import partition_names
from roadflow.sources.topic import Topic
from roadflow.streaming.consumers import LakeWriter

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def run_kpi_job(
    lake: Lake, store: KpiStore, preview: bool = True, with_archive: bool = True
) -> bool:
    """Scan the live lake once, then write its date partitions to the four KPI tables and add a run report.

    With ``with_archive``, archived readings for those dates are included, so that late-arriving data for
    an archived day corrects its KPIs instead of replacing them. Returns False, and writes nothing, if
    the lake is missing or empty. With ``preview``, prints the first zone rows and the top
    extreme hotspots.
    """
    tallies = materialize(_tallies(lake.lines()))
    dates = partition_names(tallies, ["date"])
    if not dates:
        log.warning("no readings under %s; nothing written", lake.root)
        return False
    if with_archive and lake.has_archive():
        valid_dates = tallies.select(F.col("date").try_cast("date")).filter(
            "year(date) BETWEEN 1 AND 9999"
        )
        days = [day for (day,) in valid_dates.distinct().collect()]
        tallies = tallies.union(
            materialize(_tallies(lake.archived_lines(_with_adjacent_days(days)), days))
        )

    write = partial(_write_kpis, lake, store, tallies, dates)
    if preview:
        run_concurrently(lake.spark, write, partial(_preview_kpis, tallies))
    else:
        write()
    return True


def rebuild_dates(
    lake: Lake, store: KpiStore, start_date: date, end_date: date
) -> None:
    """Overwrite the KPI partitions from ``start_date`` to ``end_date`` inclusive, and write a run report.

    Only the live and archived zone partitions for those days and adjacent days are listed and read. A date
    with no remaining readings is cleared, and dates outside the range are left unchanged.
    """
    if end_date < start_date:
        raise ValueError(f"{end_date} is before {start_date}")
    days = [
        date.fromordinal(ordinal)
        for ordinal in range(start_date.toordinal(), end_date.toordinal() + 1)
    ]
    scan_days = _with_adjacent_days(days)
    in_zone_partition = layout.partition_values(layout.parent_folder("file_path"))[
        "zone_key"
    ].isNotNull()
    lines = (
        lake.lines(scan_days)
        .union(lake.archived_lines(scan_days))
        .filter(in_zone_partition)
    )
    _write_kpis(
        lake, store, materialize(_tallies(lines, days)), [f"date={day}" for day in days]
    )


def _with_adjacent_days(days: Collection[date]) -> set[date]:
    """Add adjacent days, as the lake is partitioned by local date, which can be a day off the UTC date."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _tallies(lines: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    tallies = kpis.condense(prepare(parse_readings(lines)))
    return (
        tallies
        if days is None
        else tallies.filter(F.col("date").isin([str(day) for day in days]))
    )


def _write_kpis(
    lake: Lake, store: KpiStore, tallies: DataFrame, dates: list[str]
) -> None:
    store.write(kpis.build_kpi_tables(tallies), covering=dates)
    store.add_report(kpis.coverage(tallies.filter("by_road")), lake.root)


def _preview_kpis(tallies: DataFrame) -> None:
    tables = kpis.build_kpi_tables(tallies)
    tables["zone_metrics"].orderBy("date", "zone", ascending=[False, True]).show(
        PREVIEW_ROWS, False
    )
    kpis.get_top_hotspots(tables["congestion_hotspots"], PREVIEW_ROWS).show(
        truncate=False
    )


def run_topic_to_kpis(
    spark: SparkSession,
    topic: Topic,
    lake_root: str,
    output_path: str,
    batch_size: int | None = None,
) -> KpiStore:
    """Land new topic messages in the lake, then run the KPI job."""
    lake = Lake(spark, lake_root)
    store = KpiStore(spark, output_path)
    LakeWriter(
        spark, topic, f"{output_path}/writer", lake, batch_size=batch_size
    ).drain()
    run_kpi_job(lake, store, preview=False)
    return store
