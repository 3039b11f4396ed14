"""Storage for KPI job output: four Parquet tables and the run reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.filesystem import FileSystem
from roadflow.operators.kpis import get_latest_versions
from roadflow.schemas import column_names
from roadflow.session import run_concurrently
from roadflow.sources.stores import BatchTable, PartitionedTable
from roadflow.sources.tables import empty_dataframe


class KpiTableSpec(NamedTuple):
    """Key and metric columns of a KPI table. ``size_column`` counts the readings aggregated into a row."""

    keys: str
    figures: str
    size_column: str = "total_measurements"

    @property
    def schema(self) -> str:
        return f"{self.keys}, {self.figures}, processing_time timestamp"


KPI_TABLES = {
    "zone_metrics": KpiTableSpec(
        "zone string, date string",
        "avg_vehicle_count double, avg_speed double, avg_occupancy_rate double, "
        "total_measurements bigint, total_vehicles bigint, congestion_rate double",
    ),
    "road_metrics": KpiTableSpec(
        "road_id string, road_type string, zone string, date string",
        "avg_speed double, avg_vehicle_count double, total_measurements bigint, "
        "congestion_count bigint, congestion_percentage double",
    ),
    "hourly_metrics": KpiTableSpec(
        "zone string, date string, hour_of_day int",
        "avg_vehicle_count double, avg_speed double, avg_occupancy_rate double, "
        "total_measurements bigint, time_period string",
    ),
    "congestion_hotspots": KpiTableSpec(
        "zone string, road_id string, road_type string, date string",
        "congestion_events bigint, avg_occupancy_during_congestion double, "
        "avg_speed_during_congestion double, avg_vehicles_during_congestion double, "
        "severity_level string",
        size_column="congestion_events",
    ),
}
REPORT_SCHEMA = (
    "processing_time timestamp, input_path string, output_path string, records_processed bigint, "
    "zones_count bigint, roads_count bigint, metrics_generated bigint"
)


class KpiStore:
    """Date-partitioned KPI tables in which each run overwrites the partitions it covers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables = {
            name: self._open(name, spec.schema) for name, spec in KPI_TABLES.items()
        }

    def read(self, name: str) -> DataFrame:
        """Read one of the :data:`KPI_TABLES` as stored."""
        return self.tables[name].read()

    def write(
        self,
        results: Mapping[str, DataFrame],
        load: str | None = None,
        covering: Sequence[str] = (),
    ) -> None:
        """Write results by table name, either once per ``load`` ID or by overwriting the dates in ``covering``.

        With ``covering``, a partition whose metrics are unchanged keeps its files and ``processing_time``,
        so a rerun supersedes only the partitions that changed.
        """
        if covering:
            self._each(
                results,
                lambda table, df: table.replace_changed(
                    df, covering, ["processing_time"]
                ),
            )
        else:
            self._each(results, lambda table, df: table.replace(df, load))

    def add_report(self, coverage_df: DataFrame, input_path: str) -> None:
        """Append a run report built from the output of :func:`~roadflow.operators.kpis.coverage`."""
        coverage_df.select(
            F.current_timestamp().alias("processing_time"),
            F.lit(input_path).alias("input_path"),
            F.lit(self.root).alias("output_path"),
            "*",
            F.lit(len(KPI_TABLES)).alias("metrics_generated"),
        ).write.mode("append").json(f"{self.root}/reports")

    def reports(self) -> DataFrame:
        """Read all run reports."""
        if not FileSystem(self.spark, self.root).exists(f"{self.root}/reports"):
            return empty_dataframe(self.spark, REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).json(f"{self.root}/reports")

    def _open(self, name: str, schema: str) -> PartitionedTable | BatchTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", schema, ["date"])

    def _each(self, results: Mapping[str, DataFrame], write_table: Callable) -> None:
        writes = (
            partial(
                write_table,
                self.tables[name],
                df.withColumn("processing_time", F.current_timestamp()),
            )
            for name, df in results.items()
        )
        run_concurrently(self.spark, *writes)


class KpiHistory(KpiStore):
    """Append-only KPI tables, versioned by an incrementing ``run`` number."""

    def write(self, results: Mapping[str, DataFrame], **options) -> None:
        """Append results by table name. Nothing is overwritten, so ``options`` are ignored."""
        run_number = 1 + max(
            (n for table in self.tables.values() for n in table.numbers()), default=0
        )
        self._each(results, lambda table, df: table.add(df, run_number))

    def read(self, name: str) -> DataFrame:
        """Return the latest version of each row. Use ``tables[name].read()`` for all versions."""
        spec = KPI_TABLES[name]
        return get_latest_versions(
            self.tables[name].read(), column_names(spec.keys), spec.size_column
        )

    def _open(self, name: str, schema: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.root}/{name}", schema, number_column="run"
        )
