"""The two main topic consumers, plus a lake writer that also refreshes the KPI tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.payload import to_json_payload
from roadflow.operators import kpis, messages
from roadflow.operators.common import find_hot_keys
from roadflow.operators.readings import prepare, with_calendar, with_grade
from roadflow.schemas import MEASURES, READING_FIELDS
from roadflow.session import run_concurrently
from roadflow.sources.kpi_store import KpiStore
from roadflow.sources.lake import Lake, parse_readings
from roadflow.sources.stores import BatchTable, PartitionedTable
from roadflow.sources.topic import Topic
from roadflow.streaming.job import Consumer


class Ingestor(Consumer):
    """Applies strict validation and routes each message to ``validated`` or ``dead_letters``.

    Rows can also be forwarded as JSON to a ``validated_topic`` and an ``error_topic``. Table writes are
    exactly-once; topic writes are at-least-once, as the last batch before a crash may be republished.
    """

    name = "ingestor"
    verdict = "is_valid"
    needs = ("strict_reason", *READING_FIELDS)

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        validated_topic: Topic | None = None,
        error_topic: Topic | None = None,
        **kwargs,
    ) -> None:
        super().__init__(spark, topic, folder, **kwargs)
        self.validated = BatchTable(
            spark, f"{folder}/validated", messages.VALIDATED_SCHEMA
        )
        self.dead_letters = BatchTable(
            spark, f"{folder}/dead_letters", messages.DEAD_LETTER_SCHEMA, "json"
        )
        self._routes = (
            (messages.enrich, self.validated, validated_topic),
            (messages.dead_letters, self.dead_letters, error_topic),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Null out the payload of valid messages before caching, since only dead letters need it."""
        return (
            super()
            .transform(stream_df)
            .withColumn("payload", F.expr("if(is_valid, NULL, payload)"))
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        for select_rows, table, output_topic in self._routes:
            output_df = select_rows(batch_df)
            table.add(output_df, batch_id)
            if output_topic:
                output_topic.publish(
                    output_df.select(to_json_payload(*output_df.columns))
                )


class LakeWriter(Consumer):
    """Applies the storage validation rules and appends the raw messages to the lake.

    A message that passes but has no date or zone goes to the error directory and counts as rejected.
    """

    name = "writer"
    verdict = "lands"
    needs = ("storage_reason", "folder")
    default_interval_seconds = 30.0

    def __init__(
        self, spark: SparkSession, topic: Topic, folder: str, lake: Lake, **kwargs
    ) -> None:
        super().__init__(spark, topic, folder, **kwargs)
        self.lake = lake

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            messages.to_lake_lines(batch_df)
            .select("folder", "line")
            .hint("rebalance", "folder")
        )
        # Collect the hot keys first; otherwise the write would scan for folders and lines concurrently.
        hot_keys_df = self.spark.createDataFrame(
            find_hot_keys(
                batch_df.groupBy("folder").count(), "folder", above=1
            ).toArrow()
        )
        self.lake.append(
            lines_df, writer=self.identity, load=str(batch_id), busy_folders=hot_keys_df
        )


class KpiRefresher(LakeWriter):
    """A lake writer that also refreshes the KPI tables in ``folder`` incrementally after every batch.

    The first run backfills them from ``history``, which defaults to the entire lake. Intermediate
    aggregates are stored, so even a batch of late data only updates the aggregates for the affected
    dates and never rescans historical readings.
    """

    name = "refresher"
    needs = (
        *LakeWriter.needs,
        "event_timestamp",
        *(f"stored.{name}" for name in (*kpis.ROAD_KEYS, *MEASURES)),
    )
    default_interval_seconds = 300.0

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        lake: Lake,
        history: DataFrame | None = None,
        **kwargs,
    ) -> None:
        super().__init__(spark, topic, folder, lake, **kwargs)
        self.kpis = KpiStore(spark, folder)
        self._history = history
        self._tallies = PartitionedTable(
            spark, f"{folder}/tallies", kpis.AGGREGATE_SCHEMA, ["date"]
        )

    def start(self, until_idle: bool = False) -> StreamingQuery:
        """Backfill from history unless an earlier run already did, then start the stream."""
        if not all(table.has_load("history") for table in self.kpis.tables.values()):
            history_df = (
                parse_readings(self.lake.lines())
                if self._history is None
                else self._history
            )
            self._tallies.replace(kpis.condense(prepare(history_df)), "history")
            self._publish(self._tallies.read(), "history")
        return super().start(until_idle)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        new_aggregates_df = kpis.condense(
            with_grade(with_calendar(batch_df.filter("lands")))
        ).persist()
        try:
            partitions = self._tallies.partitions_of(new_aggregates_df)
            run_concurrently(
                self.spark,
                partial(super().deliver, batch_df, batch_id),
                partial(
                    self._refresh, new_aggregates_df, partitions, f"batch-{batch_id}"
                ),
            )
        finally:
            new_aggregates_df.unpersist()

    def _refresh(
        self, new_aggregates_df: DataFrame, partitions: list[str], load_id: str
    ) -> None:
        if partitions:
            self._tallies.replace(
                kpis.merge_aggregates(
                    self._tallies.read_for_update(partitions), new_aggregates_df
                ),
                load_id,
            )
            self._publish(self._tallies.read_for_update(partitions), load_id)

    def _publish(self, aggregates_df: DataFrame, load_id: str) -> None:
        """Write the four KPI tables from a single scan of the stored aggregates."""
        aggregates_df.persist()
        try:
            tables = kpis.build_kpi_tables(aggregates_df, summed=True)
            # Write one table first to warm the cache; otherwise each concurrent write would populate it.
            self.kpis.write({"zone_metrics": tables.pop("zone_metrics")}, load=load_id)
            self.kpis.write(tables, load=load_id)
        finally:
            aggregates_df.unpersist()
