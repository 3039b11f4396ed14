"""Streaming jobs that maintain a keyed ``table``. Each micro-batch rewrites only the affected partitions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.functions.numbers import to_billionths, mean_of_billionths
from roadflow.operators import congestion
from roadflow.operators.messages import ARRIVAL_ORDER, get_valid_readings
from roadflow.sources.stores import PartitionedTable
from roadflow.streaming.job import StreamJob


class MaterializedView(StreamJob):
    """Maintains a table with the given ``schema``, partitioned by the column named in ``partition``."""

    schema: str
    partition: str

    @cached_property
    def table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/table", self.schema, [self.partition]
        )

    def result(self) -> DataFrame:
        """Return the current contents of the view, without the partition column."""
        return self.table.read().drop(self.partition)


class ZoneWindowView(MaterializedView):
    """Zone KPIs over a 60-minute event-time window that slides every 15 minutes."""

    schema = (
        "zone string, window_start timestamp, window_end timestamp, readings bigint, "
        "total_vehicles bigint, avg_speed double, congested_share double, date string"
    )
    partition = "date"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_valid_readings(stream_df)
            .groupBy("zone", F.window("event_timestamp", "60 minutes", "15 minutes"))
            .agg(
                F.expr("count(*) AS readings"),
                F.expr("sum(vehicle_count) AS total_vehicles"),
                F.expr("count_if(is_congested) AS congested"),
                F.sum(to_billionths("average_speed")).alias("speeds"),
            )
            .select(
                "zone",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "readings",
                "total_vehicles",
                mean_of_billionths("speeds", "readings").alias("avg_speed"),
                F.expr("congested / readings AS congested_share"),
                clock.utc_date("window.start").alias("date"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, keys=["window_start", "zone"], order=["readings"])


class SensorStatusView(MaterializedView):
    """The latest valid reading per sensor, with a flag for sensors that have stopped reporting."""

    schema = (
        "sensor_id string, event_timestamp timestamp, road_id string, average_speed double, "
        "occupancy_rate double, congestion_level string, messages bigint, last_heard timestamp, "
        "shard int"
    )
    partition = "shard"
    output_mode = "update"
    shards = 8
    silence_minutes = 45

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status_cols = (
            "event_timestamp",
            "road_id",
            "average_speed",
            "occupancy_rate",
            "congestion_level",
        )
        return (
            get_valid_readings(stream_df)
            .groupBy("sensor_id")
            .agg(
                F.max_by(
                    F.struct(*status_cols), F.struct("event_timestamp", *ARRIVAL_ORDER)
                ).alias("newest"),
                F.expr("count(*) AS messages"),
                F.expr("max(broker_time) AS last_heard"),
            )
            .selectExpr(
                "sensor_id",
                "newest.*",
                "messages",
                "last_heard",
                f"pmod(hash(sensor_id), {self.shards}) AS shard",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, keys=["sensor_id"], order=["messages"])

    def result(self) -> DataFrame:
        """Return sensor statuses, computing ``is_silent`` on read since it can change for sensors with no updates."""
        status_df = super().result()
        cutoff = clock.add_micros(
            "max(last_heard)", -self.silence_minutes * clock.MINUTE
        )
        return status_df.withColumn(
            "is_silent", F.col("last_heard") < status_df.agg(cutoff).scalar()
        )


class AlertSessionView(MaterializedView):
    """Sessionizes congestion alerts per road, grouping consecutive alerts at most ``gap_minutes`` apart.

    Spark's session windows must either drop late alerts or emit every session on every batch, so this
    view uses the stored sessions as its state. Each batch is merged with nearby sessions, which may
    extend, backdate or combine them. Sessions are partitioned by end date, so partitions before the
    batch's earliest alert (minus the gap) are pruned.
    """

    schema = (
        "road_id string, first_alert timestamp, last_alert timestamp, alerts bigint, "
        "critical_alerts bigint, min_speed double, date string"
    )
    partition = "date"
    gap_minutes = 30

    def transform(self, stream_df: DataFrame) -> DataFrame:
        required_cols = (
            "road_id",
            "event_timestamp",
            "average_speed",
            "congestion_level",
            "is_congested",
        )
        return get_valid_readings(stream_df).select(*required_cols)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        gap_micros = self.gap_minutes * clock.MINUTE
        if self.table.has_load(load_id):
            return
        end_date = clock.utc_date("last_alert")
        spans_df = (
            congestion.build_alert_spans(batch_df, gap_micros)
            .withColumn("date", end_date)
            .persist()
        )
        try:
            partitions = self.table.partitions_of(
                spans_df.unionByName(self._reachable(spans_df, gap_micros))
            )
            merged_df = congestion.merge_spans(
                self.table.read_for_update(partitions).unionByName(spans_df), gap_micros
            )
            self.table.replace(
                merged_df.withColumn("date", end_date), load_id, covering=partitions
            )
        finally:
            spans_df.unpersist()

    def _reachable(self, spans_df: DataFrame, gap_micros: int) -> DataFrame:
        """Return the stored sessions that share a road and a day with any span padded by ``gap_micros``."""

        def explode_days(df: DataFrame, padding_micros: int) -> DataFrame:
            day_range = F.sequence(
                clock.slot("since", clock.DAY), clock.slot("until", clock.DAY)
            )
            return (
                df.withColumn("since", clock.add_micros("first_alert", -padding_micros))
                .withColumn("until", clock.add_micros("last_alert", padding_micros))
                .withColumn("day", F.explode(day_range))
            )

        (start_micros,) = spans_df.selectExpr(
            f"coalesce(unix_micros(min(first_alert)), 0) - {gap_micros}"
        ).first()
        start_date = clock.epoch_day_to_date(F.lit(start_micros // clock.DAY))
        sessions_df = self.table.read().filter(F.col("date").cast("date") >= start_date)
        join_keys_df = (
            explode_days(spans_df, gap_micros).select("road_id", "day").distinct()
        )
        return (
            explode_days(sessions_df, 0)
            .join(join_keys_df, ["road_id", "day"], "semi")
            .select(*spans_df.columns)
        )
