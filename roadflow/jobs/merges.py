"""Upsert messages into keyed tables, so that a resent or corrected reading replaces the existing one."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import clock, layout
from roadflow.operators import messages
from roadflow.operators.common import latest
from roadflow.operators.readings import REPORTED_COLUMNS, deduplicate
from roadflow.schemas import READING_TYPES, to_ddl
from roadflow.scratch import materialize
from roadflow.sources.stores import PartitionedTable


class KeyedMessages:
    """The latest message for each lake folder and event key, partitioned by day and zone."""

    SCHEMA = (
        "folder string, event_key string, message_id bigint, broker_time timestamp, payload string, "
        "day string, zone_key string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, self.SCHEMA, ["day", "zone_key"])

    def load(self, raw_messages: DataFrame) -> None:
        """Upsert the messages that the lake writer would accept. Loads may overlap or arrive out of order."""
        keyed_df = messages.with_event_key(
            messages.validate_messages(raw_messages).filter("lands")
        )
        # Path encoding is expensive and does not change the year, month or day, so encode only the zone.
        day_part = F.substring_index("folder", "/", 3)
        zone_part = F.substring_index("folder", "/", -2)
        stored_folder = F.concat_ws("/", day_part, layout.stored_path(zone_part))
        # Use the zone as encoded in the folder name, replacing characters that Spark would escape again.
        zone = layout.replace_all(
            F.substring_index(stored_folder, "/zone=", -1),
            ("%", ","),
            ("=", "@"),
            ("/", ""),
        )
        updates_df = keyed_df.select(
            "folder",
            "event_key",
            "message_id",
            "broker_time",
            "payload",
            F.expr("left(event_time, 10) AS day"),
            F.nullif(zone, F.lit("")).alias("zone_key"),
        )
        self.table.upsert(
            updates_df, keys=["event_key", "folder"], order=messages.ARRIVAL_ORDER
        )


class ReadingHistory:
    """The current reading for each sensor and event timestamp, partitioned by UTC date."""

    KEYS = ("sensor_id", "event_timestamp")
    SCHEMA = (
        f"sensor_id string, event_timestamp timestamp, {to_ddl({n: READING_TYPES[n] for n in REPORTED_COLUMNS})}, "
        "action string, merge_id string, date string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, self.SCHEMA, ["date"])

    def initialize(self, readings: DataFrame) -> None:
        """Populate the table from ingested readings. Calls after the first are no-ops."""
        initial_df = deduplicate(readings).selectExpr(
            *self.KEYS,
            *REPORTED_COLUMNS,
            "string(NULL) AS action",
            "string(NULL) AS merge_id",
            "date",
        )
        self.table.replace(initial_df, load="initial")

    def merge(self, raw_messages: DataFrame) -> DataFrame:
        """Upsert readings from the latest valid message for each key.

        Only date partitions with incoming messages are rewritten. Returns the full table, with this
        merge's outcome for each row in ``action``: ``inserted``, ``updated``, ``unchanged`` or ``kept``.
        """
        merge_id = uuid4().hex
        values_expr = f"struct({', '.join(REPORTED_COLUMNS)})"
        valid_df = messages.get_valid_readings(raw_messages).select(
            *self.KEYS, *messages.ARRIVAL_ORDER, *REPORTED_COLUMNS
        )
        source_df = materialize(
            latest(valid_df, self.KEYS[::-1], messages.ARRIVAL_ORDER)
            .selectExpr(*self.KEYS, f"{values_expr} AS new")
            .withColumn("date", clock.utc_date("event_timestamp"))
        )
        target_df = self.table.read_for_update(self.table.partitions_of(source_df))
        merged_df = (
            target_df.selectExpr(
                *self.KEYS, "date", f"{values_expr} AS old", "action", "merge_id"
            )
            .join(source_df, [*self.KEYS[::-1], "date"], "full")
            .withColumn("winner", F.coalesce("new", "old"))
            .selectExpr(
                *self.KEYS,
                "winner.*",
                """CASE WHEN new IS NULL THEN action
                        WHEN old IS NULL THEN 'inserted'
                        WHEN new <=> old THEN 'unchanged'
                        ELSE 'updated' END AS action""",
                f"if(new IS NULL, merge_id, '{merge_id}') AS merge_id",
                "date",
            )
        )
        self.table.replace(merged_df, load=merge_id)
        return self.table.read().selectExpr(
            *self.KEYS,
            *REPORTED_COLUMNS,
            f"if(merge_id = '{merge_id}', action, 'kept') AS action",
        )
