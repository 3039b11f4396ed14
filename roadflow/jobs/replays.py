"""Reprocessing jobs that republish historical readings and repair rejected messages."""

from pyspark.sql import DataFrame

from roadflow.functions.payload import wire_payload
from roadflow.operators import messages
from roadflow.scratch import materialize
from roadflow.sources.stores import BatchTable
from roadflow.sources.topic import Topic

REPAIR_FLAGS = ("road_type_repaired", "zone_repaired")


def publish(readings: DataFrame, topic: Topic) -> None:
    """Publish every row to the topic in the wire format, without validation."""
    topic.publish(readings.select(wire_payload()))


def repair_rejects(
    raw_messages: DataFrame, roads: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Repair rejected messages by looking up their road type or zone in the road reference table.

    Each run appends a numbered batch to ``validated`` and ``quarantine`` in ``output_dir``. Messages
    repaired by an earlier run are skipped and the rest are retried. Returns all repaired readings
    and the messages quarantined by this run.
    """
    spark = raw_messages.sparkSession
    flags_ddl = ", ".join(f"{name} boolean" for name in REPAIR_FLAGS)
    validated_table = BatchTable(
        spark, f"{output_dir}/validated", f"{messages.VALIDATED_SCHEMA}, {flags_ddl}"
    )
    quarantine_table = BatchTable(
        spark, f"{output_dir}/quarantine", messages.DEAD_LETTER_SCHEMA, "json"
    )
    batch_id = 1 + max(validated_table.numbers(), default=0)

    rejected_df = messages.validate_messages(raw_messages).filter("NOT is_valid")
    pending_df = rejected_df.join(
        validated_table.read().select("message_id"), "message_id", "anti"
    )
    revalidated_df = materialize(messages.repair(pending_df, roads))
    validated_table.add(messages.enrich(revalidated_df, *REPAIR_FLAGS), batch_id)
    quarantine_table.add(messages.dead_letters(revalidated_df), batch_id)
    return validated_table.read(), quarantine_table.read().filter(
        f"batch_id = {batch_id}"
    )
