"""Ingestion queries: message decoding, validation, streaming ingestion and ingestion reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.jobs import replays
from roadflow.operators import ingest_stats, messages
from roadflow.plans import inputs
from roadflow.schemas import READING_SCHEMA, READING_FIELDS
from roadflow.scratch import new_scratch_folder
from roadflow.sources.tables import read_table
from roadflow.sources.topic import FolderTopic
from roadflow.streaming.consumers import Ingestor


def _load_object_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_validation_results(spark, data_dir).filter("status = 'object'")


def _run_ingestor(spark: SparkSession, data_dir: str) -> Ingestor:
    return Ingestor(
        spark, inputs.topic(data_dir), new_scratch_folder(spark, "ingestor")
    ).drain()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as a JSON object, other JSON, empty or malformed, and count its keys."""
    classified_df = messages.classify_payloads(
        inputs.load_raw_messages(spark, data_dir)
    )
    return classified_df.select("message_id", "status", "key_count")


def coerce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON object into a typed reading, casting numeric strings without range checks."""
    return _load_object_messages(spark, data_dir).select("message_id", *READING_FIELDS)


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the ingestor's rules and report the first failed rule."""
    validation_df = inputs.load_validation_results(spark, data_dir)
    return validation_df.selectExpr("message_id", "is_valid", "strict_reason AS reason")


def validate_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the lake writer's more lenient rules and report the first failed rule."""
    return inputs.load_validation_results(spark, data_dir).selectExpr(
        "message_id", "storage_reason IS NULL AS is_valid", "storage_reason AS reason"
    )


def partition_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake partition folder for each JSON object, valid or not."""
    return _load_object_messages(spark, data_dir).select("message_id", "folder")


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert key (sensor and timestamp) for each JSON object."""
    return messages.with_event_key(_load_object_messages(spark, data_dir)).select(
        "message_id", "event_key"
    )


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid reading's local year, month, day and hour, without converting to UTC."""
    enriched_df = messages.enrich(inputs.load_validation_results(spark, data_dir))
    return enriched_df.select(
        "message_id", "event_time", "year", "month", "day", "hour"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the ingestor and return its table of valid, enriched readings."""
    validated_df = _run_ingestor(spark, data_dir).validated.read()
    return validated_df.drop("topic_partition", "topic_offset", "batch_id")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the ingestor and return its dead letters with payload and rejection reason."""
    return _run_ingestor(spark, data_dir).dead_letters.read().drop("batch_id")


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages that become valid after looking up road type or zone in the roads table."""
    recovered_df, _ = replays.repair_rejects(
        inputs.load_raw_messages(spark, data_dir),
        read_table(spark, data_dir, "roads"),
        new_scratch_folder(spark, "repair"),
    )
    return recovered_df.select("message_id", *READING_FIELDS, *replays.REPAIR_FLAGS)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reading history to a topic, then read back and decode the messages."""
    topic = FolderTopic(new_scratch_folder(spark, "topic"))
    replays.publish(inputs.history(spark, data_dir), topic)
    return (
        topic.retained(spark)
        .withColumn("fields", F.from_json("payload", READING_SCHEMA))
        .selectExpr(
            "payload", "array_size(json_object_keys(payload)) AS key_count", "fields.*"
        )
    )


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages processed, accepted and rejected by the ingestor, per day and overall."""
    return ingest_stats.compute_daily_quality(
        inputs.load_validation_results(spark, data_dir)
    )


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message rate, volume and peak minute per topic partition and for the whole topic."""
    return ingest_stats.compute_throughput(inputs.topic(data_dir).retained(spark))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count written and failed messages per 100 offsets of each partition, with running totals."""
    return ingest_stats.audit_landing(inputs.load_validation_results(spark, data_dir))


def validator_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and storage validation results to identify suspect readings that reach the KPIs."""
    return ingest_stats.validator_disagreement(
        inputs.load_validation_results(spark, data_dir)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types observed in payloads, and when each was first and last seen."""
    return ingest_stats.detect_schema_drift(inputs.load_raw_messages(spark, data_dir))


def sensor_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's message rejection rate and most frequent rejection reason."""
    return ingest_stats.compute_sensor_reject_rates(
        inputs.load_validation_results(spark, data_dir)
    )
