"""Data quality, throughput and schema drift reports for incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock, payload
from roadflow.functions.numbers import percentage
from roadflow.operators.messages import classify_payloads
from roadflow.operators.sequences import with_running_totals
from roadflow.schemas import READING_TYPES
from roadflow.scratch import checkpoint, materialize

AUDIT_BATCH_SIZE = 100
_BATCHES_PER_BLOCK = 10_000


def compute_daily_quality(validation_results: DataFrame) -> DataFrame:
    """Count processed, valid and invalid messages per arrival date, with a grand total row labelled ``all``."""
    return (
        validation_results.groupBy(clock.slot("broker_time", clock.DAY).alias("day"))
        .agg(F.expr("count(*) AS messages"), F.expr("count_if(is_valid) AS valid"))
        .rollup("day")
        .agg(F.expr("sum(messages) AS messages"), F.expr("sum(valid) AS valid"))
        .select(
            F.coalesce(
                clock.epoch_day_to_date(F.col("day")).cast("string"), F.lit("all")
            ).alias("broker_date"),
            F.col("messages").alias("messages_processed"),
            F.col("valid").alias("valid_messages"),
            F.expr("messages - valid AS invalid_messages"),
            percentage("valid", "messages").alias("valid_percentage"),
        )
    )


def counters(validation_results: DataFrame) -> DataFrame:
    """Compute both consumers' counters over all messages. Returns no row for empty input; supports streams."""
    return (
        validation_results.selectExpr(
            "count(*) AS messages_processed",
            "count_if(is_valid) AS valid_messages",
            "count_if(NOT is_valid) AS invalid_messages",
            "count_if(lands) AS messages_written",
            "count_if(NOT lands) AS messages_failed",
            "max(broker_time) AS latest",
        )
        .filter("messages_processed > 0")
        .withColumn(
            "valid_percentage", percentage("valid_messages", "messages_processed")
        )
        .withColumn("last_broker_time", F.col("latest"))
        .drop("latest")
    )


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute message rate and volume per topic partition; the null partition row covers the whole topic."""
    time_bounds = (F.expr("min(first) AS first"), F.expr("max(last) AS last"))
    return (
        messages.withColumns(
            {"first": F.col("broker_time"), "last": F.col("broker_time")}
        )
        .groupBy(
            clock.slot("broker_time", clock.MINUTE).alias("minute"), "topic_partition"
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(octet_length(payload)) AS bytes"),
            *time_bounds,
        )
        .groupingSets(
            [["minute", "topic_partition"], ["minute"]], "minute", "topic_partition"
        )
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("sum(bytes) AS bytes"),
            *time_bounds,
        )
        .groupBy("topic_partition")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("coalesce(sum(bytes), 0) AS payload_bytes"),
            F.expr("max(messages) AS peak_minute_messages"),
            clock.micros_between("min(first)", "max(last)").alias("elapsed"),
        )
        .selectExpr(
            "topic_partition",
            "messages",
            "payload_bytes",
            f"elapsed / {clock.SECOND} AS elapsed_seconds",
            f"coalesce(round(try_divide(messages * {clock.SECOND}D, elapsed), 2), 0)"
            " AS messages_per_second",
            "peak_minute_messages",
        )
    )


def audit_landing(
    validation_results: DataFrame, batch_size: int = AUDIT_BATCH_SIZE
) -> DataFrame:
    """Summarize data lake write outcomes per batch of ``batch_size`` offsets, with running totals."""
    batches = validation_results.groupBy(
        "topic_partition",
        F.expr(
            f"(topic_offset - pmod(topic_offset, {batch_size})) div {batch_size} AS batch_no"
        ),
    ).agg(
        F.expr("count(*) AS total"),
        F.expr("count_if(lands) AS success"),
        F.expr("count_if(NOT lands) AS failed"),
        F.expr("count(DISTINCT if(lands, folder, NULL)) AS folders"),
    )
    return with_running_totals(
        batches,
        key="topic_partition",
        block=F.expr(f"batch_no div {_BATCHES_PER_BLOCK}"),
        order=["batch_no"],
        amounts={
            "messages_received": "total",
            "messages_written": "success",
            "messages_failed": "failed",
            "batches_written": F.lit(1),
        },
    )


def validator_disagreement(validation_results: DataFrame) -> DataFrame:
    """Cross-tabulate the results of the strict and storage validators."""
    reason_counts, metrics = checkpoint(
        validation_results.fillna("ok", ["strict_reason", "storage_reason"])
        .groupBy("strict_reason", "storage_reason")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(message_id) AS first_message_id"),
        ),
        F.expr("coalesce(sum(messages), 0) AS total"),
    )
    return reason_counts.selectExpr(
        "strict_reason",
        "storage_reason",
        "messages",
        f"messages / {metrics['total']} AS share",
        "first_message_id",
        "(strict_reason = 'ok') <> (storage_reason = 'ok') AS disagree",
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times of each (top-level field, JSON type) pair."""
    fields = (
        classify_payloads(messages)
        .filter("status = 'object'")
        .selectExpr(
            "broker_time",
            "posexplode_outer(from_json(payload, 'map<string, variant>')) AS (place, field_name, value)",
        )
    )
    json_type = F.when(F.col("value").isNull(), "null").otherwise(
        payload.json_type("value")
    )
    field_stats = materialize(
        fields.groupBy("field_name", json_type.alias("json_type")).agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(coalesce(place, 0) = 0) AS objects_opened"),
            F.expr("min(broker_time) AS first_seen"),
            F.expr("max(broker_time) AS last_seen"),
        )
    )
    expected = [
        f"{'string' if t == 'string' else 'number'} {name}"
        for name, t in READING_TYPES.items()
    ]
    return field_stats.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "messages",
        (F.col("messages") / field_stats.agg(F.sum("objects_opened")).scalar()).alias(
            "share"
        ),
        "first_seen",
        "last_seen",
        F.concat_ws(" ", "json_type", "field_name").isin(expected).alias("is_expected"),
    )


def compute_sensor_reject_rates(validation_results: DataFrame) -> DataFrame:
    """Compute each sensor's strict validation failure rate and most common rejection reason."""
    rejected_filter = "FILTER (WHERE strict_reason IS NOT NULL)"
    return (
        validation_results.groupBy("sensor_id", "strict_reason")
        .agg(F.expr("count(*) AS messages"), F.expr("max(broker_time) AS latest"))
        .groupBy("sensor_id")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr(f"coalesce(sum(messages) {rejected_filter}, 0) AS rejected"),
            F.expr(f"min(struct(-messages, strict_reason)) {rejected_filter} AS top"),
            F.expr(f"max(latest) {rejected_filter} AS last_rejected_at"),
        )
        .selectExpr(
            "sensor_id",
            "messages",
            "rejected",
            "rejected / messages AS reject_share",
            "top.strict_reason AS top_reason",
            "last_rejected_at",
        )
    )


def get_consumer_positions(receipts: DataFrame) -> DataFrame:
    """Derive a consumer's offset position in each topic partition from its receipts."""
    return (
        receipts.groupBy("topic_partition")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("sum(accepted) AS accepted"),
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(next_offset) AS next_offset"),
        )
        .withColumn("missing_offsets", F.expr("next_offset - first_offset - messages"))
    )
