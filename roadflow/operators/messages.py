"""Decode, validate and route raw messages. All operators support both batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import layout, payload, validation
from roadflow.functions.numbers import round_two_places
from roadflow.operators.common import with_pushdown_barrier
from roadflow.operators.readings import with_event_timestamp, with_grade
from roadflow.schemas import READING_SCHEMA, READING_FIELDS

ARRIVAL_ORDER = ("broker_time", "message_id")
DEAD_LETTER_ERROR = "Validation failed"

_POSITION_SCHEMA = "message_id bigint, topic_partition int, topic_offset bigint"
VALIDATED_SCHEMA = f"{_POSITION_SCHEMA}, {READING_SCHEMA}, ingestion_time timestamp, year int, month int, day int, hour int"
DEAD_LETTER_SCHEMA = f"{_POSITION_SCHEMA}, original_data string, error string, reason string, timestamp timestamp"


def classify_payloads(messages_df: DataFrame) -> DataFrame:
    """Add each payload's ``status`` and, for JSON objects, ``key_count``, without extracting field values."""
    payload_col = F.col("payload")
    status = F.when(payload.has_canonical_layout(payload_col), "object").otherwise(
        payload.status(payload_col, payload.parse_strict_json(payload_col))
    )
    key_count = F.expr(
        "if(status = 'object', array_size(json_object_keys(payload)), NULL)"
    )
    return messages_df.withColumn("status", status).withColumn("key_count", key_count)


@cache
def _build_parser_columns() -> dict[str, Column]:
    payload_col = F.col("payload")
    return {
        "sent": payload.parse_raw_fields(payload_col),
        "unusual": F.when(
            ~payload.has_canonical_layout(payload_col),
            payload.inspect_payload(payload_col),
        ),
    }


def decode(messages_df: DataFrame, with_stored: bool = False) -> DataFrame:
    """Parse each ``payload``. Malformed payloads never raise an error.

    Adds ``status`` and, for JSON objects, the ten reading fields and ``event_timestamp``. Numeric
    strings are cast and a missing lane gets the default. Information lost in conversion is preserved
    in ``sent_count`` (the count before truncation) and in the key lists ``absent`` and ``mistyped``;
    see :func:`roadflow.functions.payload.inspect_payload`. ``with_stored`` reuses the parsed payload
    to add ``stored``, a struct of the fields as a lake scan would read them.
    """
    field_exprs = {name: f"sent.{name}" for name in READING_FIELDS}
    field_exprs["lane"] = f"coalesce(sent.lane, '{validation.DEFAULT_LANE}')"
    for name, data_type in payload.NUMERIC_TYPES.items():
        field_exprs[name] = (
            f"if(unusual IS NULL, {data_type}(sent.{name}), unusual.{name})"
        )
    parsed_df = messages_df.withColumns(_build_parser_columns()).withColumn(
        "sent", F.expr("if(unusual.status <> 'object', NULL, sent)")
    )
    extra = (
        {"stored": payload.parse_stored_fields(F.col("payload"), F.col("sent"))}
        if with_stored
        else {}
    )
    decoded_df = parsed_df.withColumns(extra).selectExpr(
        *messages_df.columns,
        *extra,
        "coalesce(unusual.status, 'object') AS status",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        "coalesce(sent.vehicle_count, unusual.vehicle_count) AS sent_count",
        "coalesce(unusual.absent, array()) AS absent",
        "coalesce(unusual.mistyped, array()) AS mistyped",
    )
    added_cols = decoded_df.columns[len(messages_df.columns) :]
    return with_event_timestamp(with_pushdown_barrier(decoded_df, *added_cols))


@cache
def _folder() -> Column:
    is_routable = F.col("event_timestamp").isNotNull() & ~F.array_contains(
        "mistyped", "zone"
    )
    partition_path = layout.dated_folder(F.col("event_time"), F.col("zone"))
    return F.when(is_routable, partition_path).otherwise(layout.ERROR_FOLDER)


def validate_messages(messages_df: DataFrame, with_stored: bool = False) -> DataFrame:
    """:func:`decode` messages and add validation results for the ingestor and the lake writer.

    ``strict_reason`` and ``storage_reason`` name the first failed rule, or are null. ``folder`` is
    the target lake folder. ``is_valid`` is true if the ingestor accepts the message, and ``lands``
    is true if the lake writer stores it in a date partition.
    """
    validated_df = decode(messages_df, with_stored).withColumns(
        {
            "strict_reason": validation.strict_reason(),
            "storage_reason": validation.storage_reason(),
            "folder": _folder(),
        }
    )
    return validated_df.selectExpr(
        "*",
        "strict_reason IS NULL AS is_valid",
        f"storage_reason IS NULL AND folder <> '{layout.ERROR_FOLDER}' AS lands",
    )


def get_valid_readings(messages_df: DataFrame) -> DataFrame:
    """Return the messages that pass strict validation as readings with a congestion grade."""
    valid_df = validate_messages(messages_df).filter("is_valid")
    return with_grade(
        valid_df.select(*ARRIVAL_ORDER, *READING_FIELDS, "event_timestamp")
    )


def enrich(assessed: DataFrame, *extra: str) -> DataFrame:
    """Convert valid messages to validated-table rows, taking date parts from ``event_time`` as written."""
    return assessed.filter("is_valid").selectExpr(
        "message_id",
        "topic_partition",
        "topic_offset",
        *READING_FIELDS,
        "current_timestamp() AS ingestion_time",
        "int(substring(event_time, 1, 4)) AS year",
        "int(substring(event_time, 6, 2)) AS month",
        "int(substring(event_time, 9, 2)) AS day",
        "coalesce(try_cast(substring(event_time, 12, 2) AS int), 0) AS hour",
        *extra,
    )


def dead_letters(assessed: DataFrame) -> DataFrame:
    """Convert rejected messages to dead-letter records with the original payload and failure reason."""
    return assessed.filter("NOT is_valid").selectExpr(
        "message_id",
        "topic_partition",
        "topic_offset",
        "payload AS original_data",
        f"'{DEAD_LETTER_ERROR}' AS error",
        "strict_reason AS reason",
        "current_timestamp() AS timestamp",
    )


def to_lake_lines(assessed: DataFrame) -> DataFrame:
    """Return the messages that pass storage validation, adding the single-line payload as ``line``."""
    storable_df = assessed.filter("storage_reason IS NULL")
    return storable_df.withColumn("line", payload.to_single_line(F.col("payload")))


def with_event_key(assessed: DataFrame) -> DataFrame:
    """Add ``event_key``, the upsert key that lets a resent reading overwrite the earlier one.

    The format is ``<sensor>_<timestamp>.json``. A missing timestamp falls back to the arrival time,
    and a message with an invalid sensor or timestamp is keyed by its arrival time alone.
    """
    arrival_millis = F.unix_millis("broker_time")
    sensor_id = F.when(
        ~F.array_contains("mistyped", "sensor_id"), F.translate("sensor_id", "/", "_")
    )
    event_millis = F.when(
        F.array_contains("absent", "timestamp"), arrival_millis
    ).otherwise(F.col("timestamp"))
    stem = F.coalesce(
        F.concat(sensor_id, F.lit("_"), event_millis),
        F.concat(F.lit(f"{layout.UNKNOWN}_"), arrival_millis),
    )
    return assessed.withColumn("event_key", F.concat(stem, F.lit(layout.DATA_SUFFIX)))


def alerts(readings_df: DataFrame) -> DataFrame:
    """Return one alert for each congested reading from :func:`get_valid_readings`."""
    return readings_df.filter("is_congested").select(
        "message_id",
        "zone",
        "road_id",
        "congestion_level",
        round_two_places("occupancy_rate").alias("current_occupancy"),
        round_two_places("average_speed").alias("avg_speed"),
        "vehicle_count",
        F.col("event_time").alias("timestamp"),
        F.current_timestamp().alias("alert_time"),
    )


def repair(rejected_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Replace an invalid road type or a missing zone from the road registry, then revalidate.

    Takes and returns :func:`validate_messages` rows, adding ``road_type_repaired`` and ``zone_repaired``.
    """
    lookup_df = roads_df.selectExpr(
        "road_id",
        "road_type AS listed_road_type",
        "zone AS listed_zone",
        "true AS listed",
        "0L AS salt",
    )
    checks = {
        "road_type": F.col("road_type").isin(*validation.ROAD_TYPES),
        "zone": F.col("zone") != "",
    }
    is_registered = F.col("listed").isNotNull()
    # Salt null road IDs to avoid join skew: they may be most of the rejected rows and never match anyway.
    return (
        rejected_df.withColumn("salt", F.expr("if(road_id IS NULL, message_id, 0)"))
        .join(lookup_df, ["road_id", "salt"], "left")
        .withColumns(
            {
                f"{name}_repaired": is_registered & ~check.eqNullSafe(True)
                for name, check in checks.items()
            }
        )
        .withColumns(
            {
                name: F.expr(f"if({name}_repaired, listed_{name}, {name})")
                for name in checks
            }
        )
        .withColumn("strict_reason", validation.strict_reason())
        .withColumn("is_valid", F.col("strict_reason").isNull())
        .drop("listed", "listed_road_type", "listed_zone", "salt")
    )
