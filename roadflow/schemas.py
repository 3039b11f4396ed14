"""Explicit input schemas, which avoid an extra pass for schema inference."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema string."""
    return tuple(column.split()[0] for column in schema.split(", "))


# The ten fields of a sensor reading, in wire order.
READING_TYPES = {
    "sensor_id": "string",
    "road_id": "string",
    "road_type": "string",
    "zone": "string",
    "lane": "string",
    "vehicle_count": "int",
    "average_speed": "double",
    "occupancy_rate": "double",
    "event_time": "string",
    "timestamp": "bigint",
}
READING_FIELDS = tuple(READING_TYPES)
MEASURES = ("vehicle_count", "average_speed", "occupancy_rate")
READING_SCHEMA = to_ddl(READING_TYPES)

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, topic_offset bigint, broker_time timestamp, "
    "payload string"
)

TABLE_SCHEMAS = {
    "lake_readings": f"reading_id bigint, {READING_SCHEMA}, ingestion_time timestamp",
    "topic_messages": MESSAGE_SCHEMA,
    "lake_files": "file_path string, modified_at timestamp, content string",
    "roads": "road_id string, road_type string, zone string, length_m int, speed_limit int",
    "road_links": "from_road_id string, to_road_id string",
    "sensor_installs": (
        "install_id bigint, sensor_id string, road_id string, lane string, "
        "installed_at timestamp, removed_at timestamp"
    ),
    "incident_reports": (
        "incident_id bigint, road_id string, kind string, started_at timestamp, "
        "cleared_at timestamp, reported_at timestamp, note string"
    ),
}
