"""Partition layout and path encoding for the lake.

Paths are relative to the lake root. Tables and reports show them decoded, such as
``year=2024/month=02/day=28/zone=Pré_Vantou/``. On disk they are percent-encoded, so that zones
differing only in Unicode normalization do not collide, and no character or locale can fail a write. A name
too long for a file system is stored under a hashed alias, which the lake's name registry resolves.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path templates for day and zone partitions, and the internal folders alongside them.
DAY_FOLDER = "year=%s/month=%s/day=%s/"
DATED_FOLDER = DAY_FOLDER + "zone=%s/"
ERROR_FOLDER = "_error/unknown_date/"
ARCHIVE_FOLDER = "_archive/"
TEMPORARY_FOLDER = "_tmp/"
SUPERSEDED_FOLDER = "_superseded/"
# Cannot collide with an encoded path, as leading underscores below the top level are always escaped.
NAMES_FOLDER = "_names/_long/"
UNKNOWN = "unknown"

SCAN_DEPTH = 4
DATA_SUFFIX = ".json"
ALIAS_MARKER = "~~"

_DAY_PREFIX_PATTERN = r"\Ayear=(\d{4})/month=(\d\d)/day=(\d\d)/"
_PARTITION_PATTERN = _DAY_PREFIX_PATTERN + r"zone=([^/]*)/\z"
_MAX_NAME_LENGTH = 200


def zone_key(zone: Column) -> Column:
    """Convert a zone to its partition value by replacing slashes and spaces with underscores."""
    return F.translate(zone, "/ ", "__")


def dated_folder(event_time: Column, zone: Column) -> Column:
    """Build the partition path from a zone and the date part of a well-formed time, ignoring its offset."""
    values = (
        F.substring(event_time, 1, 4),
        F.substring(event_time, 6, 2),
        F.substring(event_time, 9, 2),
        F.coalesce(zone_key(zone), F.lit(UNKNOWN)),
    )
    *prefixes, suffix = map(F.lit, DATED_FOLDER.split("%s"))
    return F.concat(*(part for pair in zip(prefixes, values) for part in pair), suffix)


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash."""
    basename = F.substring_index(path, "/", -1)
    return F.left(path, F.length(path) - F.length(basename))


def is_live_data_file(path: Column | str) -> Column:
    """Return whether a path is a live data file rather than an error, archived or partially copied file."""
    return F.rlike(path, F.lit(rf"\A(?:[^/]*+/){{{SCAN_DEPTH}}}[^/]*\{DATA_SUFFIX}\z"))


def folder_date(path: Column | str) -> Column:
    """Parse the partition date from a path's prefix; null if missing or invalid."""
    parts = [F.regexp_extract(path, _DAY_PREFIX_PATTERN, group) for group in (1, 2, 3)]
    return F.when(parts[0] > "0000", F.concat_ws("-", *parts).try_cast("date"))


def partition_values(folder: Column) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day`` and ``zone_key`` from a partition path; null for other paths."""
    column_types = {"year": "int", "month": "int", "day": "int", "zone_key": "string"}
    is_partition = folder.rlike(_PARTITION_PATTERN)
    return {
        name: F.when(
            is_partition,
            F.regexp_extract(folder, _PARTITION_PATTERN, group).try_cast(dtype),
        )
        for group, (name, dtype) in enumerate(column_types.items(), start=1)
    }


def replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply ``(old, new)`` replacements in order. Unlike ``translate``, this never decodes the string."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def stored_path(path: Column | str) -> Column:
    """Encode a logical path into its on-disk form.

    Segments that Spark would hide or a file system would resolve (``_x``, ``.x``, ``..``, the empty
    string) are escaped too, except for the top-level internal folders. An overlong segment becomes
    :data:`ALIAS_MARKER` plus a hash of that segment alone, so all files in a folder share its alias.
    """
    replacements = (
        ("+", "%20"),
        ("*", "%2A"),
        ("%3D", "="),
        ("%2F", "/"),
        ("/_", "/%5F"),
    )
    prefixed = F.concat(F.lit("/"), replace_all(F.url_encode(path), *replacements))
    encoded = F.substr(
        replace_all(prefixed, ("/.", "/%2E"), ("//", "/%/"), ("//", "/%/")), F.lit(2)
    )

    def alias_if_too_long(segment: Column) -> Column:
        suffix = F.when(segment.endswith(DATA_SUFFIX), DATA_SUFFIX)
        alias = F.concat_ws(
            "", F.lit(ALIAS_MARKER), F.substring(F.sha2(segment, 256), 1, 40), suffix
        )
        return F.when(F.length(segment) < _MAX_NAME_LENGTH, segment).otherwise(alias)

    aliased = F.array_join(F.transform(F.split(encoded, "/"), alias_if_too_long), "/")
    return F.when(3 * F.octet_length(path) < _MAX_NAME_LENGTH, encoded).otherwise(
        aliased
    )


def encode_file_path(path: Column | str) -> Column:
    """Apply :func:`stored_path` to a file whose name may be empty, as in object store folder markers."""
    return F.regexp_replace(stored_path(path), r"(?<![^/])\z", "%")


def decode_path(encoded: Column) -> Column:
    """Reverse :func:`stored_path`. Unencoded paths written by other tools are returned unchanged."""
    text = F.regexp_replace(
        replace_all(encoded, ("+", "%2B")), r"(?<![^/])%(?![^/])", ""
    )
    return F.coalesce(F.when(encoded.contains("%"), F.try_url_decode(text)), encoded)


def split_path(path: Column | str) -> tuple[Column, Column, Column]:
    """Split a path into its archive prefix (if any), folder and file name."""
    prefix = F.regexp_extract(path, rf"\A(?:{ARCHIVE_FOLDER})*+", 0)
    return (
        prefix,
        F.substr(parent_folder(path), F.length(prefix) + 1),
        F.substring_index(path, "/", -1),
    )
