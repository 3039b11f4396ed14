"""Event-time parsing and UTC date and time helpers.

All functions work on epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.choices import first_match

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Time-of-day labels and their inclusive hour ranges.
TIME_PERIODS = {
    "Matin (7h-9h)": (7, 9),
    "Midi (12h-14h)": (12, 14),
    "Soir (17h-19h)": (17, 19),
}
OTHER_PERIOD = "Autre"
MORNING_PEAK = TIME_PERIODS["Matin (7h-9h)"]

# YYYY-MM-DD, alone or with HH[:MM[:SS[.fff[fff]]]] and an optional offset of at most 18 hours.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d\d\d(?:\d\d\d)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?"
_ISO_TIME_PATTERN = rf"\A({_DATE_PATTERN}(?:[T ]\d\d(?::\d\d(?:{_SECONDS_PATTERN})?)?|\z)){_OFFSET_PATTERN}\z"
_ISO_TIME_WITH_SECONDS_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
)


def epoch_micros(dt: date | datetime) -> int:
    """Convert a Python date or datetime to epoch microseconds, treating naive values as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def instant(dt: date | datetime) -> Column:
    """Build a timestamp literal; see :func:`epoch_micros`."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def parse_event_time(event_time: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, assuming UTC if it has no offset; null if malformed.

    Spark's cast is too lenient, requires seconds before an offset, and assumes the session time zone.
    The string is therefore validated and normalized first, with a fast path for full timestamps in a UTC session.
    """
    local_time = F.regexp_extract(event_time, _ISO_TIME_PATTERN, 1)
    suffix_pos = F.nullif(F.length(local_time), F.lit(0)) + 1
    offset = F.substr(event_time, suffix_pos)
    normalized = F.concat(
        local_time,
        F.substr(F.lit("0001-01-01T00:00:00"), suffix_pos),
        F.when(offset == "", "Z").otherwise(offset),
    )
    can_cast = F.current_timezone().isin("UTC", "Etc/UTC", "GMT") & event_time.rlike(
        _ISO_TIME_WITH_SECONDS_PATTERN
    )
    return F.when(can_cast, event_time).otherwise(normalized).try_cast("timestamp")


def slot(time_col: str, width: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``width`` microseconds that contains a timestamp."""
    return F.expr(
        f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {width})) div {width}"
    )


def slot_start(slot_index: Column, width: int) -> Column:
    """Return the start timestamp of a :func:`slot`."""
    return F.timestamp_micros(slot_index * width)


def add_micros(time_col: str, micros: int) -> Column:
    """Add a fixed number of microseconds to a timestamp."""
    return F.expr(f"timestamp_micros(unix_micros({time_col}) + {micros})")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(time_col: str) -> Column:
    """Return a timestamp's UTC date as a ``yyyy-MM-dd`` string."""
    return epoch_day_to_date(slot(time_col, DAY)).cast("string")


def utc_hour(time_col: str) -> Column:
    """Return a timestamp's UTC hour of the day."""
    return F.expr(f"int(pmod(unix_micros({time_col}), {DAY}) div {HOUR})")


def is_weekend(time_col: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(epoch_day_to_date(slot(time_col, DAY))) >= 5


def time_period(hour_col: str) -> Column:
    """Map an hour to its time-of-day label."""
    cases = (
        (F.col(hour_col).between(*hours), label)
        for label, hours in TIME_PERIODS.items()
    )
    return first_match(cases, OTHER_PERIOD)
