"""Timestamp, duration and UTC calendar functions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Date, "T" or a space, time, optional fractional seconds and an optional UTC offset. Year 0000 is rejected.
TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are treated as UTC, never as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def parse_timestamp(text: str) -> Column:
    """Parse a string column as a timestamp, returning null for malformed or invalid values."""
    return expr(parse_timestamp_sql(text))


def parse_timestamp_sql(text: str) -> str:
    """Return the SQL expression for `parse_timestamp`, for use in a view.

    A plain Spark cast would accept padding and partial dates, and would interpret strings without
    an offset in the session time zone instead of UTC.
    """
    has_zone = f"endswith({text}, 'Z') OR substring({text}, -6, 1) IN ('+', '-')"
    with_zone = f"if({has_zone}, {text}, concat({text}, 'Z'))"
    return f"CASE WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({with_zone} AS timestamp_ltz) END"


def max_timestamp() -> Column:
    """Return a sentinel later than any parseable timestamp, for comparing open-ended intervals."""
    return timestamp_micros(lit(4_000_000 * DAY))


def time_bucket(ts_col: str, width: int, shift: int = 0) -> Column:
    """Return the epoch-based bucket index of `ts_col` plus `shift`. `width` and `shift` are in microseconds."""
    micros = f"(unix_micros({ts_col}) + {shift})"
    return expr(f"({micros} - pmod({micros}, {width})) div {width}")


def utc_day(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(time_bucket(ts_col, DAY).cast("int"))


def utc_week(ts_col: str) -> Column:
    """Return the start date (Monday) of a timestamp column's UTC week."""
    return trunc(utc_day(ts_col), "week")


def utc_hour_of_day(ts_col: str) -> Column:
    """Return the UTC hour of a timestamp column, from 0 to 23."""
    return pmod(time_bucket(ts_col, HOUR), lit(24))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds from `start_col` to `end_col` as an integer, so sums are exact."""
    return expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from `start_col` to `end_col`, including the fractional part."""
    return micros_between(start_col, end_col) / SECOND
