"""Expressions for timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestampdiff` convert these through the session time zone, and
are off by an hour at DST transitions. Nothing in this module depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Captures the date, a space or T, the time and optional fractional seconds, but not the UTC offset.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?\z"
)

# IANA names that Spark supports but Java omits from its available zone ids.
EXTRA_TIMEZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would read a naive datetime in the system zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_wall_time(text: Column) -> Column:
    """Parse an ISO 8601 string as `timestamp_ntz`, ignoring any offset; null if invalid."""
    return F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_leading_date(text: Column) -> Column:
    """Parse the first ten characters as a `yyyy-MM-dd` date; null if invalid."""
    return F.regexp_extract(text, r"^\d{4}-\d\d-\d\d", 0).try_cast("date")


def to_local_time(utc_time: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to local time in `timezone`, which may vary by row."""
    return F.convert_timezone(F.lit("UTC"), timezone, utc_time)


def is_valid_timezone(spark: SparkSession, column: str) -> Column:
    """Check that a column exactly matches an IANA time zone name supported by this session."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    names = [
        name
        for name in (*zone_ids, *EXTRA_TIMEZONES)
        if not name.startswith("SystemV/")
    ]
    return F.expr(f"`{column}` IN {tuple(sorted(names))}")


def to_epoch_minutes(time: Column) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounding down."""
    days = F.unix_date(time.cast("date")).cast("bigint")
    return days * 1440 + F.hour(time) * 60 + F.minute(time)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed. For example, 10:00:59 to 10:01:00 returns 1."""
    return to_epoch_minutes(end) - to_epoch_minutes(start)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def utc_now() -> Column:
    """Return the UTC start time of the query or micro-batch, truncated to seconds."""
    return from_epoch_seconds(F.unix_seconds(F.current_timestamp()))


def millisecond_text(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSS`, truncating to milliseconds."""
    seconds_prefix = F.rpad(time.cast("string"), 20, ".")
    millis = F.rpad(F.substring(time.cast("string"), 21, 3), 3, "0")
    return F.concat(seconds_prefix, millis)
