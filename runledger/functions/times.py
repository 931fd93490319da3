"""Timestamp and duration helpers.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
``date_format``, ``date_trunc`` and ``timestamp_diff`` are avoided because they convert through
that zone and shift timestamps that fall in its daylight saving time (DST) gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.basics import ColumnOrName, to_column, coalesce_zero, floor_div

# Stored in the tables in place of a missing start or end time.
START_SENTINEL = datetime(1900, 1, 1)
END_SENTINEL = datetime(2999, 1, 1)

EPOCH = datetime(1970, 1, 1)
MAX_TIMESTAMP = datetime.max
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def to_naive_utc(moment: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def format_path_timestamp(moment: datetime) -> str:
    """Format a datetime for use in folder names that sort chronologically."""
    return f"{to_naive_utc(moment):%Y%m%dT%H%M%S.%f}"


def timestamp_lit(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def parse(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]``; return null for any other text.

    Input without an offset is treated as UTC. Fractional seconds are truncated to microseconds.
    """
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, pos, 2).try_cast("int") for pos in (-5, -2))
    offset = hours * 60 + minutes
    minutes_to_utc = F.when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    return F.timestamp_add("MINUTE", minutes_to_utc, local_time)


def is_unreadable(text: ColumnOrName) -> Column:
    """Return true if the text cannot be parsed as a timestamp. Null input returns false."""
    return to_column(text).isNotNull() & parse(text).isNull()


def coalesce_start(moment: ColumnOrName) -> Column:
    return F.coalesce(moment, timestamp_lit(START_SENTINEL))


def coalesce_end(moment: ColumnOrName) -> Column:
    return F.coalesce(moment, timestamp_lit(END_SENTINEL))


def plain_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    text = to_column(moment).cast("string")
    return F.rpad(
        F.concat(F.substring(text, 1, 19), F.lit("."), F.substring(text, 21, 6)),
        26,
        "0",
    )


def iso_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting a zero fraction."""
    trimmed = F.replace(plain_text(moment), F.lit(".000000"))
    return F.concat(F.translate(trimmed, " ", "T"), F.lit("+00:00"))


def duration_text(milliseconds: ColumnOrName) -> Column:
    """Format a duration as ``HH:MM:SS``, rounded down. Hours can exceed 24; null counts as 0."""
    duration_ms = coalesce_zero(milliseconds)
    return F.format_string(
        "%02d:%02d:%02d",
        floor_div(duration_ms, 3_600_000),
        F.pmod(floor_div(duration_ms, 60_000), F.lit(60)),
        F.pmod(floor_div(duration_ms, 1_000), F.lit(60)),
    )


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MICROSECOND
) -> Column:
    """Return ``end - start`` in whole units, rounded down."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18, 6)")
    microseconds = (seconds * 1_000_000).cast("bigint")
    return (
        microseconds
        if unit == MICROSECOND
        else floor_div(microseconds, unit // MICROSECOND)
    )


def time_bucket_index(moment: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return elapsed(timestamp_lit(EPOCH), moment, bucket_size)


def date_of(moment: ColumnOrName) -> Column:
    return to_column(moment).cast("date")


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), date_of(moment).cast("timestamp_ntz")
    )


def minute_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_add("MINUTE", F.minute(moment), hour_of(moment))


def utc_to_local(moment: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), to_column(zone), moment)


def local_to_utc(
    day: ColumnOrName, hour: Column, minute: Column, zone: ColumnOrName
) -> Column:
    """Convert a local date and time to UTC. Return null if the time or the zone is invalid.

    A time in a DST gap shifts forward an hour; an ambiguous time resolves to its first occurrence.
    """
    fields = (
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        hour.try_cast("int"),
        minute.try_cast("int"),
    )
    zoned = F.try_make_timestamp_ltz(*fields, F.lit(0), to_column(zone))
    return F.timestamp_add("SECOND", F.unix_seconds(zoned), timestamp_lit(EPOCH))


def is_valid_time_zone(name: ColumnOrName) -> Column:
    return local_to_utc(
        date_of(timestamp_lit(EPOCH)), F.lit(0), F.lit(0), name
    ).isNotNull()
