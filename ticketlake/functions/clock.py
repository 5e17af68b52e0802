"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.numbers import integer_divide, divide_half_up

MICROS_PER_HOUR = 3_600_000_000

# yyyy-MM-dd, T or a space, HH:mm:ss, then optional fractional seconds and an optional UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
_UTC_OFFSET = "+00:00"


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime, defaulting to the current time."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, defaulting to the current time."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        timestamp_literal(datetime(1970, 1, 1))
        + F.lit(timedelta(microseconds=1)) * micros
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp, such as a file's mtime, to UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(timestamp))


def _complete_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    start, end = (
        F.col(bound) if isinstance(bound, str) else bound for bound in (start, end)
    )
    return integer_divide(end - start, F.lit(unit))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in microseconds."""
    return _complete_units(start, end, timedelta(microseconds=1))


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return _complete_units(start, end, timedelta(seconds=1))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return elapsed hours, truncated toward zero: 00:59 to 01:01 is 0, 01:30 to 00:00 is -1."""
    return _complete_units(start, end, timedelta(hours=1))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Return elapsed 24-hour days, truncated toward zero."""
    return _complete_units(start, end, timedelta(days=1))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def to_centihours(micros: Column) -> Column:
    """Convert microseconds to hundredths of an hour, rounding half away from zero."""
    return divide_half_up(micros, F.lit(MICROS_PER_HOUR // 100))


def add_hours(timestamp: Column | str, hours: Column | str) -> Column:
    """Add a whole number of hours to ``timestamp``."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp + F.make_dt_interval(hours=hours)


def utc_date(column_name: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column_name).cast("date")


def week_start(column_name: str) -> Column:
    """Truncate a date or timestamp column to the date of that week's Monday."""
    return F.trunc(utc_date(column_name), "week")


def hour_start(column_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return add_hours(utc_date(column_name).cast("timestamp_ntz"), F.hour(column_name))


def day_number(day: Column, first_day: date) -> Column:
    """Return the number of days from ``first_day`` to ``day``, negative for earlier days."""
    return F.datediff(day, F.lit(first_day))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string to UTC, returning null for other formats and invalid dates.

    Spark's cast also accepts bare dates, padding and zone names, so the format is validated
    first. The cast validates an offset but ignores it, so the offset is subtracted afterwards.
    That is expensive, so it is skipped for the common ``+00:00`` offset.
    """
    suffix = F.substring(text, -6, 6)
    has_offset = F.substring(suffix, 1, 1).isin("+", "-")
    sign = F.when(suffix.startswith("-"), -1).otherwise(1)
    minutes = F.substring(suffix, 2, 2).try_cast("int") * 60 + F.substring(
        suffix, 5, 2
    ).try_cast("int")
    offset = F.make_dt_interval(mins=F.when(has_offset, sign * minutes).otherwise(0))
    unadjusted = F.substring_index(text, "+", 1).try_cast("timestamp_ntz")
    adjusted = text.try_cast("timestamp_ntz") - offset
    timestamp = F.when(text.endswith(_UTC_OFFSET), unadjusted).otherwise(adjusted)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Write a timestamp as ``2026-01-03T10:00:00+00:00``, cutting off fractions of a second."""
    truncated = F.substring_index(timestamp.cast("string"), ".", 1)
    return F.concat(F.replace(truncated, F.lit(" "), F.lit("T")), F.lit(_UTC_OFFSET))
