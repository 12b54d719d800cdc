"""Helpers for instants, dates and load timestamps.

Spark formats and truncates timestamps in the session time zone. These helpers use epoch seconds
instead, so results don't depend on where a job runs.
"""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hourlake import defaults

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS = 1_000_000
MAX_DAYS_BACK = 36_500

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def resolve_now(now: datetime | None = None) -> datetime:
    """Return ``now`` in UTC, defaulting to the current time. Naive values are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def today(now: datetime | None = None, zone: str = defaults.ZONE) -> date:
    """Return the local date in ``zone`` at ``now``."""
    return resolve_now(now).astimezone(ZoneInfo(zone)).date()


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def two_digits(number: Column) -> Column:
    """Zero-pad a number below 100 to a two-digit string."""
    return lpad(number.cast("string"), 2, "0")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date_strict(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other input."""
    return when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def _since_epoch(timestamp_ntz: Column) -> Column:
    return timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_epoch_seconds(text: Column, pattern: str) -> Column:
    """Parse a naive timestamp to epoch seconds; null unless it is valid and matches ``pattern``."""
    seconds = _since_epoch(text.try_cast("timestamp_ntz")).cast("long")
    return when(matches_fully(text, pattern), seconds)


def load_timestamp_to_seconds(load_timestamp: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` load timestamp to epoch seconds; null for any other input."""
    return parse_epoch_seconds(load_timestamp, DATE_PATTERN + r"T\d\d:\d\d:\d\d")


def naive_as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as a UTC instant."""
    micros = _since_epoch(timestamp_ntz).cast("decimal(19,6)") * MICROS
    return timestamp_micros(micros.cast("long"))


def seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor_div(seconds, DAY_SECONDS).cast("int"))


def format_epoch_seconds(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH:mm:ss``."""
    time_fields = (
        two_digits(pmod(floor_div(seconds, unit_seconds), lit(modulus)))
        for unit_seconds, modulus in ((HOUR_SECONDS, 24), (60, 60), (1, 60))
    )
    return concat(
        seconds_to_date(seconds).cast("string"), lit("T"), concat_ws(":", *time_fields)
    )


def load_stamp(instant: Column) -> Column:
    """Format an instant as a raw table load timestamp: UTC, second precision, no offset."""
    return format_epoch_seconds(unix_seconds(instant))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return seconds_to_date(unix_seconds(instant))


def zone_offset(seconds: Column, zone: str = defaults.ZONE) -> Column:
    """Return the UTC offset of ``zone``, in seconds, at an instant given in epoch seconds."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone)) - seconds


def zoned_date(instant: Column, zone: str = defaults.ZONE) -> Column:
    """Return the local date of an instant in ``zone``."""
    return utc_date(from_utc_timestamp(instant, zone))


def lookback_window(instant: Column, days_back: Column) -> tuple[Column, Column]:
    """Return the start and end dates for a request made at ``instant``.

    The end date is the UTC date, not the local one. If ``days_back`` is null, negative or greater
    than ``MAX_DAYS_BACK``, the default is used.
    """
    lookback_days = when(days_back.between(0, MAX_DAYS_BACK), days_back).otherwise(
        defaults.DAYS_BACK
    )
    end_date = utc_date(instant)
    return date_sub(end_date, lookback_days), end_date
