"""Parse user-entered dates and compute the time elapsed since them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    when,
)

from hourlake.functions import clock

_DATETIME_INPUT_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?"


def parse_instant(text: Column) -> Column:
    """Parse ``year-month-day``, with an optional ``hour:minute:second``, as UTC.

    Leading zeros are optional, and any whitespace may separate date and time. Anything else
    returns null: surrounding whitespace, a ``T``, fractional seconds, offsets and invalid dates.
    """
    normalised = regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    return timestamp_seconds(
        clock.parse_epoch_seconds(normalised, _DATETIME_INPUT_PATTERN)
    )


def format_iso_instant(instant: Column) -> Column:
    """Format an instant as ISO 8601 in UTC (``+00:00``), with microseconds only if non-zero."""
    micros = pmod(unix_micros(instant), lit(clock.MICROS))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        clock.load_stamp(instant),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, computed at microsecond precision and then floored."""
    return clock.floor_div(unix_micros(end) - unix_micros(start), clock.MICROS)


def split_elapsed(seconds: Column) -> dict[str, Column]:
    """Split a duration into days, hours, minutes and seconds. Only the days can be negative."""
    remainder = pmod(seconds, lit(clock.DAY_SECONDS))
    return {
        "dias": clock.floor_div(seconds, clock.DAY_SECONDS),
        "horas": floor(remainder / clock.HOUR_SECONDS),
        "minutos": floor(remainder / 60) % 60,
        "segundos": remainder % 60,
    }


def format_elapsed(
    days: Column, hours: Column, minutes: Column, seconds: Column
) -> Column:
    """Format a duration as a human-readable string, such as ``3 días, 04:05:06``."""
    time = concat_ws(":", *map(clock.two_digits, (hours, minutes, seconds)))
    return concat(days.cast("string"), lit(" días, "), time)
