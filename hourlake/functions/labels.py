"""Hour labels: local clock hours without an offset, such as ``2024-01-15T08:00``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    octet_length,
    pmod,
    substring,
    when,
)

from hourlake import defaults
from hourlake.functions import clock


def label_day(label: Column) -> Column:
    """Return the label's first ten characters, without validating them as a date."""
    return substring(label, 1, 10)


def extract_label_hour(label: Column) -> Column:
    """Extract the hour from characters 12 and 13; null unless both are digits."""
    digits = substring(label, 12, 2)
    return when(clock.matches_fully(digits, r"\d\d"), digits.try_cast("long"))


def hour_index(label: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:00`` to hours since the epoch, using 24-hour days; null if invalid."""
    seconds = clock.parse_epoch_seconds(label, clock.DATE_PATTERN + r"T\d\d:00")
    return call_function("div", seconds, lit(clock.HOUR_SECONDS))


def may_be_full_hour(label: Column) -> Column:
    """Return a cheap pre-filter that accepts every label with a non-null ``hour_index``."""
    return (octet_length(label) == len("yyyy-MM-ddTHH:00")) & label.endswith(":00")


def date_to_hour_index(day: date) -> int:
    """Return the hour index of the start of ``day``."""
    return (day - date(1970, 1, 1)).days * 24


def hour_index_to_date(hour: Column) -> Column:
    """Convert an hour index to a date."""
    return clock.seconds_to_date(hour * clock.HOUR_SECONDS)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day, 0 to 23, of an hour index."""
    return pmod(hour, lit(24)).cast("int")


def hour_index_to_label(hour: Column) -> Column:
    """Format an hour index as an hour label."""
    return concat(
        hour_index_to_date(hour).cast("string"),
        lit("T"),
        clock.two_digits(hour_of_day(hour)),
        lit(":00"),
    )


def lead_hours(
    hour: Column, loaded_seconds: Column, zone: str = defaults.ZONE
) -> Column:
    """Return the forecast lead time from the load to ``hour``, in whole local wall-clock hours."""
    local_seconds = loaded_seconds + clock.zone_offset(loaded_seconds, zone)
    return clock.floor_div(
        hour * clock.HOUR_SECONDS - local_seconds, clock.HOUR_SECONDS
    )
