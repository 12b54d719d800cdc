"""Freshness, completeness and duplicate checks on the location list and the raw table."""

import unicodedata
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    floor,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    max_by,
    regexp_replace,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    trim,
    when,
)

from hourlake import defaults
from hourlake.functions import clock
from hourlake.functions.elapsed import split_elapsed, seconds_between
from hourlake.functions.geo import is_valid_coordinate
from hourlake.functions.labels import (
    date_to_hour_index,
    hour_of_day,
    hour_index_to_label,
)
from hourlake.functions.measures import is_finite, temperature_band
from hourlake.operators.joins import join_aggregate
from hourlake.operators.sequences import Sequences, running_min
from hourlake.operators.versions import HOUR, readings, with_hour
from hourlake.schemas import (
    TEMPERATURE_BAND,
    CITY,
    WEATHER_CODE,
    HOUR_LABEL,
    LOADED_AT,
    TEMPERATURE,
)
from hourlake.session import checkpoint


def _join_to_locations(locations: DataFrame, per_city: DataFrame) -> DataFrame:
    return join_aggregate(locations, per_city.withColumnRenamed(CITY, "city"), ["city"])


def check_freshness(
    locations: DataFrame,
    raw: DataFrame,
    now: datetime | None = None,
    stale_hours: int = 24,
) -> DataFrame:
    """Return each location's time since last load and status: ``fresh``, ``stale`` or ``never``."""
    latest_loads = raw.groupBy(CITY).agg(
        F.max(clock.load_timestamp_to_seconds(col(LOADED_AT))).alias("loaded")
    )
    age = seconds_between(timestamp_seconds("loaded"), lit(clock.resolve_now(now)))
    status = when(age > stale_hours * clock.HOUR_SECONDS, "stale").when(
        age.isNull(), "never"
    )
    return _join_to_locations(locations, latest_loads).select(
        "location_id",
        "city",
        clock.format_epoch_seconds(col("loaded")).alias("last_loaded"),
        *(part.alias(name) for name, part in split_elapsed(age).items()),
        status.otherwise("fresh").alias("status"),
    )


def get_current_conditions(
    locations: DataFrame,
    raw: DataFrame,
    now: datetime | None = None,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Return each location's latest non-forecast temperature and its age in hours."""
    local_now = clock.resolve_now(now).astimezone(ZoneInfo(zone))
    current_hour = date_to_hour_index(local_now.date()) + local_now.hour
    latest_readings = (
        readings(
            raw.where(col(HOUR_LABEL) <= f"{local_now:%Y-%m-%dT%H}:00"),
            TEMPERATURE,
            WEATHER_CODE,
        )
        .where(col(TEMPERATURE).isNotNull())
        .groupBy(CITY)
        .agg(
            *(
                max_by(name, HOUR).alias(name)
                for name in (HOUR, TEMPERATURE, WEATHER_CODE)
            )
        )
    )
    hour = col(HOUR)
    return _join_to_locations(locations, latest_readings).select(
        "location_id",
        "city",
        hour_index_to_label(hour).alias(HOUR_LABEL),
        TEMPERATURE,
        WEATHER_CODE,
        (current_hour - hour).alias("age_hours"),
        when(hour.isNotNull(), temperature_band(col(TEMPERATURE))).alias(
            TEMPERATURE_BAND
        ),
    )


def build_refetch_plan(
    locations: DataFrame, raw: DataFrame, last_day: date, days: int = 14
) -> DataFrame:
    """Return the fewest date ranges needed to backfill each location's recent incomplete days.

    A day is complete when each of its 24 hours has a temperature in at least one version.
    """
    first_day = last_day - timedelta(days=days - 1)
    in_window = col(HOUR_LABEL).between(f"{first_day}T00:00", f"{last_day}T23:00")
    day_offset = (
        floor((col(HOUR) - date_to_hour_index(first_day)) / 24)
        .cast("int")
        .alias("day_no")
    )
    # One bit per hour, so all versions of a city-day aggregate to one integer before the shuffle.
    hour_bitmask = bit_or(call_function("shiftleft", lit(1), hour_of_day(col(HOUR))))
    daily_coverage = (
        with_hour(raw.where(in_window & is_finite(col(TEMPERATURE))))
        .groupBy(CITY, day_offset)
        .agg(bit_count(hour_bitmask).alias("hours"))
        .groupBy(CITY)
        .agg(map_from_entries(collect_list(struct("day_no", "hours"))).alias("known"))
    )

    all_days = sequence(lit(0), lit(days - 1))
    missing_hours = transform(
        all_days, lambda day: 24 - coalesce(col("known")[day], lit(0))
    )

    def is_incomplete(day: Column) -> Column:
        return coalesce(get("missing", day), lit(0)) > 0

    range_starts = F.filter(
        all_days, lambda day: is_incomplete(day) & ~is_incomplete(day - 1)
    ).alias("start")
    range_ends = F.filter(
        all_days, lambda day: is_incomplete(day) & ~is_incomplete(day + 1)
    ).alias("end")
    missing_in_range = F.slice(
        "missing", col("start") + 1, col("end") - col("start") + 1
    )
    is_fetchable = col("city").isNotNull() & is_valid_coordinate(col("lat"), col("lon"))
    return (
        _join_to_locations(locations.where(is_fetchable), daily_coverage)
        .withColumn("missing", missing_hours)
        .select("location_id", "missing", inline(arrays_zip(range_starts, range_ends)))
        .select(
            "location_id",
            date_add(lit(first_day), col("start")).alias("start_date"),
            date_add(lit(first_day), col("end")).alias("end_date"),
            aggregate(
                missing_in_range, lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("hours_missing"),
        )
    )


def folded_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC and collapse whitespace, preserving accents."""

    # Spark has no built-in Unicode normalisation.
    @arrow_udf("string")
    def normalise_nfc(names: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(names)).fill_null(False)
        normalised = [
            unicodedata.normalize("NFC", text)
            for text in names.filter(is_non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            names, is_non_ascii, pa.array(normalised, names.type)
        )

    return trim(regexp_replace(lower(normalise_nfc(name)), r"\s+", " "))


def find_name_conflicts(locations: DataFrame) -> DataFrame:
    """Find locations whose normalised name matches that of an earlier location.

    A ``repeat`` is fetched twice, a ``respelled`` entry splits a city's history, a ``collision``
    overwrites another city's readings, and a ``namesake`` only has a similar name to another city.
    """
    named_locations = locations.where(col("city").isNotNull())
    normalised = checkpoint(
        named_locations.withColumn("folded_name", folded_name(col("city")))
    )
    first_entry = col("leader")
    same_name = col("city") == first_entry["city"]
    same_coordinates = col("lat").eqNullSafe(first_entry["lat"]) & col(
        "lon"
    ).eqNullSafe(first_entry["lon"])
    conflict = (
        when(same_name & same_coordinates, "repeat")
        .when(same_coordinates, "respelled")
        .when(same_name, "collision")
        .otherwise("namesake")
    )
    return (
        Sequences.of(normalised, ["folded_name"], ["location_id"])
        .scan(leader=running_min(struct("location_id", "city", "lat", "lon")))
        .where(col("location_id") != first_entry["location_id"])
        .rows()
        .select(
            "location_id",
            "folded_name",
            first_entry["location_id"].alias("first_id"),
            conflict.alias("conflict"),
        )
    )
