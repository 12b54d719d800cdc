"""Raw-to-curated transformations: date filters, deduplication, timestamps and temperature bands."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourlake.functions import clock
from hourlake.functions.measures import temperature_band
from hourlake.operators.versions import newest
from hourlake.schemas import TEMPERATURE_BAND, LABEL_DATE, TEMPERATURE, TRANSFORMED_AT


def on_day(raw_df: DataFrame, day: date) -> DataFrame:
    """Filter to rows dated ``day``, comparing strings to allow predicate pushdown."""
    return raw_df.where(col(LABEL_DATE) == day.isoformat())


def filter_date_range(
    raw_df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Filter to rows with a valid date in the inclusive range. Either bound may be omitted."""
    date_col = col(LABEL_DATE)
    in_range = date_col.between(
        (start_date or date.min).isoformat(), (end_date or date.max).isoformat()
    )
    return raw_df.where(in_range & clock.parse_date_strict(date_col).isNotNull())


def with_transform_timestamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the same transformation timestamp to every row."""
    return df.withColumn(TRANSFORMED_AT, lit(clock.resolve_now(now)))


def with_temperature_band(df: DataFrame) -> DataFrame:
    """Add the temperature band column."""
    return df.withColumn(TEMPERATURE_BAND, temperature_band(col(TEMPERATURE)))


def curate(raw_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the latest record for each city-hour, with the 16 curated columns."""
    return with_temperature_band(with_transform_timestamp(newest(raw_df), now))
