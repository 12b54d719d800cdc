"""Resolve the locations to fetch and build an API request for each."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from hourlake import defaults, schemas
from hourlake.functions import clock

# The query parameters of a request.
REQUEST_PARAMETERS = [
    "latitude",
    "longitude",
    "hourly",
    "start_date",
    "end_date",
    "timezone",
    "wind_speed_unit",
]


def locations_or_default(
    spark: SparkSession, locations: DataFrame | None = None
) -> DataFrame:
    """Return ``locations``, or the default locations if it is None or empty."""
    if locations is not None and not locations.isEmpty():
        return locations
    rows = [
        (location_id, *location)
        for location_id, location in enumerate(defaults.LOCATIONS, start=1)
    ]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def format_variables(
    variables: Iterable[str] = schemas.API_VARIABLE_TO_COLUMN,
) -> Column:
    """Format variable names as the comma-separated list that the API expects."""
    return array_join(lit(list(variables)), ",")


def build_requests(
    locations: DataFrame,
    now: datetime | None = None,
    days_back: int = defaults.DAYS_BACK,
    timezone: str = defaults.ZONE,
) -> DataFrame:
    """Build one request per location, with a column for each query parameter.

    Locations are not validated here: the API rejects invalid ones and the failure is recorded.
    """
    if not 0 <= days_back <= clock.MAX_DAYS_BACK:
        raise ValueError(
            f"the look-back must be 0 to {clock.MAX_DAYS_BACK} days, not {days_back}"
        )
    start_date, end_date = clock.lookback_window(
        lit(clock.resolve_now(now)), lit(days_back)
    )
    return locations.select(
        "location_id",
        "city",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        format_variables().alias("hourly"),
        start_date.cast("string").alias("start_date"),
        end_date.cast("string").alias("end_date"),
        lit(timezone).alias("timezone"),
        lit(defaults.WIND_SPEED_UNIT).alias("wind_speed_unit"),
    )
