"""Validate and classify weather measurements."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, when

from hourlake import defaults
from hourlake.schemas import (
    WEATHER_CODE,
    APPARENT_TEMPERATURE,
    HUMIDITY,
    PRECIPITATION,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)

# Minimum precipitation, in mm, for an hour to count as wet.
WET_THRESHOLD_MM = 0.1

# Physically plausible (min, max) range of each measure, inclusive.
VALID_RANGES = {
    TEMPERATURE: (-90, 60),
    HUMIDITY: (0, 100),
    APPARENT_TEMPERATURE: (-120, 90),
    PRECIPITATION: (0, sys.float_info.max),
    WIND_SPEED: (0, sys.float_info.max),
    WIND_DIRECTION: (0, 360),
    WEATHER_CODE: (0, 99),
}


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_in_valid_range(measure: str) -> Column:
    """Check whether the named measure is within its valid range; null for null input."""
    return col(measure).between(*VALID_RANGES[measure])


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def temperature_band(
    temperature: Column,
    edges: Sequence[float] = defaults.BAND_EDGES,
    names: Sequence[str] = defaults.BAND_NAMES,
    unknown: str | None = None,
) -> Column:
    """Return the band name for a temperature. Each band includes its lower edge.

    Null and NaN never compare below an edge, so the curated table has always put them in the
    hottest band. Pass ``unknown`` to label them separately.
    """
    if len(names) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one more name than edges")
    band = lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        band = when(temperature < edge, name).otherwise(band)
    if unknown is None:
        return band
    return when(temperature.isNull() | isnan(temperature), unknown).otherwise(band)
