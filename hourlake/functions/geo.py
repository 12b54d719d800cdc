"""Distances on a spherical Earth, and a spatial grid for proximity search.

The grid uses cubic cells in Earth-centred Cartesian coordinates. Unlike a latitude/longitude
grid, it needs no special handling at the poles or the antimeridian.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(other_lat - lat) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def position(lat: Column, lon: Column) -> dict[str, Column]:
    """Return the Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in km."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def cell(edge_km: float | Column) -> Column:
    """Return the grid cell containing a row's position."""
    return struct(*(floor(col(axis) / edge_km).alias(axis) for axis in AXES))


def get_neighbouring_cells(edge_km: float | Column) -> Column:
    """Return the eight grid cells covering all points within ``edge_km / 2`` of a row's position."""
    min_index = {axis: floor(col(axis) / edge_km - 0.5) for axis in AXES}
    axis_indices = (
        [min_index[axis].alias(axis), (min_index[axis] + 1).alias(axis)]
        for axis in AXES
    )
    return array(*(struct(*cell_indices) for cell_indices in product(*axis_indices)))
