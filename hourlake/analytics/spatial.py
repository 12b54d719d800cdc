"""Spatial analytics: nearest neighbours, interpolation, region clustering and rain systems."""

import math
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    cos,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    radians,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hourlake.functions import geo
from hourlake.functions.labels import (
    date_to_hour_index,
    hour_of_day,
    hour_index_to_label,
)
from hourlake.functions.measures import WET_THRESHOLD_MM
from hourlake.operators import series
from hourlake.operators.columns import computed_once
from hourlake.operators.components import with_components
from hourlake.operators.joins import join_aggregate
from hourlake.operators.neighbours import (
    PATCH,
    SITE,
    Neighbourhoods,
    assign_proximity_groups,
    links,
    nearest,
    member_bitmask,
)
from hourlake.operators.parts import append_partition_key
from hourlake.operators.versions import HOUR, readings
from hourlake.schemas import (
    CITY,
    HOUR_LABEL,
    LATITUDE,
    LONGITUDE,
    PRECIPITATION,
    TEMPERATURE,
)
from hourlake.session import checkpoint, stored, estimate_shuffle_partitions

# Edges are partitioned by tiles of this size, so that most components lie within one task.
_TILE_DEGREES = 5
_TILE_HOURS = 24 * 7

# Gap filling unions and checkpoints its results after this many passes, to keep the plan small.
PASSES_PER_MERGE = 32

# A patch's histograms for one day are shuffled in arrays of at most this many bins.
BARS_PER_LIST = 4096


def _has_valid_coordinates() -> Column:
    return geo.is_valid_coordinate(col("lat"), col("lon"))


def _get_geolocated_readings(raw: DataFrame, measure: str) -> DataFrame:
    coordinates = col(LATITUDE).alias("lat"), col(LONGITUDE).alias("lon")
    return readings(raw, LATITUDE, LONGITUDE, measure).select(
        CITY, HOUR, *coordinates, *append_partition_key(raw, [measure])
    )


def get_geolocated_temperatures(raw: DataFrame) -> DataFrame:
    """Return readings with a temperature and valid coordinates, aliased to ``lat`` and ``lon``."""
    return _get_geolocated_readings(raw, TEMPERATURE).where(
        col(TEMPERATURE).isNotNull() & _has_valid_coordinates()
    )


def _partition_by_tile(edges: DataFrame, *extra_keys: Column) -> DataFrame:
    """Co-locate nearby edges by tile. Adaptive query execution splits oversized tiles."""
    tile = xxhash64(*(floor(col(name) / _TILE_DEGREES) for name in SITE), *extra_keys)
    return edges.select("a", "b", tile.alias("tile")).hint("rebalance", "tile")


def find_nearest_locations(
    locations: DataFrame, count: int = 3, radius_km: float = 50
) -> DataFrame:
    """Find each location's nearest neighbours, to use as fallbacks when its own request fails."""
    return nearest(
        locations.where(_has_valid_coordinates()), "location_id", count, radius_km
    )


def cluster_regions(locations: DataFrame, hop_km: float = 25) -> DataFrame:
    """Cluster locations into connected components, linking those at most ``hop_km`` apart."""
    geolocated = locations.where(_has_valid_coordinates()).select("location_id", *SITE)
    edges = links(geolocated, "location_id", hop_km)
    components = checkpoint(
        with_components(
            geolocated.drop(*SITE), "location_id", _partition_by_tile(edges)
        )
    )
    region_sizes = components.groupBy("component").agg(
        F.min("location_id").alias("region_id"), F.count("*").alias("region_size")
    )
    invalid_locations = locations.where(~_has_valid_coordinates()).select("location_id")
    clustered = join_aggregate(components, region_sizes, ["component"]).drop(
        "component"
    )
    return clustered.unionByName(invalid_locations, allowMissingColumns=True)


def find_rain_systems(raw: DataFrame, hop_km: float = 25) -> DataFrame:
    """Cluster wet readings that are consecutive in one city or simultaneous in nearby cities."""
    wet_readings = _get_geolocated_readings(raw, PRECIPITATION).where(
        col(PRECIPITATION) >= WET_THRESHOLD_MM
    )
    wet_readings = checkpoint(
        wet_readings.withColumn("reading", monotonically_increasing_id())
    )
    geolocated = wet_readings.where(_has_valid_coordinates())
    spatial_edges = links(geolocated, "reading", hop_km, [HOUR])
    temporal_edges = series.with_hourly_window(
        wet_readings.withColumnRenamed("reading", "a"),
        lambda window: {"b": series.value_at_offset("a", -1, window)},
        before=1,
    ).where(col("b").isNotNull())
    edges = spatial_edges.union(temporal_edges.select(*spatial_edges.columns))
    edges = _partition_by_tile(edges, floor(col(HOUR) / _TILE_HOURS))
    first_reading = F.min(struct("first_hour", CITY))
    return (
        with_components(wet_readings, "reading", edges)
        .groupBy("component", CITY)
        .agg(
            F.min(HOUR).alias("first_hour"),
            F.max(HOUR).alias("last_hour"),
            F.count("*").alias("n_readings"),
            F.sum(PRECIPITATION).alias("total_mm"),
        )
        .groupBy("component")
        .agg(
            hour_index_to_label(first_reading["first_hour"]).alias("first_label"),
            first_reading[CITY].alias("first_city"),
            hour_index_to_label(F.max("last_hour")).alias("last_label"),
            F.count("*").alias("n_cities"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("total_mm").alias("total_mm"),
        )
        .drop("component")
    )


def check_against_neighbours(
    raw: DataFrame, radius_km: float = 50, tolerance: float = 8
) -> DataFrame:
    """Compare each temperature with the exact median of at least two other nearby cities.

    All readings at a site share one histogram of their neighbourhood for each hour. Excluding one
    value shifts the median by at most one rank, so the histogram's three middle values give every
    reading its leave-one-out median. Readings are packed into one row per day, and are only
    exploded into hours after the last shuffle.
    """
    temperature = col(TEMPERATURE)
    day = floor(col(HOUR) / 24).alias("day")
    reading = struct(hour_of_day(col(HOUR)).alias(HOUR), TEMPERATURE)
    daily_readings = stored(
        get_geolocated_temperatures(raw)
        .groupBy(CITY, *SITE, day)
        .agg(map_from_entries(sort_array(collect_list(reading))).alias("hours"))
    )
    neighbourhoods = Neighbourhoods.of(daily_readings, radius_km)
    histograms = _build_histograms(neighbourhoods.in_patches(daily_readings))
    daily_readings = neighbourhoods.merge_alike(daily_readings)
    middle_values = _compute_neighbourhood_middle_values(
        neighbourhoods,
        daily_readings.select(*SITE, "day").distinct(),
        histograms,
        radius_km,
    )

    def middle_excluding_self(offset: int) -> Column:
        lower, upper = (get("middles", 3 * col(HOUR) + offset + n) for n in (0, 1))
        return when(lower < temperature, lower).otherwise(upper)

    is_odd = col("n_neighbours") % 2 == 1
    median = when(is_odd, middle_excluding_self(0)).otherwise(
        middle_excluding_self(0) / 2 + middle_excluding_self(1) / 2
    )
    # The daily readings are far larger than their file sizes suggest, so they must not be broadcast.
    return (
        join_aggregate(
            daily_readings.hint("merge"), middle_values, [*SITE, "day"], "inner"
        )
        .select(
            CITY, "day", "totals", "middles", explode("hours").alias(HOUR, TEMPERATURE)
        )
        .withColumn("n_neighbours", get("totals", col(HOUR)) - 1)
        .where(col("n_neighbours") >= 2)
        .select(
            CITY,
            hour_index_to_label(24 * col("day") + col(HOUR)).alias(HOUR_LABEL),
            TEMPERATURE,
            "n_neighbours",
            median.alias("neighbour_median"),
            (F.round(F.abs(temperature - median), 2) > tolerance).alias("suspect"),
        )
    )


def _build_histograms(days: DataFrame) -> DataFrame:
    """Build histograms per patch and day, as ``bars`` arrays of (hour, temperature, city count) bins."""
    keys = ["patch_day", PATCH, "day"]
    day_window = Window.partitionBy(*keys).orderBy(HOUR, TEMPERATURE)
    return (
        days.select(xxhash64(PATCH, "day").alias("patch_day"), PATCH, "day", "hours")
        .repartition(
            estimate_shuffle_partitions(days.sparkSession, 24 * days.count()),
            "patch_day",
        )
        .select(*keys, explode("hours").alias(HOUR, TEMPERATURE))
        .groupBy(*keys, HOUR, TEMPERATURE)
        .agg(F.count("*").alias("n"))
        .withColumn("list", ceil(row_number().over(day_window) / BARS_PER_LIST))
        .groupBy(*keys, "list")
        .agg(collect_list(struct(HOUR, TEMPERATURE, "n")).alias("bars"))
        .drop("patch_day", "list")
    )


def _compute_neighbourhood_middle_values(
    neighbourhoods: Neighbourhoods,
    site_days: DataFrame,
    histograms: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Compute each site-day's hourly neighbourhood counts (``totals``) and three middle values (``middles``)."""
    proximity_groups = assign_proximity_groups(
        site_days.select(*SITE).distinct(), radius_km
    )
    group_patches = (
        neighbourhoods.reach.join(proximity_groups, SITE)
        .groupBy("team", PATCH)
        .agg(member_bitmask())
    )
    week = floor(col("day") / 7)
    group_histograms = join_aggregate(
        histograms.hint("merge"), group_patches, [PATCH], "inner"
    )
    group_histograms = group_histograms.select("team", week, "day", "seats", "bars")
    group_histograms = group_histograms.toDF(
        "to_team", "in_week", "on_day", "seats", "bars"
    )
    return (
        site_days.join(proximity_groups, SITE)
        .withColumn("week", week)
        .groupBy("team", "week")
        .cogroup(group_histograms.groupBy("to_team", "in_week"))
        .applyInArrow(
            _compute_group_middle_values,
            "lat double, lon double, day bigint, totals array<bigint>, middles array<double>",
        )
    )


def _compute_group_middle_values(sites: pa.Table, lent: pa.Table) -> pa.Table:
    """Compute neighbourhood counts and middle values for one proximity group and week.

    ``lent`` holds the histograms of every patch within range of any group member.
    """
    totals = np.zeros((len(sites), 24), np.int64)
    middle_values = np.zeros((len(sites), 24, 3))
    if len(sites):
        bins = lent["bars"].combine_chunks()
        hours, temperatures, counts = (
            field.to_numpy() for field in bins.flatten().flatten()
        )
        lengths = bins.value_lengths().to_numpy()
        member_masks, days = (
            np.repeat(lent[name].to_numpy(), lengths) for name in ("seats", "on_day")
        )
        hours = 24 * days + hours
        order = np.lexsort((temperatures, hours))
        temperatures = temperatures[order]
        counts = counts[order]
        member_masks = member_masks[order]
        hour_bounds = np.searchsorted(
            hours[order], 24 * sites["day"].to_numpy()[:, None] + np.arange(25)
        )
        member_indices = sites["seat"].to_numpy()
        for member_index in np.unique(member_indices):
            is_member = member_indices == member_index
            rank = np.append(0, np.cumsum(counts * (member_masks >> member_index & 1)))
            totals[is_member] = np.diff(rank[hour_bounds[is_member]])
            middle_rank = rank[hour_bounds[is_member, :-1]] + totals[is_member] // 2
            bin_indices = np.searchsorted(
                rank[1:], middle_rank[..., None] + np.arange(3)
            )
            middle_values[is_member] = temperatures.take(bin_indices, mode="clip")

    def to_list_array(values: np.ndarray, length: int) -> pa.ListArray:
        offsets = pa.array(length * np.arange(len(sites) + 1), pa.int32())
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return (
        sites.select([*SITE, "day"])
        .append_column("totals", to_list_array(totals, 24))
        .append_column("middles", to_list_array(middle_values, 24 * 3))
    )


def interpolate_temperature_grid(
    raw: DataFrame, nodes_per_degree: int = 2, radius_km: float = 50
) -> DataFrame:
    """Interpolate hourly temperatures onto a regular grid, weighted by inverse squared distance.

    Each reading is exploded to the grid nodes within its radius, which avoids a join.
    """
    lat = col("lat")
    lon = col("lon")
    nodes_per_180_degrees = 180 * nodes_per_degree
    angular_radius = radius_km / geo.EARTH_RADIUS_KM * (1 + 1e-9)
    covers_pole = F.abs(lat) + math.degrees(angular_radius) >= 90
    lon_delta = F.degrees(
        asin(least(math.sin(angular_radius) / cos(radians(lat)), lit(1.0)))
    )

    def get_node_indices(centre: Column, degrees: Column | float) -> Column:
        first = ceil((centre - degrees) * nodes_per_degree)
        last = floor((centre + degrees) * nodes_per_degree)
        return when(
            first <= last,
            sequence(first, least(last, first + 2 * nodes_per_180_degrees - 1)),
        )

    wrapped_index = (
        pmod(col("column") + nodes_per_180_degrees, lit(2 * nodes_per_180_degrees))
        - nodes_per_180_degrees
    )
    candidates = (
        get_geolocated_temperatures(raw)
        .withColumn(
            "column",
            explode(get_node_indices(lon, when(covers_pole, 180).otherwise(lon_delta))),
        )
        .withColumn("row", explode(get_node_indices(lat, math.degrees(angular_radius))))
        .withColumn("grid_lat", col("row") / nodes_per_degree)
        .withColumn("grid_lon", wrapped_index / nodes_per_degree)
        .where(F.abs("grid_lat") < 90)
    )
    distance = geo.distance_km(lat, lon, col("grid_lat"), col("grid_lon"))
    weight = 1 / greatest(col("km") * col("km"), lit(1.0))
    return (
        computed_once(candidates, "km", distance)
        .where(col("km") <= radius_km)
        .groupBy(HOUR, "grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("n_readings"),
            (F.sum(weight * col(TEMPERATURE)) / F.sum(weight)).alias(TEMPERATURE),
        )
        .select(hour_index_to_label(col(HOUR)).alias(HOUR_LABEL), "*")
        .drop(HOUR)
    )


def fill_from_neighbours(
    locations: DataFrame, raw: DataFrame, day: date, hop_km: float = 25
) -> DataFrame:
    """Return every location's temperature for each hour of ``day``, imputing missing values.

    Values propagate breadth-first, one hop per pass, as the mean of the neighbours that have one,
    until nothing more can be filled. ``fill_round`` is the number of hops from a real reading. A
    remaining gap had no neighbour with a value in earlier passes, so each pass only propagates the
    frontier (the last pass's values). The frontier's neighbours are unvisited unless one of the
    last two passes filled them, so unreachable gaps are never processed.
    """
    temperature = col(TEMPERATURE)
    join_keys = ["location_id", HOUR]
    base_columns = [*join_keys, *SITE]
    geolocated = locations.where(_has_valid_coordinates())
    neighbourhoods = Neighbourhoods.of(geolocated, hop_km)
    day_readings = readings(
        raw.where(col(HOUR_LABEL).startswith(day.isoformat())), TEMPERATURE
    )
    hours = sequence(
        lit(date_to_hour_index(day)).cast("long"), lit(date_to_hour_index(day) + 23)
    )
    location_hours = geolocated.withColumn(HOUR, explode(hours))
    valid_readings = day_readings.where(temperature.isNotNull()).withColumnRenamed(
        CITY, "city"
    )
    frontier = stored(
        join_aggregate(location_hours, valid_readings, ["city", HOUR], "inner").select(
            *base_columns, TEMPERATURE
        )
    )

    results = [frontier.withColumn("fill_round", lit(0))]
    previous_frontier = frontier.limit(0)
    hops = 0
    while not frontier.isEmpty():
        patch_totals = neighbourhoods.gather(
            frontier, [HOUR], F.sum(temperature).alias("sum"), F.count("*").alias("n")
        )
        means = (
            neighbourhoods.reach.join(patch_totals, PATCH)
            .groupBy(*SITE, HOUR)
            .agg((F.sum("sum") / F.sum("n")).alias(TEMPERATURE))
        )
        imputed = geolocated.join(means, SITE).join(
            frontier.union(previous_frontier), join_keys, "left_anti"
        )
        previous_frontier = frontier
        frontier = stored(imputed.select(*base_columns, TEMPERATURE))
        hops = hops + 1
        results.append(frontier.withColumn("fill_round", lit(hops)))
        if len(results) > PASSES_PER_MERGE:
            results[1:] = [
                checkpoint(reduce(DataFrame.union, results[1:]).hint("rebalance"))
            ]

    return location_hours.join(
        reduce(DataFrame.union, results), join_keys, "left"
    ).select(
        "location_id",
        hour_index_to_label(col(HOUR)).alias(HOUR_LABEL),
        TEMPERATURE,
        "fill_round",
    )
