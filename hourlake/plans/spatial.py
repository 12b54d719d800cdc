"""Plans for spatial analysis of neighbouring locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.analytics import spatial
from hourlake.functions.clock import today
from hourlake.plans.workspace import AS_OF
from hourlake.sources.dataset import ParquetDataset


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours within 50 km."""
    return spatial.find_nearest_locations(ParquetDataset(spark, data_dir).locations)


def location_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into regions: connected components with edges of at most 25 km."""
    return spatial.cluster_regions(ParquetDataset(spark, data_dir).locations)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rain readings that are adjacent in space or time into rain systems."""
    return spatial.find_rain_systems(ParquetDataset(spark, data_dir).raw)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with the median of the other cities within 50 km."""
    return spatial.check_against_neighbours(ParquetDataset(spark, data_dir).raw)


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly temperatures onto a half-degree grid."""
    return spatial.interpolate_temperature_grid(ParquetDataset(spark, data_dir).raw)


def spatial_gap_fill(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return today's temperatures for every location, iteratively imputing gaps from neighbours."""
    dataset = ParquetDataset(spark, data_dir)
    return spatial.fill_from_neighbours(dataset.locations, dataset.raw, today(now))
