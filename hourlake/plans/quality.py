"""Plans that validate and profile the raw table."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.analytics import quality, volumes
from hourlake.plans.workspace import PlanWorkspace
from hourlake.sources.dataset import ParquetDataset


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and value range of each raw column."""
    return quality.profile_columns(ParquetDataset(spark, data_dir).raw)


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that violate a data quality rule and count them by city and rule."""
    violations = quality.find_rule_violations(ParquetDataset(spark, data_dir).raw)
    return quality.count_violations_by_city(
        PlanWorkspace(spark).stored("quarantine", violations)
    )


def hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly time series."""
    return quality.find_hour_gaps(ParquetDataset(spark, data_dir).raw)


def labels_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hour labels to UTC, flagging local times that DST makes ambiguous or nonexistent."""
    return quality.labels_to_utc(ParquetDataset(spark, data_dir).raw)


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes and stuck values."""
    return quality.find_suspect_temperatures(ParquetDataset(spark, data_dir).raw)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles across all cities, per day and overall."""
    return volumes.estimate_temperature_quantiles(ParquetDataset(spark, data_dir).raw)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-hour keys per load date, plus the cumulative key count."""
    return volumes.estimate_distinct_keys(ParquetDataset(spark, data_dir).raw)


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: over-polled cities that account for a large share of raw rows."""
    return volumes.find_heavy_hitter_cities(ParquetDataset(spark, data_dir).raw)
