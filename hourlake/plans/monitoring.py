"""Plans that monitor the weather API and the location list."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.analytics import coverage, service
from hourlake.functions.clock import today
from hourlake.plans.workspace import AS_OF
from hourlake.sources.dataset import ParquetDataset


def response_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response covers the requested date range and the local fetch date."""
    return service.check_window_coverage(ParquetDataset(spark, data_dir).responses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect variables that the API added, dropped or returned with the wrong array length."""
    return service.detect_schema_drift(ParquetDataset(spark, data_dir).responses)


def payload_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot responses to one row per numeric value, including unknown variables."""
    return service.to_long_format(ParquetDataset(spark, data_dir).responses)


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API failures and response times by hour."""
    return service.compute_hourly_health(ParquetDataset(spark, data_dir).responses)


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's streaks of consecutive failed requests and when it recovered."""
    return service.find_failure_streaks(
        service.get_request_attempts(ParquetDataset(spark, data_dir).responses)
    )


def location_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the time since each listed location was last loaded."""
    dataset = ParquetDataset(spark, data_dir)
    return coverage.check_freshness(dataset.locations, dataset.raw, now)


def refetch_plan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the date ranges to refetch to backfill gaps in the last two weeks."""
    dataset = ParquetDataset(spark, data_dir)
    return coverage.build_refetch_plan(dataset.locations, dataset.raw, today(now))


def location_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates, spelling variants and name collisions against earlier location entries."""
    return coverage.find_name_conflicts(ParquetDataset(spark, data_dir).locations)
