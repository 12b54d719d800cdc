"""Plans for per-city weather analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.analytics import coverage, weather
from hourlake.plans.workspace import AS_OF, PlanWorkspace
from hourlake.sources.dataset import ParquetDataset


def current_conditions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest temperature, band and weather code for each listed location."""
    dataset = ParquetDataset(spark, data_dir)
    return coverage.get_current_conditions(dataset.locations, dataset.raw, now)


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary table with one row per city and day, and return it."""
    daily_df = weather.daily_summary(ParquetDataset(spark, data_dir).raw)
    return PlanWorkspace(spark).stored("daily_weather", daily_df)


def band_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours in each temperature band by city and month, with subtotals."""
    return weather.count_band_hours(ParquetDataset(spark, data_dir).raw)


def band_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive hours in the same temperature band, such as frosts and hot spells."""
    return weather.find_band_streaks(ParquetDataset(spark, data_dir).raw)


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rain events with their duration and their total and peak precipitation."""
    return weather.find_rain_events(ParquetDataset(spark, data_dir).raw)


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature and precipitation statistics for each hour."""
    return weather.compute_rolling_24h_stats(ParquetDataset(spark, data_dir).raw)


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures with short gaps interpolated."""
    return weather.interpolate_gaps(ParquetDataset(spark, data_dir).raw)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each temperature's z-score against the same hour of day over the previous two weeks."""
    return weather.compute_anomaly_scores(ParquetDataset(spark, data_dir).raw)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's wind readings by compass sector."""
    return weather.wind_rose(ParquetDataset(spark, data_dir).raw)


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative heating and cooling degree days."""
    return weather.compute_degree_days(ParquetDataset(spark, data_dir).raw)


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest and windiest cities."""
    return weather.extreme_cities(ParquetDataset(spark, data_dir).raw)
