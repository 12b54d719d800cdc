"""Plans that fit a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourlake.models import days, forecasting, imputation
from hourlake.models.level_shifts import find_level_shifts
from hourlake.sources.dataset import ParquetDataset

# Models are trained on data before this date and predict from this date onward.
CUTOFF = date(2024, 1, 12)


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Bias-correct each revised hour's initial temperature forecast using historical revisions."""
    return forecasting.correct_first_forecasts(
        ParquetDataset(spark, data_dir).raw, cutoff
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each city's temperature six hours ahead and return predicted and actual values."""
    return forecasting.forecast_temperature(ParquetDataset(spark, data_dir).raw, cutoff)


def rain_probability(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict precipitation probability three hours ahead and return it with the actual outcome."""
    return forecasting.rain_probability(ParquetDataset(spark, data_dir).raw, cutoff)


def felt_temperature_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute apparent temperature from temperature, humidity and wind."""
    return imputation.impute_felt_temperature(
        ParquetDataset(spark, data_dir).raw, cutoff
    )


def weather_code_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Impute the weather code from temperature, humidity and precipitation."""
    return imputation.impute_weather_code(ParquetDataset(spark, data_dir).raw, cutoff)


def weather_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city-days into six weather types."""
    return days.cluster_days(ParquetDataset(spark, data_dir).raw)


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each city-day to rank days for inspection."""
    return days.score_days(ParquetDataset(spark, data_dir).raw)


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts in each city's temperatures relative to its neighbours."""
    return find_level_shifts(ParquetDataset(spark, data_dir).raw)


def spring_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts in the earlier spring data, where most cities have weeks of history."""
    return find_level_shifts(ParquetDataset(spark, data_dir).spring)
