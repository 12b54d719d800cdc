"""Read-only plans that return the intermediate result of each curation step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourlake.functions import clock, labels
from hourlake.jobs.curate import curate_today
from hourlake.operators import curation
from hourlake.operators.merge import ACTION, KEEP, split_by_range, upsert
from hourlake.operators.versions import newest
from hourlake.plans.workspace import AS_OF
from hourlake.schemas import (
    KEY_COLUMNS,
    HOUR_LABEL,
    LABEL_DATE,
    LABEL_HOUR,
    LOADED_AT,
    TEMPERATURE,
)
from hourlake.sources.dataset import ParquetDataset


def label_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each raw row's label."""
    date = labels.label_day(col(HOUR_LABEL))
    return ParquetDataset(spark, data_dir).raw.select(
        *KEY_COLUMNS, date.alias(LABEL_DATE)
    )


def label_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each raw row's label."""
    hour = labels.extract_label_hour(col(HOUR_LABEL))
    return ParquetDataset(spark, data_dir).raw.select(
        *KEY_COLUMNS, hour.alias(LABEL_HOUR)
    )


def day_filter_direct(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Filter to today's raw rows by comparing the date string, as the daily merge does."""
    return curation.on_day(ParquetDataset(spark, data_dir).raw, clock.today(now))


def day_filter_cast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Filter to today's raw rows by parsing the date, as a backfill does."""
    today = clock.today(now)
    return curation.filter_date_range(ParquetDataset(spark, data_dir).raw, today, today)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each city-hour."""
    return newest(ParquetDataset(spark, data_dir).raw)


def temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a temperature band to each raw row."""
    return curation.with_temperature_band(
        ParquetDataset(spark, data_dir).raw.select(*KEY_COLUMNS, LOADED_AT, TEMPERATURE)
    )


def transform_stamp(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each raw row's load timestamp and the transform timestamp it would receive."""
    return curation.with_transform_timestamp(
        ParquetDataset(spark, data_dir).raw.select(*KEY_COLUMNS, LOADED_AT), now
    )


def curated_projection(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest reading and its temperature band for each of today's city-hours."""
    return curate_today(ParquetDataset(spark, data_dir).raw, now)


def merge_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Preview the curated table after today's merge, with each row's merge action."""
    source_df, candidates_df, history_df = _prepare_merge_inputs(
        ParquetDataset(spark, data_dir), now
    )
    return upsert(candidates_df, source_df, KEY_COLUMNS).unionByName(
        history_df.withColumn(ACTION, lit(KEEP))
    )


def merge_matched_update(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the source rows that would update existing curated rows in today's merge."""
    source_df, candidates_df, _ = _prepare_merge_inputs(
        ParquetDataset(spark, data_dir), now
    )
    return source_df.join(candidates_df, KEY_COLUMNS, "left_semi").select(
        *source_df.columns
    )


def merge_unmatched_insert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the source rows that today's merge would insert."""
    source_df, candidates_df, _ = _prepare_merge_inputs(
        ParquetDataset(spark, data_dir), now
    )
    return source_df.join(candidates_df, KEY_COLUMNS, "left_anti").select(
        *source_df.columns
    )


def _prepare_merge_inputs(
    dataset: ParquetDataset, now: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return today's source rows, the curated rows they could match, and the remaining history."""
    today_df = curation.on_day(dataset.raw, clock.today(now))
    target_df = curation.with_temperature_band(dataset.curated)
    return curate_today(dataset.raw, now), *split_by_range(
        target_df, today_df, HOUR_LABEL
    )
