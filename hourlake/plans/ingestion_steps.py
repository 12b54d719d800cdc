"""Plans that expose each ingestion step's output, for tracing rows through the pipeline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, get, size

from hourlake.functions import clock
from hourlake.jobs.fetch import fetch, rejects
from hourlake.operators import payloads, records
from hourlake.plans.ingestion import request_table
from hourlake.plans.workspace import AS_OF, PlanWorkspace
from hourlake.schemas import CITY, LOADED_AT, API_VARIABLE_TO_COLUMN
from hourlake.sources import layouts
from hourlake.sources.dataset import ParquetDataset
from hourlake.sources.locations import locations_or_default
from hourlake.sources.service import RecordedService
from hourlake.sources.tables import Table


def location_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's locations to fetch, falling back to the defaults if it has none."""
    return locations_or_default(spark, ParquetDataset(spark, data_dir).locations)


def variable_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API variables requested for each location."""
    return request_table(spark, data_dir).select("location_id", "hourly")


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each request's lookback window."""
    start_date, end_date = clock.lookback_window(col("fetched_at"), col("days_back"))
    return _select_per_response(
        spark, data_dir, start_date.alias("start_date"), end_date.alias("end_date")
    )


def zoned_current_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date on which each request completed."""
    return _select_per_response(
        spark, data_dir, clock.zoned_date(col("fetched_at")).alias("today")
    )


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load timestamp assigned to each response's rows."""
    return _select_per_response(
        spark, data_dir, clock.load_stamp(col("fetched_at")).alias(LOADED_AT)
    )


def http_json_scan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fetch from recorded responses and return the response stored for each location."""
    responses = _fetch_recorded_responses(spark, data_dir, now).read()
    return responses.select("location_id", "http_status", "failure", "body")


def fetch_error_isolation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fetch from recorded responses and return each rejected location with the reason."""
    return rejects(_fetch_recorded_responses(spark, data_dir, now)).drop("run_id")


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the array lengths in each parseable response, or null for a missing variable."""
    lengths = (
        array_size(column).alias(f"n_{column}")
        for column in ("labels", *API_VARIABLE_TO_COLUMN)
    )
    return _read_decoded_responses(spark, data_dir).select("response_id", *lengths)


def safe_array_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable response's values at its last hour label; null if an array is too short."""
    last_values = (
        get(variable, size("labels") - 1).alias(variable)
        for variable in API_VARIABLE_TO_COLUMN
    )
    return _read_decoded_responses(spark, data_dir).select("response_id", *last_values)


def drop_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, non-empty responses with their row counts."""
    classified = payloads.classify(ParquetDataset(spark, data_dir).responses)
    non_empty = classified.where(col("outcome") == payloads.OK)
    return non_empty.select("response_id", "n_rows").distinct()


def unnest_parallel_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable response into one row per hour label, keeping the API variable names."""
    return payloads.unnest(_read_decoded_responses(spark, data_dir), "response_id")


def observation_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all valid responses to raw rows."""
    dataset = ParquetDataset(spark, data_dir)
    return payloads.raw_rows(payloads.answers(dataset.responses, dataset.locations))


def rows_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows from valid responses by city."""
    return (
        observation_projection(spark, data_dir)
        .groupBy(CITY)
        .agg(count("*").alias("n_rows"))
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's requests, fetched rows and rows that would be loaded."""
    dataset = ParquetDataset(spark, data_dir)
    runs = payloads.summarise_runs(
        payloads.answers(dataset.responses, dataset.locations)
    )
    return runs.select("run_id", "n_requests", "rows_fetched", "rows_loaded")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending rows from API responses and JSON lines, keeping duplicates."""
    json_rows = records.valid_rows(
        records.parse_lines(ParquetDataset(spark, data_dir).lines)
    )
    return observation_projection(spark, data_dir).unionByName(json_rows)


def _select_per_response(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return (
        ParquetDataset(spark, data_dir)
        .responses.select("response_id", *columns)
        .distinct()
    )


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct_responses = _select_per_response(
        spark, data_dir, col("http_status"), col("body")
    )
    return payloads.decode(distinct_responses).where("readable")


def _fetch_recorded_responses(
    spark: SparkSession, data_dir: str, now: datetime
) -> Table:
    dataset = ParquetDataset(spark, data_dir)
    responses_table = PlanWorkspace(spark).table("api_responses", layouts.RESPONSES)
    fetch(dataset.locations, RecordedService(dataset.responses), responses_table, now)
    return responses_table
