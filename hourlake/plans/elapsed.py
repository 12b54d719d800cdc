"""Plans that compute the time elapsed since a date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from hourlake import defaults
from hourlake.functions.elapsed import split_elapsed as split_seconds
from hourlake.functions.elapsed import format_iso_instant, seconds_between
from hourlake.operators import elapsed
from hourlake.sources.dataset import ParquetDataset


def elapsed_job(
    spark: SparkSession, data_dir: str, default: str = defaults.ELAPSED_SINCE
) -> DataFrame:
    """Return the time from each run's input date to its start, or the input if unparseable."""
    return elapsed.elapsed_since_input_dates(
        ParquetDataset(spark, data_dir).elapsed_runs, default
    )


def elapsed_typed_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time elapsed since dates passed as naive or timezone-aware timestamps."""
    return elapsed.elapsed_since_timestamps(
        ParquetDataset(spark, data_dir).elapsed_runs
    )


def instant_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date string after applying the default."""
    return _read_runs_with_dates(spark, data_dir).select("task_id", "diff_date")


def parse_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parsed date as an ISO string, or null if unparseable."""
    runs = _read_runs_with_dates(spark, data_dir)
    return runs.select("task_id", format_iso_instant(col("since")).alias("instant"))


def normalize_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's naive and timezone-aware timestamps to instants."""
    runs = ParquetDataset(spark, data_dir).elapsed_runs
    return runs.select(
        "task_id",
        elapsed.as_instant(runs, "diff_naive").alias("naive_instant"),
        elapsed.as_instant(runs, "diff_aware").alias("aware_instant"),
    )


def elapsed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days, hours, minutes and seconds since each run's date, or null if unparseable."""
    components = split_seconds(seconds_between(col("since"), col("started_at")))
    return (
        _read_runs_with_dates(spark, data_dir)
        .withColumns(components)
        .select("task_id", *components)
    )


def elapsed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report elapsed time from each run's most precise date: timezone-aware, naive, then string."""
    runs = _read_runs_with_dates(spark, data_dir)
    since = coalesce("diff_aware", elapsed.as_instant(runs, "diff_naive"), "since")
    report = elapsed.with_elapsed(runs, since, col("started_at"))
    return report.select("task_id", "diff_date", "ahora_utc", *elapsed.PARTS, "texto")


def _read_runs_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return elapsed.parse_input_dates(ParquetDataset(spark, data_dir).elapsed_runs)
