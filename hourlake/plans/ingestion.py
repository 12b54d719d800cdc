"""Plans that fetch API responses and convert them to raw rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from hourlake.functions.clock import resolve_now
from hourlake.jobs import ingest
from hourlake.jobs.fetch import fetch
from hourlake.plans.workspace import AS_OF, PlanWorkspace
from hourlake.session import stored
from hourlake.sources import layouts
from hourlake.sources.dataset import ParquetDataset
from hourlake.sources.locations import build_requests, locations_or_default
from hourlake.sources.service import LiveService, RecordedService


def request_table(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the API request parameters for each location."""
    return build_requests(
        locations_or_default(spark, ParquetDataset(spark, data_dir).locations), now
    )


def fetch_locations(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the fetch job against recorded responses and return each location's outcome."""
    dataset = ParquetDataset(spark, data_dir)
    responses_table = PlanWorkspace(spark).table("api_responses", layouts.RESPONSES)
    return fetch(
        dataset.locations, RecordedService(dataset.responses), responses_table, now
    ).report


def fetch_live_weather(
    spark: SparkSession, data_dir: str, service: LiveService = LiveService()
) -> DataFrame:
    """Fetch live weather for yesterday and today over HTTP and return the stored responses.

    If the API is unreachable, each location's row records the failure.
    """
    responses_table = PlanWorkspace(spark).table("api_responses", layouts.RESPONSES)
    fetch(ParquetDataset(spark, data_dir).locations, service, responses_table)
    return responses_table.read()


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the successful runs, load them into a new raw table, and return the table.

    Failed runs are written to a separate report in the workspace.
    """
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    raw_table = workspace.raw(in_catalog=True)
    result = ingest.ingest(
        dataset.responses, dataset.locations, raw_table, workspace.snapshot()
    )
    workspace.report("failed_runs", result.failed_runs)
    if not result.rows_loaded:
        raw_table.ensure()
    return raw_table.read()


def ingest_resume(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Simulate job restarts and return the stored record of which attempt loaded each run.

    The first attempt only sees runs that ended before midnight UTC, the second loads the
    remaining runs, and the third has nothing to load.
    """
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    midnight = resolve_now(now).replace(hour=0, minute=0, second=0, microsecond=0)
    unfinished_runs = (
        dataset.responses.where(col("fetched_at") >= midnight)
        .select("run_id")
        .distinct()
    )
    finished_responses = dataset.responses.join(
        stored(unfinished_runs), "run_id", "left_anti"
    )
    for responses in (finished_responses, dataset.responses, dataset.responses):
        ingest.resume_ingest(responses, dataset.locations, workspace.raw())
    return ingest.read_loaded_runs(workspace.raw())


def ingest_exit_status(
    spark: SparkSession, data_dir: str, timeout_ms: int = 500
) -> DataFrame:
    """Simulate two attempts and report rows loaded, late responses and exit status per run for each.

    Responses that took longer than ``timeout_ms`` are excluded from the first attempt.
    """
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    on_time_responses = dataset.responses.where(
        coalesce("duration_ms", lit(0)) <= timeout_ms
    )
    reports = []
    for attempt, responses in enumerate(
        (on_time_responses, dataset.responses), start=1
    ):
        raw_table = workspace.raw()
        ingest.resume_ingest(
            responses, dataset.locations, raw_table, workspace.snapshot()
        )
        loaded_runs = ingest.read_loaded_runs(raw_table).where(
            col("start_no") == attempt
        )
        late_counts = (
            ingest.quarantined_responses(raw_table)
            .groupBy("run_id")
            .agg(count("*").alias("n_late"))
        )
        reports.append(
            ingest.get_run_statuses(responses, raw_table)
            .join(loaded_runs, "run_id", "left")
            .join(late_counts, "run_id", "left")
            .withColumn("attempt", lit(attempt))
            .select("attempt", "run_id", "rows_loaded", "n_late", "exit_status")
        )
    return DataFrame.union(*reports).fillna(0)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid responses, quarantine the rest, and return each response's outcome."""
    dataset = ParquetDataset(spark, data_dir)
    return ingest.ingest_leniently(
        dataset.responses, dataset.locations, PlanWorkspace(spark).raw()
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's requests, failures, status, rows loaded and resulting raw row count."""
    dataset = ParquetDataset(spark, data_dir)
    return ingest.build_run_report(
        dataset.responses, dataset.locations, dataset.raw.count()
    )
