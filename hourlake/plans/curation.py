"""Plans that publish the curated table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.functions import clock
from hourlake.jobs import curate
from hourlake.jobs.daily import run_daily_job
from hourlake.jobs.ingest import resume_ingest
from hourlake.operators.curation import on_day
from hourlake.plans.workspace import AS_OF, PlanWorkspace
from hourlake.sources.dataset import ParquetDataset


def rebuild_job(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Overwrite the curated export with today's rows, adding the temperature band to its schema."""
    dataset = ParquetDataset(spark, data_dir)
    curated = PlanWorkspace(spark).unbanded(dataset)
    curate.rebuild(dataset.raw, curated, now)
    return curated.read()


def merge_job(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Upsert today's rows into the curated table and return the full table."""
    dataset = ParquetDataset(spark, data_dir)
    curated = PlanWorkspace(spark).curated(dataset)
    curate.merge_today(dataset.raw, curated, now)
    return curated.read()


def curated_backfill(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert all historical rows into the curated table and return the full table."""
    dataset = ParquetDataset(spark, data_dir)
    curated = PlanWorkspace(spark).curated(dataset)
    curate.backfill(dataset.raw, curated, now)
    return curated.read()


def incremental_merge(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    watermark: str = "2024-01-14T00:00:00",
) -> DataFrame:
    """Upsert rows loaded after the watermark into the curated table and return the full table."""
    dataset = ParquetDataset(spark, data_dir)
    curated = PlanWorkspace(spark).curated(dataset)
    curated.annotate({curate.WATERMARK: watermark})
    curate.merge_since_watermark(dataset.raw, curated, now)
    return curated.read()


def daily_run_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily job with a simulated restart and return today's curated rows.

    The first attempt stops after the append. The second runs the full job and appends nothing.
    """
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    curated = workspace.curated(dataset)
    snapshot = workspace.snapshot()
    resume_ingest(
        dataset.responses, dataset.locations, workspace.raw(dataset), snapshot
    )
    run_daily_job(
        dataset.responses, dataset.locations, workspace.raw(), curated, snapshot, now
    )
    return on_day(curated.read(), clock.today(now))
