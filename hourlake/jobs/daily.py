"""End-to-end daily job, from fetched responses to the curated table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hourlake import defaults
from hourlake.functions import clock
from hourlake.jobs.curate import merge_today
from hourlake.jobs.ingest import resume_ingest
from hourlake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    """Metrics from one execution of the daily job."""

    runs_failed: int
    rows_fetched: int
    rows_loaded: int
    rows_updated: int
    rows_inserted: int
    late_responses: int = 0


def run_daily_job(
    responses: DataFrame,
    locations: DataFrame,
    raw: Table,
    curated: Table,
    snapshot: Table | None = None,
    now: datetime | None = None,
    zone: str = defaults.ZONE,
) -> DailyResult:
    """Ingest pending runs, then merge today's rows into the curated table.

    Safe to rerun after an interruption: an append that was committed is skipped, and the merge is
    idempotent. The current time is read once, so a job that crosses midnight uses a single date.
    """
    now = clock.resolve_now(now)
    ingest_result = resume_ingest(responses, locations, raw, snapshot)
    curated.ensure()
    merge_counts = merge_today(raw.read([clock.today(now, zone)]), curated, now, zone)
    result = DailyResult(
        ingest_result.runs_failed,
        ingest_result.rows_fetched,
        ingest_result.rows_loaded,
        merge_counts.updated,
        merge_counts.inserted,
        ingest_result.late_responses,
    )
    log.info("daily run for %s: %s", clock.today(now, zone), result)
    return result
