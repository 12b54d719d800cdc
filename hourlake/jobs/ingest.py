"""Parse fetched responses into hourly rows and append them to the raw table."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from hourlake import schemas
from hourlake.jobs.snapshots import save_snapshot
from hourlake.operators import payloads
from hourlake.operators.sequences import Sequences, total
from hourlake.session import checkpoint, repartition_if_small, stored
from hourlake.sources.tables import Logs, Notes, Table

log = logging.getLogger(__name__)

# Outcome of a response that arrived after its run was loaded.
LATE = "late"

_SETTLED = "settled_responses"
_RUNS = "runs"
_RUN_SCHEMA = "run_id bigint, start_no int, rows_loaded bigint"
_FAILURES = "failed_runs"
_FAILURE_SCHEMA = (
    "run_id bigint, status string, n_deliveries bigint, "
    "n_requests bigint, n_failed bigint, n_malformed bigint, n_empty bigint"
)
_QUARANTINE = "quarantined_responses"
_QUARANTINE_SCHEMA = StructType(
    [*schemas.RESPONSES, StructField("outcome", StringType())]
)


@dataclass(frozen=True)
class IngestResult:
    """Totals for one ingest, with per-run counts and status in ``runs``."""

    runs_loaded: int
    runs_failed: int
    rows_fetched: int
    rows_loaded: int
    table_rows: int
    runs: DataFrame
    late_responses: int = 0

    @property
    def failed_runs(self) -> DataFrame:
        """The runs that failed to load, with their diagnostic counts."""
        return self.runs.where(col("status") != payloads.RUN_LOADED)


def ingest(
    responses: DataFrame,
    locations: DataFrame,
    raw: Table,
    snapshot: Table | None = None,
    attempt_number: int | None = None,
) -> IngestResult:
    """Load every valid run in ``responses``, saving its rows to ``snapshot`` first.

    Each run loads atomically: one with a malformed response or no rows is reported as failed and
    doesn't affect the others. If no run loads, neither table is modified. The loaded runs and
    their response IDs are logged in the same commit as the rows.
    """
    responses = repartition_if_small(responses, "response_id")
    parsed_responses = checkpoint(payloads.answers(responses, locations).drop("body"))
    runs = stored(payloads.summarise_runs(parsed_responses))
    is_valid = col("status") == payloads.RUN_LOADED
    runs_loaded, runs_failed, rows_fetched = runs.agg(
        count_if(is_valid), count_if(~is_valid), coalesce(F.sum("rows_fetched"), lit(0))
    ).first()
    if runs_failed:
        log.warning(
            "%d runs failed: they had a malformed answer or no rows", runs_failed
        )

    rows_loaded = 0
    if runs_loaded:
        run_log = runs.where(is_valid).select(
            "run_id", lit(attempt_number).cast("int").alias("start_no"), "rows_loaded"
        )
        accepted_responses = (
            parsed_responses.join(run_log, "run_id", "left_semi")
            if runs_failed
            else parsed_responses
        )
        rows = payloads.raw_rows(accepted_responses)
        if snapshot:
            save_snapshot(rows, snapshot)
        rows_loaded = raw.append(
            rows, {_RUNS: run_log, _SETTLED: accepted_responses.select("response_id")}
        )
    table_rows = raw.count()
    log.info("loaded %d rows; %s holds %d", rows_loaded, raw.location, table_rows)
    return IngestResult(
        runs_loaded, runs_failed, rows_fetched, rows_loaded, table_rows, runs
    )


def resume_ingest(
    responses: DataFrame,
    locations: DataFrame,
    raw: Table,
    snapshot: Table | None = None,
    retry_failed: bool = False,
) -> IngestResult:
    """Ingest only the runs that the table's run log doesn't list as loaded.

    Safe to rerun after any interruption. Attempts are numbered from 1, and the log records which
    one loaded each run. A failed run is retried when more of its responses arrive, or if
    ``retry_failed`` is set (e.g. after fixing the location list). No run is loaded twice, so
    responses that arrive after their run was loaded are counted and quarantined as late.
    """
    raw = raw.pinned()
    attempt_number = raw.note("ingest_starts", 0) + 1
    raw.annotate({"ingest_starts": attempt_number})
    unprocessed_responses = get_unprocessed_responses(responses, raw)
    runs = unprocessed_responses.groupBy("run_id").agg(count("*").alias("n_deliveries"))
    loaded_runs = (
        read_loaded_runs(raw).select("run_id", lit(True).alias("done")).distinct()
    )
    runs = runs.join(loaded_runs, "run_id", "left").fillna(False)
    if not retry_failed:
        failed_attempts = read_failed_attempts(raw).withColumn("done", lit(False))
        runs = runs.join(failed_attempts, runs.columns, "left_anti")
    runs = stored(runs)
    run_id_ranges = runs.groupBy("done").agg(F.min("run_id"), F.max("run_id")).collect()
    run_id_ranges = {
        is_loaded: (min_id, max_id) for is_loaded, min_id, max_id in run_id_ranges
    }

    def filter_by_run_state(df: DataFrame, is_loaded: bool) -> DataFrame:
        # The range filter on run_id lets the scan skip files from other runs.
        in_range = col("run_id").between(*run_id_ranges.get(is_loaded, (None, None)))
        matching_runs = runs.where(col("done") == is_loaded)
        return df.where(in_range).join(matching_runs, "run_id", "left_semi")

    result = ingest(
        filter_by_run_state(responses, False), locations, raw, snapshot, attempt_number
    )
    logs = (
        {_FAILURES: result.failed_runs.join(runs, "run_id")}
        if result.runs_failed
        else {}
    )
    if True in run_id_ranges:
        late_responses = stored(
            payloads.deduplicate_responses(
                filter_by_run_state(unprocessed_responses, True)
            )
        )
        result = replace(result, late_responses=late_responses.count())
        log.warning(
            "%d responses came after their runs were loaded", result.late_responses
        )
        logs[_QUARANTINE] = late_responses.withColumn("outcome", lit(LATE))
        logs[_SETTLED] = late_responses.select("response_id")
    if logs:
        raw.annotate(logs=logs)
    return result


def get_unprocessed_responses(responses: DataFrame, raw: Table) -> DataFrame:
    """Return the responses that were neither part of a load nor quarantined."""
    return responses.join(
        raw.log(_SETTLED, "response_id bigint"), "response_id", "left_anti"
    )


def get_run_statuses(responses: DataFrame, raw: Table) -> DataFrame:
    """Return each run's start time (``began``) and ``exit_status``: 0 if it loaded rows, else 1."""
    loaded_runs = (
        read_loaded_runs(raw).select("run_id", lit(0).alias("exit_status")).distinct()
    )
    runs = responses.groupBy("run_id").agg(F.min("fetched_at").alias("began"))
    return runs.join(loaded_runs, "run_id", "left").fillna(1, "exit_status")


def exit_status(responses: DataFrame, raw: Table) -> int:
    """Return the latest run's status, or 1 if there are no runs. A retry can't mask an outage."""
    latest_status = max_by("exit_status", struct("began", "run_id"))
    return (
        get_run_statuses(responses, raw).agg(coalesce(latest_status, lit(1))).first()[0]
    )


def read_loaded_runs(raw: Table) -> DataFrame:
    """Read the run log: each loaded run, the attempt that loaded it and its row count."""
    return raw.log(_RUNS, _RUN_SCHEMA)


def read_failed_attempts(raw: Table) -> DataFrame:
    """Read every failed attempt to load a run, with its diagnostic counts."""
    return raw.log(_FAILURES, _FAILURE_SCHEMA)


def load_responses(
    parsed_responses: DataFrame, raw: Table, logs: Logs = None, notes: Notes = None
) -> int:
    """Append the rows from valid responses and quarantine the other responses in one commit."""
    rejected_responses = parsed_responses.where(col("outcome") != payloads.OK).select(
        *_QUARANTINE_SCHEMA.names
    )
    return raw.append(
        payloads.raw_rows(parsed_responses),
        {_QUARANTINE: rejected_responses, **(logs or {})},
        notes,
    )


def ingest_leniently(
    responses: DataFrame, locations: DataFrame, raw: Table
) -> DataFrame:
    """Load each valid response independently, so one malformed body doesn't fail a whole run.

    Returns each response's outcome, loaded row count and number of null measures.
    """
    parsed_responses = checkpoint(payloads.answers(responses, locations))
    run_log = parsed_responses.groupBy("run_id").agg(
        F.sum("n_rows").alias("rows_loaded")
    )
    run_log = run_log.where(col("rows_loaded") > 0)
    load_responses(
        parsed_responses,
        raw,
        {_RUNS: run_log, _SETTLED: parsed_responses.select("response_id")},
    )
    return parsed_responses.select(
        "response_id",
        "run_id",
        "outcome",
        col("n_rows").alias("rows_loaded"),
        payloads.count_missing_values().alias("n_missing_values"),
    )


def quarantined_responses(raw: Table) -> DataFrame:
    """Read all quarantined responses, with their outcome and original body."""
    return raw.log(_QUARANTINE, _QUARANTINE_SCHEMA)


def build_run_report(
    responses: DataFrame, locations: DataFrame, initial_row_count: int
) -> DataFrame:
    """Dry-run the ingest, reporting each run's outcome and the table's row count after it."""
    # Reduce each body to an outcome map-side, so only narrow rows are shuffled.
    outcomes = payloads.classify(responses).select(
        "response_id", "run_id", "location_id", "fetched_at", "outcome", "n_rows"
    )
    runs = payloads.summarise_runs(
        payloads.join_locations(outcomes.distinct(), locations)
    )
    return (
        Sequences.of(runs, [], ["ended_at", "run_id"])
        .scan(table_rows=total(col("rows_loaded")))
        .rows()
        .withColumn("table_rows", col("table_rows") + initial_row_count)
        .drop("ended_at", "rows_fetched")
    )
