"""Tests for run ingestion, standalone and in the daily job. The malformed bodies are synthetic."""

import pytest

from hourlake import schemas
from hourlake.jobs import ingest
from hourlake.jobs.daily import DailyResult, run_daily_job
from tests.comparison import assert_same_rows
from tests.rows import NOW, body, make_df, make_raw_row, make_response

SUCCESSFUL_RUN_RESPONSES = [
    make_response(1),
    make_response(1),
    make_response(2, http_status=500),
    make_response(3, body(2), run_id=2),
]
FAILED_RUN_RESPONSES = [
    make_response(4, run_id=3),
    make_response(5, "<html>", run_id=3),
    make_response(6, "{}", run_id=4),
]


@pytest.fixture
def inputs(spark):
    def make_inputs(responses):
        locations_df = make_df(spark, [(1, "Alba", 40.0, -3.0)], schemas.LOCATIONS)
        return make_df(spark, responses, schemas.RESPONSES), locations_df

    return make_inputs


def test_each_run_loads_atomically(inputs, raw, snapshot):
    result = ingest.ingest(
        *inputs(SUCCESSFUL_RUN_RESPONSES + FAILED_RUN_RESPONSES), raw, snapshot
    )
    assert (result.runs_loaded, result.runs_failed) == (2, 2)
    assert (result.rows_fetched, result.rows_loaded, result.table_rows) == (8, 5, 5)
    assert_same_rows(
        result.runs.select("run_id", "status"),
        [(1, "loaded"), (2, "loaded"), (3, "aborted"), (4, "no_rows")],
    )
    assert_same_rows(snapshot.read(), raw.read())

    rerun_result = ingest.ingest(*inputs(SUCCESSFUL_RUN_RESPONSES[3:]), raw, snapshot)
    assert (
        rerun_result.rows_loaded,
        rerun_result.table_rows,
        snapshot.read().count(),
    ) == (2, 7, 2)


def test_writes_nothing_when_all_runs_fail(inputs, raw, snapshot):
    result = ingest.ingest(*inputs(FAILED_RUN_RESPONSES), raw, snapshot)
    assert (result.runs_failed, result.rows_loaded, result.table_rows) == (2, 0, 0)
    assert not raw.exists() and not snapshot.exists()


@pytest.mark.parametrize(("published", "start_no"), [(False, 3), (True, 2)])
def test_resume_after_crash_loads_each_run_exactly_once(
    inputs, raw, stopped, published, start_no
):
    ingest.resume_ingest(*inputs(SUCCESSFUL_RUN_RESPONSES[:3]), raw)
    with stopped(raw, publication=2, after=published):
        ingest.resume_ingest(*inputs(SUCCESSFUL_RUN_RESPONSES), raw)
    assert ingest.resume_ingest(*inputs(SUCCESSFUL_RUN_RESPONSES), raw).table_rows == 5
    assert_same_rows(ingest.read_loaded_runs(raw), [(1, 1, 3), (2, start_no, 2)])


def test_failed_run_is_retried_only_on_new_response_or_retry_flag(spark, inputs, raw):
    initial_responses = [
        make_response(1, http_status=500),
        make_response(2, run_id=2, location_id=7),
    ]
    assert ingest.resume_ingest(*inputs(initial_responses), raw).runs_failed == 2
    assert_same_rows(
        ingest.read_failed_attempts(raw).select("run_id", "status"),
        [(1, "no_rows"), (2, "aborted")],
    )

    responses_df, locations_df = inputs([*initial_responses, make_response(3)])
    retry_result = ingest.resume_ingest(responses_df, locations_df, raw)
    assert (retry_result.runs_loaded, retry_result.runs_failed) == (1, 0)

    corrected_locations_df = make_df(
        spark, [(7, "Brea", 41.0, -2.0)], schemas.LOCATIONS
    )
    assert (
        ingest.resume_ingest(
            responses_df, corrected_locations_df, raw, retry_failed=True
        ).table_rows
        == 6
    )


def test_late_response_is_quarantined_once(inputs, raw):
    ingest.resume_ingest(*inputs(SUCCESSFUL_RUN_RESPONSES), raw)
    late_responses = [make_response(9), make_response(9)]
    results = [
        ingest.resume_ingest(*inputs(batch), raw)
        for batch in (late_responses, SUCCESSFUL_RUN_RESPONSES + late_responses)
    ]
    assert [(result.late_responses, result.table_rows) for result in results] == [
        (1, 5),
        (0, 5),
    ]
    quarantined_df = ingest.quarantined_responses(raw).select(
        "response_id", "outcome", "body"
    )
    assert_same_rows(quarantined_df, [(9, "late", body())])


def test_exit_status_depends_only_on_latest_run(inputs, raw):
    ingest.ingest(
        *inputs(
            [
                make_response(1, http_status=500),
                make_response(2, run_id=2),
                *FAILED_RUN_RESPONSES,
            ]
        ),
        raw
    )
    batches = [
        [],
        [make_response(1), make_response(2, run_id=2)],
        [make_response(2, run_id=2), *FAILED_RUN_RESPONSES],
    ]
    assert [ingest.exit_status(inputs(batch)[0], raw) for batch in batches] == [1, 0, 1]


def test_lenient_ingest_quarantines_only_invalid_responses(inputs, raw):
    ingest.ingest_leniently(
        *inputs(SUCCESSFUL_RUN_RESPONSES + FAILED_RUN_RESPONSES), raw
    )
    assert raw.read().count() == 8
    assert_same_rows(
        ingest.quarantined_responses(raw).select("response_id", "outcome", "body"),
        [(2, "http_error", body()), (5, "malformed", "<html>"), (6, "empty", "{}")],
    )


def test_daily_job_restart_does_not_append_duplicates(
    spark, inputs, raw, curated, stopped
):
    raw.append(make_df(spark, [make_raw_row(hour=0), make_raw_row(hour=-1)]))
    assert run_daily_job(
        *inputs(SUCCESSFUL_RUN_RESPONSES[3:]), raw, curated, now=NOW
    ) == DailyResult(0, 2, 2, 0, 2)
    with stopped(curated):
        run_daily_job(*inputs(SUCCESSFUL_RUN_RESPONSES), raw, curated, now=NOW)
    assert run_daily_job(
        *inputs(SUCCESSFUL_RUN_RESPONSES), raw, curated, now=NOW
    ) == DailyResult(0, 0, 0, 2, 1)
    assert raw.read().count() == 7
    assert_same_rows(
        curated.read().select("hora", "temperatura_c"), [(n, None) for n in range(3)]
    )
