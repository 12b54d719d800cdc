"""Tests for elapsed time calculations, checked against Python's datetime arithmetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake import schemas
from hourlake.operators.elapsed import (
    PARTS,
    as_instant,
    elapsed_since_timestamps,
    elapsed_since_input_dates,
)
from tests.rows import NOW, make_df


def make_runs_df(spark, input_dates):
    return make_df(
        spark,
        [(n, NOW, text) for n, text in enumerate(input_dates)],
        schemas.ELAPSED_RUNS,
    )


def test_days_are_floored_and_remainder_is_non_negative(spark):
    expected = {
        None: (19737, 12, 0, 0),
        "2000-06-15 12:30:00": (8613, 23, 30, 0),
        "2024-01-15": (0, 12, 0, 0),
        "2024-1-5 \t1:2:3": (10, 10, 57, 57),
        "2024-01-15 12:00:00": (0, 0, 0, 0),
        "2024-01-15 12:00:01": (-1, 23, 59, 59),
        "2024-01-17": (-2, 12, 0, 0),
    }
    report = (
        elapsed_since_input_dates(make_runs_df(spark, expected))
        .orderBy("task_id")
        .collect()
    )
    assert [tuple(row[part] for part in PARTS) for row in report] == list(
        expected.values()
    )
    assert report[5].texto == "-1 días, 23:59:59"


def test_invalid_date_fails_only_its_own_run(spark):
    invalid_dates = [
        "",
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05T01:02:03",
        "2024-01-05 01:02",
        "24-01-05",
    ]
    invalid_dates += [
        "2024-01-05 01:02:03.5",
        "2024-01-05 01:02:60",
        "2024-02-30",
        "0000-01-01",
        "٢٠٢٤-1-5",
    ]
    *rejected, valid_row = elapsed_since_input_dates(
        make_runs_df(spark, [*invalid_dates, "2024-01-05"])
    ).collect()
    assert [tuple(row)[1:] for row in rejected] == [
        (None,) * 7 + (text,) for text in invalid_dates
    ]
    assert (valid_row.dias, valid_row.rejected_value) == (10, None)


def test_strict_mode_error_includes_invalid_date(spark):
    with pytest.raises(Exception, match="'yesterday' is not"):
        elapsed_since_input_dates(
            make_runs_df(spark, ["2024-01-05", "yesterday"]), strict=True
        ).collect()


def test_default_date_is_configurable(spark):
    assert (
        elapsed_since_input_dates(make_runs_df(spark, [None]), "2024-01-10")
        .first()
        .dias
        == 5
    )


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(TypeError, match="task_id is bigint"):
        as_instant(make_runs_df(spark, []), "task_id")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=40, max_size=40))
def test_elapsed_time_matches_python_timedelta(
    spark, pairs: list[tuple[datetime, datetime]]
):
    rows = [
        (n, now.replace(tzinfo=UTC), None, since, since.replace(tzinfo=UTC))
        for n, (since, now) in enumerate(pairs)
    ]
    report = elapsed_since_timestamps(
        make_df(spark, rows, schemas.ELAPSED_RUNS)
    ).collect()
    assert len(report) == 2 * len(rows)
    for row in report:
        _, now, _, _, since = rows[row.task_id]
        assert (row.diff_date, row.ahora_utc) == (since.isoformat(), now.isoformat())
        assert row.dias == (now - since).days
        assert (
            row.horas * 3600 + row.minutos * 60 + row.segundos == (now - since).seconds
        )
