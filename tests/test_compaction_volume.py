"""Tests for how often compaction shuffles the rows it retains."""

from datetime import date

from hourlake.jobs.compact import read_archived_rows, compact
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_raw_row


def test_retained_rows_are_written_without_extra_shuffle(spark, raw, written_plans):
    keys = [(city, hour) for city in ("Alba", "Other") for hour in (1, 30)]
    raw.append(
        make_df(
            spark, [make_raw_row(*key, value) for key in keys for value in (1.0, 2.0)]
        )
    )
    written_plans.clear()
    assert compact(raw, keep_versions_from=date(2024, 2, 1)) == 4
    assert_same_rows(raw.read().select("temperatura_c"), [(2.0,)] * 4)
    assert_same_rows(read_archived_rows(raw).select("temperatura_c"), [(1.0,)] * 4)
    downstream_plan, marker, _ = written_plans[0].partition("surplus")
    assert marker and "Exchange" not in downstream_plan
