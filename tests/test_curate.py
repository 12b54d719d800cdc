"""Tests for selecting the latest version of each record and writing it to the curated table."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from hourlake.jobs import curate
from hourlake.operators import curation
from hourlake.operators.merge import upsert
from hourlake.sources.tables import MergeCounts, MissingTableError
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row

EARLY = "2024-01-15T03:00:00"
LATE = "2024-01-15T09:00:00"
LATEST = "2024-01-15T11:00:00"
RAW_ROWS = [
    make_raw_row("Madrid", 8, 9.0, EARLY),
    make_raw_row("Madrid", 8, 10.0, LATE),
    make_raw_row("Madrid", -16, 5.0, LATE),
    make_raw_row("Bilbao", 8, 4.0, None),
    make_raw_row("Bilbao", 8, None, EARLY),
    make_raw_row("Sevilla", 8, 19.0, LATE),
    make_raw_row("Sevilla", 8, 20.0, LATE),
]
EXPECTED_TODAY = [
    ("Madrid", 10.0, "Templada"),
    ("Bilbao", None, "Muy calida"),
    ("Sevilla", 20.0, "Calida"),
]


@pytest.fixture
def target(spark, curated):
    rows = [make_raw_row("Madrid", -16, 3.0), make_raw_row("Madrid", 8, 12.0, LATEST)]
    rows += [make_raw_row("Bilbao", 8, 4.0)]
    curated.replace(curation.curate(make_df(spark, rows), NOW - timedelta(hours=1)))
    return curated


def published(table):
    return table.read().select("ciudad", "temperatura_c", "categoria_temperatura")


def read_temperatures(table) -> list[float]:
    return sorted(row.temperatura_c for row in table.read().collect())


def test_rebuild_keeps_only_latest_rows_for_today(spark, target):
    for rows in (RAW_ROWS, RAW_ROWS[::-1] * 2):
        assert curate.rebuild(make_df(spark, rows), target, NOW) == 3
        assert_same_rows(published(target), EXPECTED_TODAY)


def test_rebuild_of_empty_day_leaves_empty_table(spark, target):
    assert (
        curate.rebuild(make_df(spark, RAW_ROWS), target, NOW, "Pacific/Kiritimati") == 0
    )
    assert (target.read().count(), len(target.read().columns)) == (0, 16)


def test_merge_overwrites_newer_rows_and_preserves_history(spark, target, stopped):
    raw_df = make_df(spark, RAW_ROWS)
    with stopped(target):
        curate.merge_today(raw_df, target, NOW)
    assert curate.merge_today(raw_df, target, NOW) == MergeCounts(inserted=1, updated=2)
    assert_same_rows(published(target), [*EXPECTED_TODAY, ("Madrid", 3.0, "Fria")])
    first_merge_df = target.read()
    assert first_merge_df.where(first_merge_df.transformado_en == NOW).count() == 3
    curate.merge_today(raw_df, target, NOW)
    assert_same_rows(target.read(), first_merge_df)


def test_merge_raises_on_missing_target(spark, curated):
    with pytest.raises(MissingTableError):
        curate.merge_today(make_df(spark, RAW_ROWS), curated, NOW)


def test_backfill_respects_date_range(spark, target):
    counts = curate.backfill(
        make_df(spark, RAW_ROWS), target, NOW, last_day=date(2024, 1, 14)
    )
    assert counts == MergeCounts(inserted=0, updated=1)
    assert read_temperatures(target) == [4.0, 5.0, 12.0]


def test_watermark_is_committed_atomically_with_rows(spark, target, stopped):
    raw_df = make_df(spark, RAW_ROWS)
    with stopped(target):
        curate.merge_since_watermark(raw_df, target, NOW)
    assert target.note(curate.WATERMARK) is None

    assert curate.merge_since_watermark(raw_df, target, NOW) == MergeCounts(
        inserted=1, updated=1
    )
    assert read_temperatures(target) == [4.0, 5.0, 12.0, 20.0]
    partition_dirs = target.folders()
    assert curate.merge_since_watermark(raw_df, target, NOW) == MergeCounts()
    assert (target.note(curate.WATERMARK), target.folders()) == (LATE, partition_dirs)


def test_incremental_merge_reads_only_new_files(spark, raw, target):
    raw.append(make_df(spark, RAW_ROWS))
    curate.merge_since_watermark(raw, target, NOW)
    # Corrupt the already merged files so that any attempt to read them fails.
    for path in Path(raw.location.removeprefix("file:")).glob("data/*/*/*.parquet"):
        path.write_bytes(b"not parquet")
    raw.append(make_df(spark, [make_raw_row("Lugo", 8, 7.0, LATEST)]))
    assert curate.merge_since_watermark(raw, target, NOW) == MergeCounts(inserted=1)


def test_upsert_rejects_duplicate_source_keys_and_never_matches_nulls(spark):
    def make_keyed_df(*rows):
        return make_df(spark, list(rows), "value int, key string")

    target_df = make_keyed_df((1, "a"), (2, None))
    assert_same_rows(
        upsert(target_df, make_keyed_df((None, "a"), (4, None), (5, None)), ["key"]),
        [
            (None, "a", "update"),
            (2, None, "keep"),
            (4, None, "insert"),
            (5, None, "insert"),
        ],
    )
    with pytest.raises(Exception, match='repeats the key {"key":"b"}'):
        upsert(target_df, make_keyed_df((3, "b"), (4, "b")), ["key"]).collect()
