"""Tests for raw table loading, restore and compaction. The malformed JSON is synthetic."""

import json
from datetime import date, timedelta

import pytest

from hourlake import schemas
from hourlake.defaults import APPEND, TRUNCATE
from hourlake.jobs import load, snapshots
from hourlake.jobs.compact import read_archived_rows, compact
from hourlake.jobs.load import LoadResult
from hourlake.jobs.rename import repair_city_names
from hourlake.operators.curation import curate
from hourlake.operators.versions import newest
from hourlake.sources.dataset import ParquetDataset
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row


@pytest.fixture
def filled(spark, raw):
    raw.append(make_df(spark, [make_raw_row("Old")] * 3))
    return raw


def make_load_lines_df(spark, batches: dict[int, list[str]]):
    rows = [
        (batch_id, line_no, line)
        for batch_id, lines in batches.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, schemas.LOAD_LINES)


def line(city: str | None) -> str:
    return json.dumps(make_raw_row(city))


def cities(table) -> list[str]:
    return sorted(row.ciudad for row in table.read().collect())


@pytest.mark.parametrize(("mode", "table_rows"), [(APPEND, 5), (TRUNCATE, 2)])
def test_only_valid_non_empty_batch_modifies_table(spark, filled, mode, table_rows):
    assert load.load_batch(
        make_load_lines_df(spark, {1: ["", " "]}), filled, mode
    ) == LoadResult(0, 3)
    with pytest.raises(Exception, match="not a valid raw record"):
        load.load_batch(
            make_load_lines_df(spark, {1: [line("New"), line(None)]}), filled, mode
        )
    valid_df = make_load_lines_df(spark, {1: [line("New")] * 2})
    assert load.load_batch(valid_df, filled, mode) == LoadResult(2, table_rows)


def test_rejects_unknown_write_mode(spark, raw):
    with pytest.raises(ValueError, match="UPSERT"):
        load.load_rows(make_df(spark, [make_raw_row()]), raw, "UPSERT")


def test_batches_apply_in_submission_order(spark, filled):
    valid_batches = {batch_id: [line(f"Batch {batch_id}")] for batch_id in range(1, 6)}
    lines_df = make_load_lines_df(spark, valid_batches | {6: [line("Bad"), "{"]})
    later = NOW + timedelta(microseconds=1)
    non_truncating_batches = [(1, NOW, None), (5, later, "write_truncate")]
    non_truncating_batches += [(6, later, TRUNCATE), (7, later, TRUNCATE)]
    load.load_batches(
        make_df(spark, non_truncating_batches, schemas.LOAD_BATCHES), lines_df, filled
    )
    assert cities(filled) == ["Batch 1", "Old", "Old", "Old"]

    batches = [
        (1, later, APPEND),
        (2, NOW, APPEND),
        (3, NOW, TRUNCATE),
        (4, NOW, APPEND),
    ]
    load.load_batches(make_df(spark, batches, schemas.LOAD_BATCHES), lines_df, filled)
    assert cities(filled) == ["Batch 1", "Batch 3", "Batch 4"]


def test_load_lines_quarantines_invalid_lines(spark, filled):
    lines_df = make_load_lines_df(spark, {1: [line("New"), "{", ""], 2: [line(None)]})
    assert load.load_lines(lines_df, filled) == LoadResult(1, 4)
    assert_same_rows(
        load.quarantined_lines(filled).drop("file"),
        [
            (1, 2, "not_object", None, "{"),
            (2, 1, "missing_required", "ciudad", line(None)),
        ],
    )


def test_snapshot_is_overwritten_unless_batch_is_empty(spark, snapshot):
    for batch in ([make_raw_row("First")], [make_raw_row("Second")] * 2, []):
        assert snapshots.save_snapshot(make_df(spark, batch), snapshot) == len(batch)
    assert cities(snapshot) == ["Second", "Second"]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_restore_is_idempotent(spark, filled, monkeypatch, broadcast_limit):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_LOADS", broadcast_limit)
    snapshot_json = json.dumps(
        [make_raw_row("Old"), make_raw_row("Lost"), make_raw_row("Lost")], indent=2
    )
    truncated_json = json.dumps([make_raw_row("Half"), make_raw_row("Half")])[:-20]
    files_df = make_df(
        spark,
        list(enumerate([snapshot_json, snapshot_json, truncated_json])),
        "id int, file_text string",
    )
    first_result = snapshots.restore(files_df, filled)
    assert (first_result.rows_recovered, first_result.skipped.collect()) == (1, [(2,)])
    assert snapshots.restore(files_df, filled).rows_recovered == 0
    assert cities(filled) == ["Lost", "Old", "Old", "Old"]


def test_compaction_only_affects_days_in_range(spark, raw):
    raw.append(make_df(spark, [make_raw_row(hour=hour) for hour in (-48, -24, 0)] * 2))
    middle_day = date(2024, 1, 14)
    assert (
        compact(raw, date(2024, 1, 1), first_day=middle_day, last_day=middle_day) == 1
    )
    assert_same_rows(
        raw.read().groupBy("fecha").count(),
        [("2024-01-13", 2), ("2024-01-14", 1), ("2024-01-15", 2)],
    )


def test_compacts_attached_rows_in_range_into_few_files(
    spark, raw, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [make_raw_row(f"Town {n}", hour) for n in range(40) for hour in (-24, 0)] * 2
    make_df(spark, rows).write.parquet(str(tmp_path / "export"))
    raw.attach(str(tmp_path / "export"))
    keep_from = date(2024, 1, 1)
    empty_day = date(2020, 1, 1)
    today = NOW.date()
    assert (compact(raw, keep_from, empty_day, empty_day), raw.days()) == (0, [])
    assert (compact(raw, keep_from, today, today), raw.count()) == (40, 120)
    assert len(list(tmp_path.glob("raw/data/*/*/*.parquet"))) == 2


def test_city_name_repair_recovers_from_failure_between_table_writes(
    spark, raw, curated, stopped
):
    rows = [
        make_raw_row("Alba"),
        make_raw_row(" ALBA", temperature=25.0),
        make_raw_row("alba", latitud=None),
    ]
    locations_df = make_df(
        spark, [(2, "alba", 40.0, -3.0), (1, "Alba", 40.0, -3.0)], schemas.LOCATIONS
    )
    raw.append(make_df(spark, rows))
    curated.replace(curate(make_df(spark, rows), NOW))
    with stopped(curated):
        repair_city_names(locations_df, raw, curated)
    assert repair_city_names(locations_df, raw, curated).collect() == [
        (" ALBA", 40.0, -3.0, "Alba")
    ]
    assert cities(raw) == ["Alba", "Alba", "alba"]
    result_df = curated.read().select("ciudad", "categoria_temperatura")
    assert_same_rows(result_df, [("Alba", "Calida"), ("alba", "Templada")])
    repair_city_names(locations_df, raw, curated)
    assert (raw.publication(), curated.publication()) == (2, 2)


def test_compaction_does_not_lose_or_duplicate_rows(spark, odd_data, raw, stopped):
    original_df = ParquetDataset(spark, odd_data).raw
    keep_from = date(2024, 1, 10)
    row_count = raw.append(original_df)
    with stopped(raw):
        compact(raw, keep_from)
    assert (raw.read().count(), read_archived_rows(raw).count()) == (row_count, 0)

    assert 0 < compact(raw, keep_from) == read_archived_rows(raw).count()
    assert compact(raw, keep_from) == 0
    assert_same_rows(raw.read().union(read_archived_rows(raw)), original_df)
    assert_same_rows(newest(raw.read()), newest(original_df))
