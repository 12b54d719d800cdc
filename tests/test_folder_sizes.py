"""Tests for a table's partition size statistics. The malformed hour labels are synthetic."""

import json
from pathlib import Path

from hourlake.jobs.curate import merge_rows
from hourlake.operators import parts
from hourlake.operators.curation import curate
from hourlake.operators.parts import Parts
from hourlake.sources import layouts, tables
from hourlake.sources.tables import Table
from tests.rows import NOW, make_df, make_raw_row

ROWS = [
    make_raw_row(city, hour)
    for city in ("Alba", "Brea", "")
    for hour in (1, 1, 2, 30, "soon")
]
DAYS = ["2024-01-15", "2024-01-16"]


def append_with_stats(table: Table, rows: list[dict]) -> None:
    df = make_df(table.spark, rows)
    table.append(df, parts=Parts.of(df, table.folder_name()))


def assert_stats_match_counts(table: Table) -> None:
    actual = table.parts(DAYS)
    expected = Parts.of(table.read(DAYS), table.folder_name())
    assert (actual.sizes, actual.crowded) == (expected.sizes, expected.crowded)
    assert actual.peaks >= expected.peaks
    assert table.count() == expected.sizes.total()


def test_stats_stay_accurate_across_all_write_operations(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), layouts.CURATED, buckets=2)
    extra_df = curate(
        make_df(spark, [make_raw_row("Cela", hour) for hour in (1, 2, 3, "")]), NOW
    )
    extra_df.write.parquet(str(tmp_path / "export"))
    stats = Parts.of(extra_df, table.folder_name())
    table.ensure()
    for write in (
        lambda: merge_rows(make_df(spark, ROWS), table),
        lambda: table.append(extra_df),
        lambda: table.attach(str(tmp_path / "export")),
        lambda: merge_rows(
            make_df(spark, [make_raw_row(hour=30), make_raw_row(hour=31)]), table
        ),
        lambda: table.replace_days(DAYS, extra_df, parts=stats),
        lambda: table.replace_days(DAYS, extra_df.limit(0), parts=stats),
    ):
        write()
        assert_stats_match_counts(Table(spark, table.location, table.layout))


def test_scans_only_potentially_skewed_partitions(raw, opened, monkeypatch):
    monkeypatch.setattr(parts, "CROWD_ROWS", 3)
    append_with_stats(raw, ROWS)
    assert not raw.parts(DAYS).crowded and not opened
    append_with_stats(raw, [make_raw_row("Cela")])
    assert not raw.parts(DAYS).crowded
    append_with_stats(raw, [make_raw_row("Alba")])
    assert raw.parts(DAYS).crowded
    assert {path.rpartition("=")[2] for path in opened} == {DAYS[0]}


def test_defers_stats_when_write_exceeds_partition_limit(raw, opened, monkeypatch):
    monkeypatch.setattr(tables, "_TALLIED_FOLDERS", 2)
    append_with_stats(raw, ROWS)
    assert raw.parts(DAYS).sizes == {DAYS[0]: 9, DAYS[1]: 3, layouts.UNDATED: 3}
    assert opened == raw.folders()


def test_recomputes_sizes_missing_from_manifest(spark, raw):
    append_with_stats(raw, ROWS)
    (manifest_path,) = Path(raw.location.removeprefix("file:")).glob("versions/*.json")
    manifest = json.loads(manifest_path.read_text())
    del manifest["sizes"]
    manifest_path.write_text(json.dumps(manifest))
    assert_stats_match_counts(Table(spark, raw.location, raw.layout))
