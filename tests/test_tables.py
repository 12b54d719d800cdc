"""Tests for the table state visible to readers after successful and failed writes."""

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import lit

from hourlake import schemas
from hourlake.operators.curation import curate
from hourlake.sources import files, layouts
from hourlake.sources.inputs import read_rows
from hourlake.sources.tables import MergeCounts, MissingTableError, Table
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row

ROWS = [make_raw_row(hour=-24), make_raw_row(hour=1), make_raw_row(hour=2)]


def read_sorted_rows(table: Table) -> list[dict]:
    return [row.asDict() for row in table.read().orderBy("timestamp_hora").collect()]


def test_read_and_merge_raise_on_missing_table(spark, raw):
    with pytest.raises(MissingTableError):
        raw.read()
    with pytest.raises(MissingTableError):
        raw.merge(make_df(spark, []), schemas.KEY_COLUMNS)
    assert raw.append(make_df(spark, [])) == 0
    assert not raw.exists()


def test_ensure_preserves_existing_rows(spark, raw):
    raw.ensure()
    assert (raw.read().schema, read_sorted_rows(raw)) == (schemas.RAW, [])
    assert raw.append(make_df(spark, ROWS)) == 3
    raw.ensure()
    assert read_sorted_rows(raw) == ROWS


def test_replace_accepts_query_over_same_table(spark, raw):
    raw.append(make_df(spark, ROWS))
    original_df = raw.read()
    assert raw.replace(original_df.where("hora > 0")) == 2
    assert read_sorted_rows(raw) == ROWS[1:]
    assert original_df.count() == 3
    retired_names = [path.rpartition("/")[2] for path in raw.retired_paths()]
    assert retired_names == ["day=2024-01-14", "day=2024-01-15", "0000000001.json"]
    assert not set(raw.retired_paths()) & set(raw.folders())


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, raw, stopped, write):
    raw.append(make_df(spark, ROWS))
    with pytest.raises(Exception, match="required column ciudad is null"):
        write(raw, make_df(spark, [make_raw_row(), make_raw_row(None)]))
    with pytest.raises(TypeError, match="hora is string"):
        write(raw, make_df(spark, ROWS).withColumn("hora", lit("8")))
    with stopped(raw):
        write(
            raw, make_df(spark, [make_raw_row()]), {"seen": spark.range(2)}, {"mark": 1}
        )
    assert read_sorted_rows(raw) == ROWS
    assert (raw.note("mark"), raw.log("seen", "id bigint").count()) == (None, 0)


def test_write_based_on_stale_read_fails(spark, raw):
    raw.append(make_df(spark, ROWS[:1]))
    pinned_table = raw.pinned()
    pinned_table.append(make_df(spark, ROWS[1:2]))
    raw.append(make_df(spark, ROWS[2:]))
    assert read_sorted_rows(pinned_table) == ROWS[:2]
    with pytest.raises(FileExistsError):
        pinned_table.replace(pinned_table.read())
    assert read_sorted_rows(raw) == ROWS


def test_table_creation_fails_if_location_has_other_data(spark, raw):
    make_df(spark, ROWS).write.parquet(raw.location)
    with pytest.raises(FileExistsError, match="holds other data"):
        raw.append(make_df(spark, ROWS))
    assert read_rows(spark, raw.location, schemas.RAW).count() == 3


def test_read_by_day_matches_hour_label_or_date(spark, raw):
    misdated_row = make_raw_row(hour=-48, fecha="2024-01-15")
    malformed_rows = [
        misdated_row,
        make_raw_row(hour="../x=/y"),
        make_raw_row(hour=3, fecha=None),
        make_raw_row(fecha=""),
    ]
    raw.append(make_df(spark, ROWS + malformed_rows))
    assert raw.days() == ["2024-01-14", "2024-01-15"]
    assert_same_rows(
        raw.read(["2024-01-15"]), make_df(spark, ROWS[1:] + malformed_rows)
    )


def test_merge_rewrites_only_affected_partitions(spark, curated):
    curated.replace(curate(make_df(spark, ROWS), NOW))
    unaffected_partition, affected_partition = curated.folders()
    source_df = curate(
        make_df(spark, [make_raw_row(hour=2, temperature=None), make_raw_row(hour=3)]),
        NOW,
    )
    assert curated.merge(source_df, schemas.KEY_COLUMNS) == MergeCounts(
        inserted=1, updated=1
    )
    assert (
        unaffected_partition in curated.folders()
        and affected_partition not in curated.folders()
    )
    assert [row["temperatura_c"] for row in read_sorted_rows(curated)] == [
        10.0,
        10.0,
        None,
        10.0,
    ]


def test_catalog_table_reflects_every_write(spark, tmp_path):
    table_name = f"test_{uuid.uuid4().hex}.weather"
    external_path = str(tmp_path / "it's here")
    make_df(spark, ROWS[:1]).write.parquet(external_path)
    raw = Table(spark, str(tmp_path / "a table"), layouts.RAW, table_name)
    raw.ensure()
    assert spark.table(table_name).count() == 0
    raw.attach(external_path)
    raw.append(make_df(spark, ROWS[1:]))
    assert_same_rows(
        read_rows(spark, f"table:{table_name}", schemas.RAW), make_df(spark, ROWS)
    )
    assert spark.table(table_name).where("day = '2024-01-15'").count() == 2

    curated_table = Table(spark, raw.location, layouts.CURATED, table_name)
    with pytest.raises(TypeError, match="other columns"):
        curated_table.append(curate(raw.read(), NOW))
    curated_table.replace(curate(raw.read().where("hora = 1"), NOW))
    assert [row.categoria_temperatura for row in spark.table(table_name).collect()] == [
        "Templada"
    ]
    assert spark.read.parquet(external_path).count() == 1


def test_location_can_contain_glob_characters(spark, tmp_path):
    raw = Table(spark, str(tmp_path / "lake[1]" / "{a,b}*"), layouts.RAW)
    assert raw.append(make_df(spark, ROWS), {"seen": spark.range(2)}) == 3
    reopened_table = Table(spark, raw.location, layouts.RAW)
    assert (
        read_sorted_rows(reopened_table),
        reopened_table.log("seen", "id bigint").count(),
    ) == (ROWS, 2)
    assert reopened_table.retired_paths() == []


def test_row_count_stays_accurate_for_all_write_operations(spark, raw, tmp_path):
    make_df(spark, ROWS[:1]).write.parquet(str(tmp_path / "export"))
    for write in (
        lambda: raw.append(make_df(spark, ROWS[1:])),
        lambda: raw.attach(str(tmp_path / "export")),
        lambda: raw.merge(
            make_df(spark, [make_raw_row(hour=2), make_raw_row(hour=3)]),
            schemas.KEY_COLUMNS,
        ),
        lambda: raw.replace_days(["2024-01-15"], make_df(spark, [make_raw_row()])),
        lambda: raw.replace(make_df(spark, [])),
    ):
        write()
        assert raw.count() == raw.read().count()


def test_catalog_sync_is_incremental_and_recovers_after_crash(
    spark, tmp_path, stopped, monkeypatch
):
    table_name = f"test_{uuid.uuid4().hex}.weather"
    raw = Table(spark, str(tmp_path / "raw"), layouts.RAW, table_name)
    raw.append(make_df(spark, ROWS))
    with stopped(raw, after=True):
        raw.replace(make_df(spark, ROWS[:2]))
    raw.ensure()
    assert spark.table(table_name).count() == 2

    original_sql, statements = spark.sql, []
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    raw.append(make_df(spark, [make_raw_row(hour=48)]))
    assert " ".join(statements).count("PARTITION (") == 1 and "2024-01-14" not in str(
        statements
    )
    assert spark.table(table_name).count() == 3


def test_snapshot_files_preserve_nulls_and_unicode(spark, snapshot):
    row = make_raw_row("Málaga \U0001f30d", temperature=None)
    snapshot.replace(make_df(spark, [row]))
    (snapshot_dir,) = snapshot.folders()
    part_files = Path(snapshot_dir.removeprefix("file:")).glob("*.json")
    text = "".join(part_file.read_text("utf-8") for part_file in part_files)
    assert json.loads(text) == row
    assert row["ciudad"] in text


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "versions" / "1.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    writers, barrier = list("abcdefgh"), Barrier(8)

    def try_create_file(path: str, writer: str) -> str | None:
        barrier.wait(timeout=60)
        try:
            files.create_text(spark, path, writer)
        except FileExistsError:
            return None
        return writer

    with ThreadPoolExecutor(len(writers)) as pool:
        for trial in range(40):
            path = str(tmp_path / f"{trial}.json")
            successful_writers = [
                result
                for result in pool.map(try_create_file, [path] * len(writers), writers)
                if result
            ]
            assert successful_writers == [files.read_text(spark, path)]
    assert not list(tmp_path.glob("*.draft"))


def test_create_text_works_without_hard_link_support(spark, tmp_path, monkeypatch):
    def raise_permission_error(path: Path, target: Path) -> None:
        raise PermissionError("this disk has no hard links")

    monkeypatch.setattr(Path, "hardlink_to", raise_permission_error)
    path = str(tmp_path / "1.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"
