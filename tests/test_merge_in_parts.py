"""Tests for co-partitioned upserts that shuffle the source and target once each."""

import pytest

from hourlake.jobs import curate
from hourlake.operators import parts
from hourlake.operators.merge import upsert
from hourlake.schemas import KEY_COLUMNS
from hourlake.sources.layouts import partition_for_key
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row

CITY_HOURS = [(f"Town {n}", hour) for n in range(6) for hour in (1, 2, 30)]


def partitioned_upsert(target_df, source_df):
    partition_plan = parts.Parts.of(source_df, partition_for_key(2)).including(
        target_df
    )
    return upsert(
        partition_plan.deal(target_df), partition_plan.deal(source_df), KEY_COLUMNS
    ).drop(parts.PARTITION_COLUMN)


def test_partitioned_upsert_matches_join_based_upsert(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 2)
    target_keys = [*CITY_HOURS[:12], CITY_HOURS[8], (None, 1), ("Alba", "soon")]
    source_keys = [*CITY_HOURS[6:], (None, 1), (None, 1), ("Alba", "soon")]
    target_df = make_df(spark, [make_raw_row(*key, 1.0) for key in target_keys])
    source_df = make_df(
        spark, [make_raw_row(*key, float(n)) for n, key in enumerate(source_keys)]
    )
    expected = list(map(tuple, upsert(target_df, source_df, KEY_COLUMNS).collect()))
    assert_same_rows(partitioned_upsert(target_df, source_df), expected)
    with pytest.raises(Exception, match="repeats the key"):
        partitioned_upsert(target_df, source_df.union(source_df)).collect()


@pytest.mark.parametrize("crowded", [False, True])
def test_backfill_write_reuses_merge_partitioning(
    spark, curated, written_plans, monkeypatch, crowded
):
    monkeypatch.setattr(parts, "PART_ROWS", 8)
    monkeypatch.setattr(parts, "CROWD_ROWS", 1 if crowded else 100)
    curated.ensure()
    curate.backfill(
        make_df(spark, [make_raw_row(*key, 1.0) for key in CITY_HOURS[:12]]),
        curated,
        NOW,
    )
    versions = [
        make_raw_row(*key, value) for key in CITY_HOURS[6:] for value in (2.0, 3.0)
    ]
    counts = curate.backfill(make_df(spark, versions), curated, NOW)
    assert (counts.inserted, counts.updated) == (6, 6)
    assert_same_rows(
        curated.read().select("temperatura_c"), [(1.0,)] * 6 + [(3.0,)] * 12
    )
    assert written_plans[-1].count("Exchange hashpartitioning") == (3 if crowded else 2)
    assert ("1, Partial" in written_plans[-1]) == crowded


def test_duplicate_key_check_adds_no_extra_sort(spark, curated, written_plans):
    curated.ensure()
    for value in (1.0, 2.0):
        curate.backfill(
            make_df(spark, [make_raw_row(*key, value) for key in CITY_HOURS * 2]),
            curated,
            NOW,
        )
    assert_same_rows(curated.read().select("temperatura_c"), [(2.0,)] * len(CITY_HOURS))
    assert written_plans[-1].count("Sort [") == 2
