"""Tests for per-task sort size when selecting the latest records, using synthetic cities."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hourlake import session
from hourlake.analytics import weather
from hourlake.operators import parts
from hourlake.operators.versions import newest
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_raw_row

WIND_VALUES = {"velocidad_viento_kmh": 5.0, "dir_viento_grados": 90.0}


@pytest.fixture
def versions(spark, monkeypatch) -> DataFrame:
    """Return two versions each of 400 city-hours, in one partition treated as a large input."""
    monkeypatch.setattr(session, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(parts, "PART_ROWS", 50)
    rows = [
        make_raw_row(
            f"Town {city_id}",
            hour,
            float(city_id + day),
            f"2024-01-{day}T03:00:00",
            **WIND_VALUES,
        )
        for city_id in range(50)
        for hour in range(0, 48, 6)
        for day in (15, 16)
    ]
    return make_df(spark, rows).coalesce(1)


@pytest.mark.parametrize("splits, shuffle_tasks", [(1, 8), (8, 1)])
def test_sort_size_per_task_is_bounded(
    versions, monkeypatch, configure, capsys, splits, shuffle_tasks
):
    monkeypatch.setattr(parts, "SORT_ROWS", 300)
    configure({"spark.sql.shuffle.partitions": str(shuffle_tasks)})
    latest_df = newest(session.checkpoint(versions.repartition(splits)))
    latest_df.explain()
    assert "Sort" not in capsys.readouterr().out.split("Exchange hashpartitioning")[-1]
    partition_sizes = [
        row["count"]
        for row in latest_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and 2 * max(partition_sizes) <= 300


@pytest.mark.parametrize(
    "report",
    [
        newest,
        weather.daily_summary,
        weather.wind_rose,
        weather.extreme_cities,
    ],
)
def test_repartitioning_preserves_results(versions, monkeypatch, report):
    expected = list(map(tuple, report(versions).collect()))
    monkeypatch.setattr(parts, "SORT_ROWS", 300)
    assert expected
    assert_same_rows(report(versions), expected)
