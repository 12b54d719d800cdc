"""Tests that compare approximate aggregations with exact results."""

import math
import random
from collections import defaultdict

import pytest

from hourlake.analytics import volumes
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_raw_row


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(6)
    rows = [
        make_raw_row(f"Town {city_id}", hour, rng.gauss(hour, 8))
        for city_id in range(400)
        for hour in range(-24, 24)
    ] + [make_raw_row(hour=-100)]
    invalid_rows = [
        make_raw_row(temperature=math.nan),
        make_raw_row(hour="2024-01-15 08:00", temperature=1e6),
    ]
    invalid_rows += [
        row | {"temperatura_c": 1e6, "cargado_en_utc": None} for row in rows[:5000]
    ]
    temperatures_by_day = defaultdict(list)
    for row in rows:
        for day in (row["fecha"], "all"):
            temperatures_by_day[day].append(row["temperatura_c"])

    estimates = volumes.estimate_temperature_quantiles(
        make_df(spark, rows + invalid_rows)
    ).collect()
    assert {row.label_day: row.n_values for row in estimates} == {
        d: len(v) for d, v in temperatures_by_day.items()
    }
    for row in estimates:
        values = sorted(temperatures_by_day[row.label_day])
        n_values = row.n_values
        for name, quantile in volumes.QUANTILES.items():
            min_rank = math.floor((quantile - 0.01) * n_values)
            max_rank = math.ceil((quantile + 0.01) * n_values)
            assert (
                values[max(min_rank, 1) - 1]
                <= row[name]
                <= values[min(max_rank, n_values) - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(7)
    rows = [
        make_raw_row(
            f"Town {rng.randrange(300 * day)}", i % 24, loaded=f"2024-01-0{day}T"
        )
        for day in range(1, 6)
        for i in range(5000)
    ] + [
        make_raw_row("", "", loaded=""),
        make_raw_row("a", "b", loaded=""),
        make_raw_row(loaded=None),
    ]
    estimates = (
        volumes.estimate_distinct_keys(make_df(spark, rows))
        .orderBy("load_day")
        .collect()
    )
    assert len(estimates) == 6
    cumulative_keys = set()
    for estimate in estimates:
        daily_rows = [
            r for r in rows[:-1] if r["cargado_en_utc"][:10] == estimate.load_day
        ]
        daily_keys = {(row["ciudad"], row["timestamp_hora"]) for row in daily_rows}
        cumulative_keys |= daily_keys
        assert estimate.n_rows == len(daily_rows)
        exact_counts = (
            len({city for city, _ in daily_keys}),
            len(daily_keys),
            len(cumulative_keys),
        )
        assert tuple(estimate)[2:] == pytest.approx(exact_counts, rel=0.05)


def test_heavy_hitter_threshold_is_inclusive(spark):
    city_counts = {"Hot": 40, "": 2} | {f"Town {n}": 1 for n in range(58)}
    rows = [
        make_raw_row(city) for city, count in city_counts.items() for _ in range(count)
    ]
    assert_same_rows(
        volumes.find_heavy_hitter_cities(make_df(spark, rows)),
        [("Hot", 40, 100), ("", 2, 100)],
    )
