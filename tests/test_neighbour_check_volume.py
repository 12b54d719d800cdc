"""Tests for the neighbour check across multiple location groups and weeks, on synthetic cities."""

import random
from statistics import median

from hourlake.analytics import spatial
from hourlake.operators import neighbours
from tests.comparison import assert_same_rows
from tests.rows import make_df, label, make_raw_row


def test_computes_exact_medians_without_shuffling_by_hour(
    spark, monkeypatch, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(neighbours, "TEAM_SEATS", 3)
    monkeypatch.setattr(spatial, "BARS_PER_LIST", 2)
    rng = random.Random(0)
    keys = [(city_id, hour) for city_id in range(12) for hour in range(0, 240, 5)]
    temperatures = {
        key: float(rng.randint(-5, 5)) for key in keys if rng.random() < 0.7
    }
    rows = [
        make_raw_row(str(city_id), hour, temp, latitud=40 + city_id / 5)
        for (city_id, hour), temp in temperatures.items()
    ]

    # Cities are 22 km apart, so the search radius covers two neighbours on either side.
    expected = []
    for city_id, hour in temperatures:
        neighbour_temps = [
            temperatures[key]
            for offset in (-2, -1, 1, 2)
            if (key := (city_id + offset, hour)) in temperatures
        ]
        if len(neighbour_temps) >= 2:
            expected.append(
                (
                    str(city_id),
                    label(hour),
                    len(neighbour_temps),
                    median(neighbour_temps),
                )
            )
    result_df = spatial.check_against_neighbours(make_df(spark, rows))
    result_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not [line for line in shuffles if "hour#" in line]
    assert_same_rows(result_df.drop("temperatura_c", "suspect"), expected)
