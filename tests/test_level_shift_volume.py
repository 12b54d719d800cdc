"""Tests for shuffle volume in level shift detection. The cities are synthetic."""

from datetime import date

from hourlake.models import level_shifts
from hourlake.operators import neighbours
from tests.comparison import assert_same_rows
from tests.rows import make_df, make_raw_row


def make_level_shift_rows(
    city_prefix: str, latitude: float, shifts: list[float]
) -> list[dict]:
    """Build ten days of readings for one city per shift, with each shift starting on 2024-01-20."""
    return [
        make_raw_row(
            f"{city_prefix} {n}",
            hour,
            10.0 + shift * (hour >= 120),
            latitud=latitude + n / 100,
        )
        for n, shift in enumerate(shifts)
        for hour in range(0, 240, 12)
    ]


def test_one_row_per_city_pair_and_grouping_preserves_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TEAM_SEATS", 3)
    stored_dfs = []
    original_stored = level_shifts.stored
    monkeypatch.setattr(
        level_shifts,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    shifts_df = level_shifts.find_level_shifts(
        make_df(spark, make_level_shift_rows("Town", 40, [5] + [0] * 9))
    )
    assert_same_rows(shifts_df.dropna(), [("Town 0", 5, date(2024, 1, 20), 5.0, 9, 1)])
    assert max(df.count() for df in stored_dfs if "other" in df.columns) == 10 * 9


def test_later_pass_skips_distant_cities(spark, monkeypatch):
    prefixes_per_pass = []
    original_steps = level_shifts._steps

    def steps_spy(differences_df, *args):
        prefixes_per_pass.append(
            {row.ciudad.split()[0] for row in differences_df.collect()}
        )
        return original_steps(differences_df, *args)

    monkeypatch.setattr(level_shifts, "_steps", steps_spy)
    rows = make_level_shift_rows("Near", 40, [5, 0, 0, 0]) + make_level_shift_rows(
        "Far", 45, [0, 0, 0]
    )
    shifts_df = level_shifts.find_level_shifts(make_df(spark, rows))
    assert_same_rows(shifts_df.dropna().select("ciudad", "shift_c"), [("Near 0", 5.0)])
    assert prefixes_per_pass == [{"Near", "Far"}, {"Near"}]


def test_daily_aggregation_uses_single_shuffle(spark, capsys):
    rows = make_level_shift_rows("Town", 40, [0, 0]) + [
        make_raw_row("Town 0", 0, 3.0, "2024-01-16T03:00:00")
    ]
    daily_df = level_shifts._aggregate_city_days(make_df(spark, rows))
    daily_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    hours_by_city_day = {(row.ciudad, row.day): row.hours for row in daily_df.collect()}
    assert len(hours_by_city_day) == 20 and hours_by_city_day[
        "Town 0", date(2024, 1, 15)
    ] == {0: 3.0, 12: 10.0}
