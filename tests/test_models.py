"""Tests for held-out model accuracy and data leakage, on synthetic weather with injected faults."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from hourlake.models import days, forecasting, imputation
from hourlake.models.level_shifts import find_level_shifts
from hourlake.sources.dataset import ParquetDataset
from tests.comparison import assert_same_rows
from tests.rows import make_df, label, make_raw_row

CUTOFF = date(2024, 1, 12)
HOURS = range(-24 * 13, 24)


def generate_city_weather(city_id: int, rng: random.Random) -> list[dict]:
    """Generate two rows per hour: a forecast whose warm bias grows with lead time, then the actual."""
    rows, moisture = [], 0.0
    for hour in HOURS:
        moisture = 0.96 * moisture + rng.gauss(0, 0.28)
        air_temp = (
            3.0 * city_id + 5 * math.sin(hour * math.pi / 12) + 4 * math.sin(hour / 50)
        )
        air_temp += rng.gauss(0, 0.3)
        rain = max(0.0, round(2 * moisture - 1.5, 1))
        wind = rng.uniform(0, 10) + 2 * city_id
        measures = {
            "latitud": 40 + city_id / 50,
            "humedad_pct": min(100.0, 70 + 10 * moisture),
            "temp_aparente_c": air_temp - 0.2 * wind + 0.5 * moisture,
            "precipitacion_mm": rain,
            "velocidad_viento_kmh": wind,
            "codigo_clima": 61 if rain else 3 if moisture > 0 else 0,
        }
        forecast = air_temp + hour % 24 / 20 + rng.gauss(0, 0.2)
        for value, load_hour in ((forecast, hour - hour % 24), (air_temp, hour + 24)):
            rows.append(
                make_raw_row(
                    f"Town {city_id}", hour, value, f"{label(load_hour)}:00", **measures
                )
            )
    return rows


@pytest.fixture(scope="module")
def clean() -> list[dict]:
    rng = random.Random(8)
    return [row for city_id in range(6) for row in generate_city_weather(city_id, rng)]


@pytest.fixture(scope="module")
def weather(clean) -> list[dict]:
    """Return weather rows with invalid historical values and cities first seen after the cutoff."""
    rng = random.Random(9)
    rows = [dict(row) for row in clean]
    float_columns = [
        name for name, value in rows[0].items() if isinstance(value, float)
    ]
    for row in rng.sample([row for row in rows if row["fecha"] < "2024-01-09"], 60):
        row[rng.choice(float_columns)] = rng.choice(
            [None, math.nan, math.inf, 1e300, -999.0]
        )
    edge_cases = [
        rows[0] | {"timestamp_hora": "soon"},
        rows[-1] | {"ciudad": "New", "longitud": None},
    ]
    edge_cases += [
        rows[-1] | {"ciudad": "Holes", "temp_aparente_c": None, "codigo_clima": 255}
    ]
    return rows + edge_cases


def run(spark, model, rows: list[dict], *args) -> pd.DataFrame:
    return model(make_df(spark, rows), *args).toArrow().to_pandas()


def mean_absolute_error(predicted: pd.Series, actual: pd.Series) -> float:
    assert np.isfinite(predicted).all()
    return (predicted - actual).abs().mean()


def test_temperature_forecast_beats_persistence_baseline(spark, weather):
    result_pdf = run(spark, forecasting.forecast_temperature, weather, CUTOFF)
    assert len(result_pdf) == 6 * 4 * 24 + 2
    baseline_mae = mean_absolute_error(result_pdf.temperatura_c, result_pdf.actual_temp)
    assert (
        mean_absolute_error(result_pdf.predicted_temp, result_pdf.actual_temp)
        < 0.3 * baseline_mae
    )


def test_rain_probability_beats_best_constant_baseline(spark, weather):
    result_pdf = run(spark, forecasting.rain_probability, weather, CUTOFF)
    assert result_pdf.probability.between(0, 1).all()
    rained = result_pdf.rained.astype(float)
    assert ((result_pdf.probability - rained) ** 2).mean() < 0.8 * rained.var()


def test_bias_correction_reduces_first_forecast_error(spark, weather):
    result_pdf = run(spark, forecasting.correct_first_forecasts, weather, CUTOFF)
    assert len(result_pdf) == 6 * 4 * 24
    uncorrected_mae = mean_absolute_error(result_pdf.first_temp, result_pdf.final_temp)
    assert (
        mean_absolute_error(result_pdf.corrected_temp, result_pdf.final_temp)
        < 0.5 * uncorrected_mae
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (forecasting.forecast_temperature, "predicted_temp"),
        (forecasting.rain_probability, "probability"),
        (forecasting.correct_first_forecasts, "corrected_temp"),
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, clean, model, prediction):
    cutoff_hour = f"{CUTOFF}T00:00"
    overrides = {"temperatura_c": 20.0, "precipitacion_mm": 9.0, "humedad_pct": 5.0}
    modified_rows = [
        row | overrides if row["timestamp_hora"] > cutoff_hour else row for row in clean
    ]
    assert_same_rows(
        *(
            model(make_df(spark, rows), CUTOFF)
            .where(f"timestamp_hora = '{cutoff_hour}'")
            .selectExpr("ciudad", f"round({prediction}, 5)")
            for rows in (clean, modified_rows)
        )
    )


def test_apparent_temperature_imputation_is_accurate(spark, weather):
    result_pdf = run(spark, imputation.impute_felt_temperature, weather, CUTOFF)
    assert np.isfinite(result_pdf.predicted).all()
    assert result_pdf.split.eq("impute").equals(result_pdf.temp_aparente_c.isna())
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert test_pdf.timestamp_hora.min() == f"{CUTOFF}T00:00"
    assert mean_absolute_error(test_pdf.predicted, test_pdf.temp_aparente_c) < 0.1


def test_weather_code_imputation_is_accurate(spark, weather):
    result_pdf = run(spark, imputation.impute_weather_code, weather, CUTOFF)
    assert set(result_pdf.predicted_code) == {0, 3, 61}
    assert result_pdf[result_pdf.split == "impute"].ciudad.tolist() == ["Holes"]
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert (test_pdf.predicted_code == test_pdf.codigo_clima).mean() > 0.95


def test_models_fall_back_without_training_data(spark, clean):
    recent_rows = clean[-6:]
    forecast_pdf = run(spark, forecasting.forecast_temperature, recent_rows, CUTOFF)
    assert forecast_pdf.predicted_temp.equals(forecast_pdf.temperatura_c)
    assert (
        run(spark, forecasting.rain_probability, recent_rows, CUTOFF)
        .probability.eq(0.5)
        .all()
    )
    assert (
        run(spark, imputation.impute_weather_code, recent_rows, CUTOFF)
        .predicted_code.isna()
        .all()
    )


def test_models_handle_zero_variance_training_data(spark, clean):
    constant_rows = [
        clean[0] | {"timestamp_hora": label(hour)} for hour in range(-90, -60)
    ]
    forecast_pdf = run(spark, forecasting.forecast_temperature, constant_rows, CUTOFF)
    assert (
        mean_absolute_error(forecast_pdf.predicted_temp, forecast_pdf.temperatura_c)
        < 1e-6
    )
    assert (
        run(
            spark, forecasting.rain_probability, constant_rows, CUTOFF
        ).probability.max()
        < 0.01
    )
    assert (
        run(
            spark, imputation.impute_weather_code, constant_rows, CUTOFF
        ).predicted_code.nunique()
        == 1
    )


def test_clustering_reduces_residual_variance(spark, clean):
    result_pdf = run(spark, days.cluster_days, [*clean, make_raw_row("Short day")])
    assert (len(result_pdf), set(result_pdf.cluster)) == (6 * 14, set(range(6)))
    features = result_pdf[["temp_mean", "temp_range", "humidity_mean", "wind_mean"]]
    z_scores = (features - features.mean()) / features.std()
    residuals = z_scores - z_scores.groupby(result_pdf.cluster).transform("mean")
    assert (residuals**2).sum().sum() < 0.55 * (z_scores**2).sum().sum()


def test_six_distinct_days_use_all_six_clusters(spark):
    wind_speeds = [0.0] * 40 + [1e-6, 2e-6, 3e-6, 4e-6, 500.0]
    rows = [
        make_raw_row(
            f"Town {n}", hour, humedad_pct=50.0, velocidad_viento_kmh=wind_speed
        )
        for n, wind_speed in enumerate(wind_speeds)
        for hour in range(24)
    ]
    result_pdf = run(spark, days.cluster_days, rows)
    assert sorted(result_pdf.cluster.value_counts()) == [1, 1, 1, 1, 1, 40]


def test_day_with_outlier_has_highest_anomaly_score(spark, clean):
    outlier_row = make_raw_row(
        "Town 2", -100, 6.0, "2025-01-01T00:00:00", velocidad_viento_kmh=150.0
    )
    nan_row = make_raw_row("Blank", temperature=math.nan)
    result_pdf = run(
        spark, days.score_days, [*clean, outlier_row, nan_row]
    ).sort_values("score")
    assert len(result_pdf) == 6 * 14 + 1 and np.isfinite(result_pdf.score).all()
    top_anomaly = result_pdf.iloc[-1]
    assert (top_anomaly.ciudad, top_anomaly.local_date) == ("Town 2", date(2024, 1, 10))
    assert top_anomaly.main_feature == "wind_range"


def test_detects_level_shifts_in_correct_cities_and_ignores_spikes(spark, clean):
    def get_temperature_offset(row: dict) -> float:
        city, day = row["ciudad"], row["fecha"]
        level_shift = 12 * (city == "Town 1" and day >= "2024-01-08")
        level_shift += 3 * (city == "Town 4" and day >= "2024-01-08")
        return level_shift + 9 * (city == "Town 5" and day == "2024-01-13")

    shifted_rows = [
        row | {"temperatura_c": row["temperatura_c"] + get_temperature_offset(row)}
        for row in clean
    ]
    result_pdf = run(
        spark, find_level_shifts, [*shifted_rows, make_raw_row("Town 0", "soon")]
    )
    assert len(result_pdf) == 6 and result_pdf.days_tested.eq(9).all()
    shifts_pdf = result_pdf.dropna().sort_values("pass_no")
    assert shifts_pdf.ciudad.tolist() == ["Town 1", "Town 4"]
    assert set(shifts_pdf.shift_date) == {date(2024, 1, 8)}
    assert shifts_pdf.shift_c.tolist() == pytest.approx([12, 3], abs=0.8)


@pytest.mark.parametrize(("lost", "first_day"), [("06", 8), ("07", 8), ("08", 9)])
def test_detects_level_shift_despite_missing_and_partial_days(
    spark, clean, lost, first_day
):
    def should_keep(row: dict) -> bool:
        if row["ciudad"] == "Town 1":
            return row["fecha"][8:] != lost and (
                row["fecha"][8:] != "09" or row["hora"] < 4
            )
        return int(row["fecha"][8:]) != 5 + int(row["ciudad"][-1])

    def apply_shift(row: dict) -> dict:
        step = 12 * (row["ciudad"] == "Town 1" and row["fecha"] >= "2024-01-08")
        return row | {"temperatura_c": row["temperatura_c"] + step}

    result_pdf = run(
        spark, find_level_shifts, list(map(apply_shift, filter(should_keep, clean)))
    ).dropna()
    assert list(zip(result_pdf.ciudad, result_pdf.shift_date)) == [
        ("Town 1", date(2024, 1, first_day))
    ]
    assert result_pdf.shift_c.item() == pytest.approx(12, abs=0.5)


def make_steady_city_rows(
    city: str, lat_offset: float, n_days: int, step: float = 0.0
) -> list[dict]:
    """Build four readings per day through 2024-01-15, with a level shift of ``step`` on 2024-01-08."""
    return [
        make_raw_row(
            city, hour, 10.0 + step * (hour >= -24 * 7), latitud=40 + lat_offset
        )
        for hour in HOURS[-24 * n_days :: 6]
    ]


def test_detects_level_shift_despite_many_neighbours_with_short_histories(spark):
    rows = make_steady_city_rows("Moved", 0.0, 14, step=5)
    rows += make_steady_city_rows("North", 0.3, 14) + make_steady_city_rows(
        "South", -0.3, 14
    )
    rows += make_steady_city_rows("Out of reach", 1.0, 14)
    for n in range(40):
        rows += make_steady_city_rows(f"Young {n}", (n + 1) / 2000, 2 if n % 2 else 6)
    result_pdf = run(spark, find_level_shifts, rows)
    assert len(result_pdf) == 44
    assert result_pdf.dropna().values.tolist() == [
        ["Moved", 9, date(2024, 1, 8), 5.0, 2, 1]
    ]


def test_level_shift_detection_uses_all_neighbours_within_radius(spark):
    rows = [
        row
        for n in range(80)
        for row in make_steady_city_rows(f"Town {n}", n / 2000, 14, 5 * (n == 0))
    ]
    result_pdf = run(spark, find_level_shifts, rows).dropna()
    assert list(zip(result_pdf.ciudad, result_pdf.n_neighbours)) == [("Town 0", 79)]


def test_bias_correction_handles_rare_and_unseen_lead_times(spark):
    rows = []
    for hour, lead_hours in ((-200, 3), (-150, 3), (0, 3), (1, 40)):
        rows.append(
            make_raw_row(
                hour=hour, temperature=12.0, loaded=f"{label(hour - lead_hours)}:00"
            )
        )
        rows.append(
            make_raw_row(hour=hour, temperature=10.0, loaded=f"{label(hour + 24)}:00")
        )
    result_pdf = run(spark, forecasting.correct_first_forecasts, rows, CUTOFF)
    assert result_pdf.corrected_temp.tolist() == [10.0, 10.0]


def test_days_with_out_of_range_values_rank_highest_regardless_of_city_history(
    spark, samples
):
    invalid_values = {
        "temperature": 500.0,
        "humedad_pct": 900.0,
        "velocidad_viento_kmh": 700.0,
    }
    days_by_city = {"One day": 1, "Always": 10}
    rows = [
        make_raw_row(city, -h - 1, **invalid_values)
        for city, n in days_by_city.items()
        for h in range(24 * n)
    ]
    raw_df = ParquetDataset(spark, str(samples / "sf0.01")).raw.union(
        make_df(spark, rows)
    )
    result_pdf = days.score_days(raw_df).toArrow().to_pandas()
    assert (
        result_pdf.score.rank(pct=True)[result_pdf.ciudad.isin(days_by_city)].min()
        > 0.99
    )
