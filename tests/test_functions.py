"""Tests for the date, hour label, temperature band and distance functions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from hourlake.functions import clock, geo, labels
from hourlake.functions.measures import temperature_band
from tests.rows import make_df

VALUE_COLUMN = "value"


def evaluate(spark, data_type: str, values: list, column_fn) -> list:
    df = make_df(spark, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}")
    return [result for (result,) in df.select(column_fn(col(VALUE_COLUMN))).collect()]


def test_band_lower_bounds_are_inclusive(spark):
    bands = {
        "Helada": [-math.inf, -0.1],
        "Fria": [-0.0, 0.0, 9.9],
        "Templada": [10.0, 19.9],
        "Calida": [20.0, 29.9],
        "Muy calida": [30.0, math.inf, None, math.nan],
    }
    values = [value for temperatures in bands.values() for value in temperatures]
    expected = [name for name, temperatures in bands.items() for _ in temperatures]
    assert evaluate(spark, "double", values, temperature_band) == expected


def test_bands_are_configurable(spark):
    def custom_band(value):
        return temperature_band(value, [5], ["low", "high"], unknown="?")

    assert evaluate(spark, "double", [4.0, 5.0, None, math.nan], custom_band) == [
        "low",
        "high",
        "?",
        "?",
    ]
    with pytest.raises(ValueError):
        temperature_band(col(VALUE_COLUMN), [2, 1], ["a", "b", "c"])


@pytest.mark.parametrize(
    ("now", "local"),
    [
        (datetime(2024, 1, 15, 22, 59, 59), date(2024, 1, 15)),
        (datetime(2024, 1, 15, 23), date(2024, 1, 16)),
        (datetime(2024, 7, 15, 21, 59, 59), date(2024, 7, 15)),
        (datetime(2024, 7, 15, 22), date(2024, 7, 16)),
    ],
)
def test_today_is_local_but_lookback_window_ends_on_utc_date(spark, now, local):
    def build_date_array(timestamp):
        return array(
            clock.zoned_date(timestamp), *clock.lookback_window(timestamp, lit(1))
        )

    assert clock.today(now) == local
    actual = evaluate(spark, "timestamp", [now.replace(tzinfo=UTC)], build_date_array)
    assert actual == [[local, now.date().replace(day=14), now.date()]]


def test_load_timestamps_are_floored_to_seconds(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), None]
    assert evaluate(spark, "timestamp", timestamps, clock.load_stamp) == [
        "1969-12-31T23:59:59",
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_valid_labels_round_trip(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [
        "0001-01-01T00:00",
        "1969-12-31T23:00",
        "2024-03-10T02:00",
        "9999-12-31T23:00",
    ]
    invalid = [
        "2023-02-29T00:00",
        "2024-01-15T24:00",
        "2024-01-15T08:00\n",
        "2024-01-15",
        "",
        None,
    ]

    def round_trip(label):
        return labels.hour_index_to_label(labels.hour_index(label))

    assert evaluate(spark, "string", valid + invalid, round_trip) == valid + [
        None
    ] * len(invalid)


def test_distance_across_antimeridian(spark):
    def distance_from_reference(lon):
        return geo.distance_km(lit(0.0), lit(179.5), lit(0.0), lon)

    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    actual = evaluate(spark, "double", [179.5, -179.5, -0.5], distance_from_reference)
    assert actual == pytest.approx([0, km_per_degree, 180 * km_per_degree])
