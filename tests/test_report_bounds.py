"""Tests for reports over a large table skewed towards one city. The cities are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from hourlake import session
from hourlake.analytics import coverage, weather
from hourlake.models import days, forecasting, imputation
from hourlake.operators import parts
from hourlake.operators.versions import newest
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row

CUTOFF = date(2024, 1, 16)

# Matches a shuffle by city whose partition count comes from the session config, not the row count.
UNSIZED_SHUFFLE = re.compile(r"Exchange hashpartitioning\(ciudad.*ENSURE_REQUIREMENTS")


def loads(
    city: str | None, n_loads: int, offset: int = 0, hours: int = 48
) -> list[dict]:
    return [
        make_raw_row(city, hour, float(n % 23), f"2024-01-15T{load:02}:00:00")
        | {"humedad_pct": 40.0 + n % 50, "temp_aparente_c": n % 23 - n % 7 / 4}
        | {"precipitacion_mm": n % 3 / 2, "codigo_clima": n % 3}
        | {"velocidad_viento_kmh": float(n % 7), "dir_viento_grados": n * 20.0 % 360}
        for load in range(n_loads)
        for hour, n in enumerate(range(offset + load, offset + load + hours))
    ]


@pytest.fixture
def polled(spark) -> DataFrame:
    """Return skewed raw data: twelve cities loaded twice and one loaded twenty times."""
    unskewed_rows = [
        row for city_id in range(12) for row in loads(f"Town {city_id}", 2, city_id)
    ]
    return session.checkpoint(
        make_df(spark, unskewed_rows + loads("Alba", 20)).repartition(3)
    )


@pytest.fixture
def shrink_tasks(monkeypatch, configure):
    """Return a function that limits tasks to a few hundred rows and sets one shuffle partition."""

    def lower_limits() -> None:
        configure({"spark.sql.shuffle.partitions": "1"})
        monkeypatch.setattr(session, "_SMALL_INPUT_BYTES", 0)
        for name, row_limit in {
            "PART_ROWS": 200,
            "CROWD_ROWS": 200,
            "SORT_ROWS": 300,
        }.items():
            monkeypatch.setattr(parts, name, row_limit)

    return lower_limits


@pytest.fixture
def assert_bounded(polled, shrink_tasks, monkeypatch, capsys):
    """Check that a report sizes its hourly data partitions by row count without changing results."""
    original_checkpoint = type(polled).checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain()
        return original_checkpoint(df)

    def check(report) -> None:
        expected = report(polled).collect()
        shrink_tasks()
        monkeypatch.setattr(type(polled), "checkpoint", explain_and_checkpoint)
        result_df = report(polled)
        result_df.explain()
        hourly_plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
        assert "WindowGroupLimit" in hourly_plan and not UNSIZED_SHUFFLE.search(
            hourly_plan
        )
        assert expected
        assert_same_rows(result_df, expected)

    return check


def largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "city, count, hours", [(None, 2, 48), (None, 20, 48), ("Brea", 2, 2000)], ids=str
)
def test_hot_city_key_does_not_skew_partitions(
    spark, polled, shrink_tasks, city, count, hours
):
    raw_df = polled.unionByName(make_df(spark, loads(city, count, hours=hours)))
    expected = newest(raw_df).collect()
    shrink_tasks()
    result_df = newest(raw_df)
    assert largest_partition_fraction(result_df) < 0.4
    assert_same_rows(result_df, expected)


def test_current_conditions_have_bounded_partitions(spark, assert_bounded):
    locations_df = make_df(
        spark, [(1, "Alba"), (2, "Town 3"), (3, None)], "location_id long, city string"
    )
    assert_bounded(
        lambda raw_df: coverage.get_current_conditions(locations_df, raw_df, NOW)
    )


def test_daily_summary_has_bounded_partitions(assert_bounded):
    assert_bounded(weather.daily_summary)


def test_rain_probability_has_bounded_partitions(assert_bounded):
    rounded_columns = {"probability": F.round("probability", 4)}
    assert_bounded(
        lambda raw_df: forecasting.rain_probability(raw_df, CUTOFF).withColumns(
            rounded_columns
        )
    )


def test_weather_code_imputation_has_bounded_partitions(assert_bounded):
    assert_bounded(lambda raw_df: imputation.impute_weather_code(raw_df, CUTOFF))


def test_wind_rose_has_bounded_partitions(assert_bounded):
    assert_bounded(weather.wind_rose)


def test_extreme_cities_report_has_bounded_partitions(assert_bounded):
    assert_bounded(weather.extreme_cities)


def test_apparent_temperature_imputation_has_bounded_partitions(assert_bounded):
    assert_bounded(lambda raw_df: imputation.impute_felt_temperature(raw_df, CUTOFF))


def test_day_clustering_has_bounded_partitions(assert_bounded):
    # K-means samples initial centroids per partition, so cluster assignments depend on partitioning.
    assert_bounded(lambda raw_df: days.cluster_days(raw_df).drop("cluster"))


def test_day_scoring_has_bounded_partitions(assert_bounded):
    assert_bounded(days.score_days)


@pytest.fixture
def assert_shared_out(polled, shrink_tasks, monkeypatch):
    """Check that a report spreads an oversized split across map tasks without changing results."""
    single_partition_df = session.checkpoint(polled.coalesce(1))
    original_repartition = type(polled).repartition
    map_task_sizes = []

    def record_sizes_and_repartition(df: DataFrame, *args) -> DataFrame:
        map_task_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_repartition(df, *args)

    def check(report) -> None:
        expected = report(single_partition_df).collect()
        shrink_tasks()
        monkeypatch.setattr(parts, "SEND_ROWS", 300)
        monkeypatch.setattr(type(polled), "repartition", record_sizes_and_repartition)
        result_df = report(single_partition_df)
        assert expected and max(map_task_sizes) < 400
        assert_same_rows(result_df, expected)

    return check


def test_daily_summary_distributes_oversized_split(assert_shared_out):
    assert_shared_out(weather.daily_summary)


def test_oversized_split_without_skew_preserves_null_keys(assert_shared_out):
    def deduplicate_with_null_keys(raw_df: DataFrame) -> DataFrame:
        unskewed_df = raw_df.where(col("ciudad") != "Alba")
        return newest(unskewed_df.replace({"Town 3": None, "2024-01-15T08:00": None}))

    assert_shared_out(deduplicate_with_null_keys)


def test_rain_probability_has_bounded_partitions_with_minute_level_data(
    spark, assert_bounded
):
    timestamps = [
        f"2024-01-16T{hour:02}:{minute:02}" for hour in range(8) for minute in range(60)
    ]
    minute_df = make_df(
        spark,
        [
            make_raw_row("Brea", timestamp, precipitacion_mm=0.5)
            for timestamp in timestamps
        ],
    )

    def predict_rain_probability(raw_df: DataFrame) -> DataFrame:
        result_df = forecasting.rain_probability(raw_df.unionByName(minute_df), CUTOFF)
        assert result_df.where(col("ciudad") == "Brea").count() == 8
        return result_df.withColumn("probability", F.round("probability", 4))

    assert_bounded(predict_rain_probability)


def test_weather_code_imputation_distributes_oversized_split(assert_shared_out):
    assert_shared_out(lambda raw_df: imputation.impute_weather_code(raw_df, CUTOFF))


def test_wind_rose_distributes_oversized_split(assert_shared_out):
    assert_shared_out(weather.wind_rose)


def test_extreme_cities_report_distributes_oversized_split(assert_shared_out):
    assert_shared_out(weather.extreme_cities)


def test_apparent_temperature_imputation_distributes_oversized_split(assert_shared_out):
    assert_shared_out(lambda raw_df: imputation.impute_felt_temperature(raw_df, CUTOFF))


def test_day_clustering_distributes_oversized_split(assert_shared_out):
    assert_shared_out(lambda raw_df: days.cluster_days(raw_df).drop("cluster"))


def test_day_scoring_sizes_city_join_partitions_by_row_count(
    polled, shrink_tasks, configure, monkeypatch
):
    expected = days.score_days(polled).collect()
    shrink_tasks()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "_TASK_ROWS", 2)
    result_df = days.score_days(polled)
    assert largest_partition_fraction(result_df) < 0.4
    assert_same_rows(result_df, expected)


def test_days_with_null_city_have_zero_anomaly_score(spark, polled):
    result_df = days.score_days(polled.unionByName(make_df(spark, loads(None, 1))))
    assert [
        row["score"] for row in result_df.where(col("ciudad").isNull()).collect()
    ] == [0.0, 0.0]
