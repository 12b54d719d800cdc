"""Short-range forecasts trained on the raw table's history.

Each model trains only on hours before the ``cutoff`` date and predicts hours from that date
onwards. The actual outcome is returned with each prediction so the model can be evaluated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from hourlake import defaults
from hourlake.functions import clock
from hourlake.functions.labels import date_to_hour_index, hour_of_day, lead_hours
from hourlake.functions.measures import (
    VALID_RANGES,
    WET_THRESHOLD_MM,
    clamp,
    is_finite,
    is_in_valid_range,
)
from hourlake.models.linear import fit_linear, fit_logistic, build_fourier_features
from hourlake.operators.columns import computed_once
from hourlake.operators.joins import join_aggregate
from hourlake.operators.series import value_at_offset, with_hourly_window
from hourlake.operators.versions import HOUR, readings, with_hour
from hourlake.schemas import (
    WEATHER_CODE,
    APPARENT_TEMPERATURE,
    HUMIDITY,
    KEY_COLUMNS,
    LOADED_AT,
    LONGITUDE,
    PRECIPITATION,
    TEMPERATURE,
)
from hourlake.session import checkpoint

# Temperatures this many degrees Celsius from related readings are treated as glitches.
_GLITCH_THRESHOLD = 15

# Weather codes up to this value describe cloud cover; higher codes indicate fog or rain.
_OVERCAST = 3


def _valid_measure_or_null(measure: str) -> Column:
    return when(is_in_valid_range(measure), col(measure))


def forecast_temperature(raw: DataFrame, cutoff: date, ahead: int = 6) -> DataFrame:
    """Forecast each city's temperature at a horizon of ``ahead`` hours (1 to 24).

    A linear model predicts the change from the time of day, the same hours on the previous two
    days, and the recent trend. All cities share one model, so new cities also get forecasts.
    """
    if not 1 <= ahead <= 24:
        raise ValueError("a forecast reaches 1 to 24 hours ahead")
    valid_temp = _valid_measure_or_null(TEMPERATURE)
    clock_phase = hour_of_day(col(HOUR)) / 24
    solar_phase = clock_phase + clamp(col(LONGITUDE), -180, 180) / 360

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def temp_at(offset: int) -> Column:
            return value_at_offset(valid_temp, offset, window)

        base_temp = coalesce(
            valid_temp, temp_at(-1), clamp(col(TEMPERATURE), *VALID_RANGES[TEMPERATURE])
        )
        differences = {
            "change_yesterday": temp_at(ahead - 24) - temp_at(-24),
            "change_day_before": temp_at(ahead - 48) - temp_at(-48),
            **{f"since_{lag}": base_temp - temp_at(-lag) for lag in (1, 3, 6, 12, 24)},
        }
        return {
            "start": base_temp,
            "actual_temp": value_at_offset(TEMPERATURE, ahead, window),
            **{
                name: clamp(value, -_GLITCH_THRESHOLD, _GLITCH_THRESHOLD)
                for name, value in differences.items()
            },
            **build_fourier_features("clock", clock_phase),
            **build_fourier_features("sun", solar_phase),
        }

    readings_df = readings(raw, LONGITUDE, TEMPERATURE).where(
        col(TEMPERATURE).isNotNull()
    )
    features_df = checkpoint(
        with_hourly_window(readings_df, build_window_columns, before=48, after=ahead)
    )
    feature_cols = features_df.drop(
        *readings_df.columns, "start", "actual_temp"
    ).columns
    temp_change = col("actual_temp") - col("start")
    cutoff_hour = date_to_hour_index(cutoff)
    train_df = features_df.where(
        (col(HOUR) + ahead < cutoff_hour)
        & (F.abs(temp_change) <= 2 * _GLITCH_THRESHOLD)
    )
    predicted = col("start") + fit_linear(train_df, feature_cols, temp_change)
    return features_df.where(col(HOUR) >= cutoff_hour).select(
        *KEY_COLUMNS, TEMPERATURE, predicted.alias("predicted_temp"), "actual_temp"
    )


def rain_probability(raw: DataFrame, cutoff: date, ahead: int = 3) -> DataFrame:
    """Predict each city's probability of rain at a horizon of ``ahead`` hours.

    Uses logistic regression on recent precipitation, cloud cover, and humidity and its trend.
    """
    precipitation = clamp(col(PRECIPITATION), 0, 100)
    is_wet = (precipitation >= WET_THRESHOLD_MM).cast("double")
    humidity = (_valid_measure_or_null(HUMIDITY) - 70) / 10

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "rained": value_at_offset(PRECIPITATION, ahead, window) >= WET_THRESHOLD_MM,
            "wet": is_wet,
            "wet_lately": avg(is_wet).over(window.rangeBetween(-5, 0)),
            "intensity": log1p(precipitation),
            "intensifying": log1p(precipitation)
            - log1p(value_at_offset(precipitation, -1, window)),
            "clouds": clamp(_valid_measure_or_null(WEATHER_CODE), 0, _OVERCAST)
            - _OVERCAST / 2,
            "humid": humidity,
            "humid_for_the_day": humidity
            - avg(humidity).over(window.rangeBetween(-23, 0)),
            "moistening": humidity - value_at_offset(humidity, -3, window),
            **build_fourier_features("clock", hour_of_day(col(HOUR)) / 24, 1),
        }

    readings_df = readings(raw, HUMIDITY, PRECIPITATION, WEATHER_CODE).where(
        col(PRECIPITATION).isNotNull()
    )
    features_df = checkpoint(
        with_hourly_window(readings_df, build_window_columns, before=23, after=ahead)
    )
    feature_cols = features_df.drop(*readings_df.columns, "rained").columns
    cutoff_hour = date_to_hour_index(cutoff)
    probability = fit_logistic(
        features_df.where(col(HOUR) + ahead < cutoff_hour), feature_cols, col("rained")
    )
    return features_df.where(col(HOUR) >= cutoff_hour).select(
        *KEY_COLUMNS, probability.alias("probability"), "rained"
    )


def correct_first_forecasts(
    raw: DataFrame, cutoff: date, zone: str = defaults.ZONE, prior_hours: int = 10
) -> DataFrame:
    """Predict the final temperature of each revised hour from its first load.

    The correction is the median revision of past hours with the same lead time. It is shrunk
    towards the global median with weight ``prior_hours``, so rare or unseen lead times are also
    corrected. An initial temperature far from its apparent temperature is treated as a glitch;
    those hours use the apparent temperature as their baseline and get a separate correction.
    """
    first, final = col("first"), col("final")
    valid_df = computed_once(
        raw, "seconds", clock.load_timestamp_to_seconds(col(LOADED_AT))
    ).where(col("seconds").isNotNull() & is_finite(col(TEMPERATURE)))
    age = (-col("seconds")).alias("age")
    first_load_key = struct(
        age,
        TEMPERATURE,
        _valid_measure_or_null(APPARENT_TEMPERATURE).alias(APPARENT_TEMPERATURE),
    )
    revised_df = (
        valid_df.groupBy(*KEY_COLUMNS)
        .agg(
            F.max(first_load_key).alias("first"),
            F.max(struct("seconds", TEMPERATURE)).alias("final"),
        )
        .where(-first["age"] < final["seconds"])
    )
    is_glitch = (
        F.abs(first[TEMPERATURE] - first[APPARENT_TEMPERATURE]) > _GLITCH_THRESHOLD
    )
    lead_time = clamp(lead_hours(col(HOUR), -first["age"], zone), -1, 7 * 24)
    hourly_df = checkpoint(
        with_hour(revised_df).select(
            *KEY_COLUMNS,
            first[TEMPERATURE].alias("first_temp"),
            final[TEMPERATURE].alias("final_temp"),
            when(is_glitch, first[APPARENT_TEMPERATURE])
            .otherwise(first[TEMPERATURE])
            .alias("start"),
            when(is_glitch, "glitch").otherwise(lead_time.cast("string")).alias("case"),
            (col(HOUR) < date_to_hour_index(cutoff)).alias("past"),
        )
    )
    median = percentile_approx(col("final_temp") - col("start"), 0.5, 1000)
    revision = clamp(median, -_GLITCH_THRESHOLD, _GLITCH_THRESHOLD)
    count = F.count("*")
    global_revision = hourly_df.where("past").agg(revision).first()[0] or 0.0
    shrunk_revision = (count * revision + prior_hours * global_revision) / (
        count + prior_hours
    )
    corrections_df = (
        hourly_df.where("past").groupBy("case").agg(shrunk_revision.alias("correction"))
    )
    corrected = col("start") + coalesce("correction", lit(global_revision))
    return join_aggregate(
        hourly_df.where(~col("past")), corrections_df, ["case"]
    ).select(
        *KEY_COLUMNS, "first_temp", "final_temp", corrected.alias("corrected_temp")
    )
