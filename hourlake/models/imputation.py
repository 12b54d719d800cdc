"""Impute a missing measure from the other measures of the same hour.

Every reading gets a prediction and a ``split``: ``impute`` if the measure is missing, otherwise
``train`` before the cutoff date and ``test`` on or after it. Models fit only on ``train`` rows.
"""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, sqrt, when

from hourlake.functions.labels import date_to_hour_index
from hourlake.functions.measures import VALID_RANGES, clamp, is_in_valid_range
from hourlake.models.linear import feature_vector, fit_linear
from hourlake.operators.versions import HOUR, readings
from hourlake.schemas import (
    WEATHER_CODE,
    APPARENT_TEMPERATURE,
    HUMIDITY,
    KEY_COLUMNS,
    PRECIPITATION,
    TEMPERATURE,
    WIND_SPEED,
)
from hourlake.session import checkpoint

TRAIN, TEST, IMPUTE = "train", "test", "impute"

# If apparent and air temperature differ by more than this (degrees Celsius), one of them is wrong.
_MAX_APPARENT_TEMPERATURE_DIFF = 20


def _with_split(df: DataFrame, has_label: Column, cutoff: date) -> DataFrame:
    time_split = when(col(HOUR) < date_to_hour_index(cutoff), TRAIN).otherwise(TEST)
    return checkpoint(
        df.withColumn("split", when(has_label, time_split).otherwise(IMPUTE))
    )


def impute_felt_temperature(raw: DataFrame, cutoff: date) -> DataFrame:
    """Estimate apparent temperature with a linear model of wind chill and humidity effects."""
    input_cols = [TEMPERATURE, HUMIDITY, WIND_SPEED]
    complete_df = readings(raw, *input_cols, APPARENT_TEMPERATURE).dropna(
        subset=input_cols
    )
    air_temp = clamp(col(TEMPERATURE), *VALID_RANGES[TEMPERATURE])
    humidity = clamp(col(HUMIDITY), *VALID_RANGES[HUMIDITY]) / 100
    wind = clamp(col(WIND_SPEED), 0, 200)
    features = {
        "air": air_temp,
        "humidity": humidity,
        # Vapour pressure in hPa, by the Magnus formula.
        "vapour": humidity * 6.105 * exp(17.27 * air_temp / (237.7 + air_temp)),
        "damp_air": humidity * air_temp,
        "wind": wind,
        "breeze": sqrt(wind),
        "wind_chill": sqrt(wind) * air_temp,
    }
    features_df = _with_split(
        complete_df, col(APPARENT_TEMPERATURE).isNotNull(), cutoff
    ).withColumns(features)
    temp_diff = col(APPARENT_TEMPERATURE) - col(TEMPERATURE)
    is_valid = is_in_valid_range(HUMIDITY) & (wind == col(WIND_SPEED))
    train_df = features_df.where(
        (col("split") == TRAIN)
        & is_valid
        & (F.abs(temp_diff) <= _MAX_APPARENT_TEMPERATURE_DIFF)
    )
    predicted = air_temp + fit_linear(train_df, list(features), temp_diff)
    return features_df.select(
        *KEY_COLUMNS, "split", APPARENT_TEMPERATURE, predicted.alias("predicted")
    )


def impute_weather_code(raw: DataFrame, cutoff: date, depth: int = 8) -> DataFrame:
    """Estimate the weather code with a decision tree, or null if there are no training rows.

    A tree is a good fit because codes are defined by thresholds on precipitation, temperature and
    humidity. Out-of-range codes are treated as missing.
    """
    input_cols = [TEMPERATURE, HUMIDITY, PRECIPITATION]
    complete_df = readings(raw, *input_cols, WEATHER_CODE).dropna(subset=input_cols)
    features_df = (
        _with_split(complete_df, is_in_valid_range(WEATHER_CODE), cutoff)
        .withColumns({name: clamp(col(name), -1000, 1000) for name in input_cols})
        .select(*KEY_COLUMNS, "split", WEATHER_CODE, feature_vector(input_cols))
    )
    train_df = features_df.where(col("split") == TRAIN)
    if train_df.isEmpty():
        scored_df = features_df.withColumn("prediction", lit(None))
    else:
        tree = DecisionTreeClassifier(
            labelCol=WEATHER_CODE, maxDepth=depth, maxBins=128, seed=0
        )
        scored_df = tree.fit(train_df).transform(features_df)
    predicted = col("prediction").cast("long").alias("predicted_code")
    return scored_df.select(*KEY_COLUMNS, "split", WEATHER_CODE, predicted)
