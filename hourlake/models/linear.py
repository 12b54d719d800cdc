"""Linear and logistic regression models, fitted with MLlib and applied as column expressions.

Features are named numeric columns. Nulls are imputed as zero, so features should be differences
or amounts for which zero is the neutral value.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, cos, exp, lit, sin

# Minimal L2 regularisation to keep the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns into an MLlib ``features`` vector."""
    return array_to_vector(array(*map(_or_zero, features))).alias("features")


def build_fourier_features(
    prefix: str, phase: Column, num_harmonics: int = 2
) -> dict[str, Column]:
    """Build sine and cosine features for a periodic signal, with ``phase`` measured in cycles."""
    return {
        f"{prefix}_{trig_fn.__name__}{order}": trig_fn(phase * (2 * math.pi * order))
        for order in range(1, num_harmonics + 1)
        for trig_fn in (sin, cos)
    }


def fit_linear(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a linear regression and return its prediction column, or 0 with no training data."""
    training_set = _build_training_set(train_df, features, label)
    if training_set.isEmpty():
        return lit(0.0)
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_set),
        features,
    )


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return its probability column, or 0.5 with no training data."""
    training_set = _build_training_set(train_df, features, label)
    if training_set.isEmpty():
        return lit(0.5)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training_set)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _or_zero(feature: str) -> Column:
    return coalesce(col(feature).cast("double"), lit(0.0))


def _build_training_set(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    labelled_df = train_df.where(label.isNotNull())
    return labelled_df.select(
        feature_vector(features), label.cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = (
        float(weight) * _or_zero(name)
        for weight, name in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))
