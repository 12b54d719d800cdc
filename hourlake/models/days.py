"""Clustering and anomaly detection for daily weather."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from hourlake.analytics.weather import LOCAL_DATE, local_date
from hourlake.functions.measures import clamp, is_in_valid_range
from hourlake.models.linear import feature_vector
from hourlake.operators.columns import computed_once
from hourlake.operators.versions import readings
from hourlake.schemas import (
    CITY,
    APPARENT_TEMPERATURE,
    HUMIDITY,
    PRECIPITATION,
    TEMPERATURE,
    WIND_SPEED,
)
from hourlake.session import checkpoint, estimate_shuffle_partitions

# Values are clamped to this magnitude so that sums of squares do not overflow.
_MAX_MAGNITUDE = 1e100

_IMPOSSIBLE_HOURS = "impossible_hours"


def cluster_days(raw: DataFrame, count: int = 6, fewest_hours: int = 20) -> DataFrame:
    """Group city-days into ``count`` clusters using k-means on four standardised features."""
    features = {
        "temp_mean": avg(TEMPERATURE),
        "temp_range": F.max(TEMPERATURE) - F.min(TEMPERATURE),
        "humidity_mean": avg(HUMIDITY),
        "wind_mean": avg(WIND_SPEED),
    }
    daily_df = checkpoint(
        readings(raw, TEMPERATURE, HUMIDITY, WIND_SPEED)
        .where(is_in_valid_range(TEMPERATURE))
        .dropna(subset=[HUMIDITY, WIND_SPEED])
        .groupBy(CITY, local_date())
        .agg(
            F.count("*").alias("n_hours"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .where(col("n_hours") >= fewest_hours)
        .drop("n_hours")
    )
    if daily_df.isEmpty():
        return daily_df.withColumn("cluster", lit(0))

    z_scores = _standardise_features(daily_df, list(features))
    scaled_df = daily_df.withColumns(z_scores)
    model = KMeans(k=count, seed=0, tol=0.02).fit(
        scaled_df.select(feature_vector(list(z_scores)))
    )
    centroids = _reseed_empty_clusters(
        scaled_df, list(z_scores), [c.tolist() for c in model.clusterCenters()], count
    )
    return scaled_df.select(
        *daily_df.columns,
        _find_nearest_centroid(list(z_scores), centroids)["cluster"].alias("cluster"),
    )


def _standardise_features(
    df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, Column]:
    values = [
        clamp(col(name), -_MAX_MAGNITUDE, _MAX_MAGNITUDE) for name in feature_cols
    ]
    moments = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in values)
    ).first()
    return {
        f"{name}_score": (value - mean) / (stddev or 1.0)
        for name, value, (mean, stddev) in zip(feature_cols, values, moments)
    }


def _find_nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster`` index."""
    distances = (
        sum((col(name) - coord) ** 2 for name, coord in zip(feature_cols, centroid))
        for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        for cluster_id, distance in enumerate(distances)
    )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    df: DataFrame, feature_cols: Sequence[str], centroids: list, n_clusters: int
) -> list:
    """Reseed each cluster that k-means left empty at the point farthest from its centroid."""
    while True:
        clusters = (
            computed_once(
                df, "nearest", _find_nearest_centroid(feature_cols, centroids)
            )
            .groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.distance", *feature_cols)).alias("farthest"))
            .collect()
        )
        centroids = [centroids[row["cluster"]] for row in sorted(clusters)]
        distance, *farthest_point = max(row["farthest"] for row in clusters)
        if len(centroids) == n_clusters or distance == 0:
            return centroids
        centroids.append(farthest_point)


def score_days(raw: DataFrame) -> DataFrame:
    """Compute an anomaly score for each city-day and identify its most anomalous feature.

    The features are the day's deviations from its city's baseline and the fraction of its hours
    with an out-of-range value. The score is their Mahalanobis distance, so unusual combinations of
    individually normal values also score high. A typical day scores about 2 to 3.
    """
    measures = TEMPERATURE, APPARENT_TEMPERATURE, HUMIDITY, PRECIPITATION, WIND_SPEED
    air_temp, apparent_temp, humidity, precipitation, wind = (
        clamp(col(name), -1000, 1000) for name in measures
    )
    is_out_of_range = greatest(
        *(col(name).isNotNull() & ~is_in_valid_range(name) for name in measures)
    )
    features = {
        "temp_mean": avg(air_temp),
        "temp_range": F.max(air_temp) - F.min(air_temp),
        "felt_gap": avg(apparent_temp - air_temp),
        "humidity_mean": avg(humidity),
        "humidity_range": F.max(humidity) - F.min(humidity),
        "precipitation": asinh(F.sum(precipitation)),
        "wind_mean": avg(wind),
        "wind_range": F.max(wind) - F.min(wind),
        _IMPOSSIBLE_HOURS: avg(is_out_of_range.cast("double")),
    }
    feature_cols = list(features)
    daily_df = checkpoint(
        readings(raw, *measures)
        .groupBy(CITY, local_date())
        .agg(
            F.count("*").alias("n_hours"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    daily_df = checkpoint(
        _subtract_city_means(
            daily_df, [name for name in feature_cols if name != _IMPOSSIBLE_HOURS]
        )
    )

    # Outliers inflate the covariance, which masks them, so re-estimate it without them.
    initial_covariance = _compute_covariance(daily_df, feature_cols)
    covariance = _compute_covariance(
        daily_df.where(
            _mahalanobis(feature_cols, initial_covariance)
            <= 2 * len(feature_cols) ** 0.5
        ),
        feature_cols,
    )
    abs_z_scores = (
        struct((F.abs(name) / float(stddev)).alias("size"), lit(name).alias("name"))
        for name, stddev in zip(feature_cols, np.sqrt(covariance.diagonal()))
    )
    return daily_df.select(
        CITY,
        LOCAL_DATE,
        "n_hours",
        _mahalanobis(feature_cols, covariance).alias("score"),
        greatest(*abs_z_scores)["name"].alias("main_feature"),
    )


def _subtract_city_means(daily_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Subtract each feature's leave-one-out city mean over days with no out-of-range values.

    The global median counts as one extra observation, so a city with a single day or no valid
    days is compared with the other cities. Inputs to the mean are winsorised at the global 1st and
    99th percentiles. Rows with a null city get zero deviation. Each city's window partition grows
    by only 365 rows a year.
    """
    is_valid = col(_IMPOSSIBLE_HOURS) == 0
    quantiles_df = daily_df.where(is_valid).agg(
        *(percentile_approx(name, [0.01, 0.5, 0.99]) for name in feature_cols)
    )
    city_window = Window.partitionBy(CITY)
    deviations = {}
    for name, quantiles in zip(feature_cols, quantiles_df.first()):
        low, global_median, high = quantiles or (0.0, 0.0, 0.0)
        winsorised = when(is_valid, clamp(col(name), low, high))
        leave_one_out_sum = zeroifnull(
            F.sum(winsorised).over(city_window)
        ) - zeroifnull(winsorised)
        baseline = (leave_one_out_sum + global_median) / (
            F.count(winsorised).over(city_window) + winsorised.isNull().cast("int")
        )
        deviations[name] = zeroifnull(when(col(CITY).isNotNull(), col(name) - baseline))
    n_partitions = estimate_shuffle_partitions(daily_df.sparkSession, daily_df.count())
    return daily_df.repartition(n_partitions, CITY).withColumns(deviations)


def _compute_covariance(df: DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    """Compute the uncentred covariance matrix, with a ridge term to keep it invertible."""
    upper = np.triu_indices(len(feature_cols))
    moments = df.agg(
        *(avg(col(feature_cols[i]) * col(feature_cols[j])) for i, j in zip(*upper))
    ).first()
    matrix = np.zeros((len(feature_cols), len(feature_cols)))
    matrix[upper] = matrix[upper[::-1]] = [moment or 0.0 for moment in moments]
    return matrix + 0.01 * np.eye(len(feature_cols))


def _mahalanobis(feature_cols: Sequence[str], covariance: np.ndarray) -> Column:
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
    components = (
        sum(float(w) * col(name) for w, name in zip(weights, feature_cols) if w)
        for weights in whitening
    )
    return sqrt(sum(component**2 for component in components))
