"""Fast volume and distribution statistics for the raw table, using mergeable aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)

from hourlake.analytics.weather import get_temperature_readings
from hourlake.functions.labels import label_day
from hourlake.operators.sequences import RunningAggregate, Sequences
from hourlake.schemas import CITY, KEY_COLUMNS, HOUR_LABEL, LOADED_AT, TEMPERATURE

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
ALL_DAYS = "all"


def estimate_temperature_quantiles(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate temperature quantiles across all cities, per day and overall.

    The rank error is at most the number of values divided by ``accuracy``.
    """
    groups = explode(array(label_day(col(HOUR_LABEL)), lit(ALL_DAYS))).alias(
        "label_day"
    )
    estimates = percentile_approx(TEMPERATURE, list(QUANTILES.values()), accuracy)
    # A placeholder with a null temperature ensures the overall row exists even for an empty table.
    placeholder = raw.sparkSession.range(0, 1, 1, 1).select(
        lit(ALL_DAYS).alias("label_day")
    )
    return (
        get_temperature_readings(raw)
        .select(groups, TEMPERATURE)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("label_day")
        .agg(
            count(TEMPERATURE).alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_keys(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct cities and city-hours per load day, and cumulative distinct keys.

    Uses HyperLogLog sketches with ``2 ** precision`` registers (about 0.8% error at the default)
    to avoid shuffling the keys.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), precision)

    daily_sketches = (
        raw.where(col(LOADED_AT).isNotNull())
        .groupBy(label_day(col(LOADED_AT)).alias("load_day"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch(CITY).alias("cities"),
            build_sketch(*KEY_COLUMNS).alias("keys"),
        )
    )
    sketch_columns = ("cities", "keys", "keys_to_date")
    estimates = (
        hll_sketch_estimate(name).alias(f"approx_{name}") for name in sketch_columns
    )
    return (
        Sequences.of(daily_sketches, [], ["load_day"])
        .scan(keys_to_date=RunningAggregate(col("keys"), hll_union_agg, hll_union))
        .rows()
        .select("load_day", "n_rows", *estimates)
    )


def find_heavy_hitter_cities(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the cities that account for at least ``min_share`` of the raw table's rows.

    Only one column is read, and it is counted map-side before the shuffle. That costs no more than
    a sketch would, so ``approx_rows`` is in fact exact.
    """
    total_rows = raw.count()
    return (
        raw.groupBy(CITY)
        .agg(
            count("*").alias("approx_rows"),
            lit(total_rows).cast("long").alias("total_rows"),
        )
        .where(try_divide("approx_rows", "total_rows") >= min_share)
    )
