"""Data quality checks on the raw table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    split,
    timestamp_seconds,
    when,
)

from hourlake import defaults
from hourlake.functions import clock
from hourlake.functions.geo import is_valid_coordinate
from hourlake.functions.labels import (
    hour_index,
    label_day,
    extract_label_hour,
    hour_index_to_label,
)
from hourlake.functions.measures import finite_or_null, is_in_valid_range
from hourlake.operators import series
from hourlake.operators.columns import computed_once
from hourlake.operators.versions import readings, with_hour
from hourlake.schemas import (
    CITY,
    WEATHER_CODE,
    HUMIDITY,
    KEY_COLUMNS,
    HOUR_LABEL,
    LABEL_DATE,
    LABEL_HOUR,
    LATITUDE,
    LOADED_AT,
    LONGITUDE,
    PRECIPITATION,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)

_RANGE_RULES = {
    "temperature": TEMPERATURE,
    "humidity": HUMIDITY,
    "precipitation": PRECIPITATION,
    "wind_speed": WIND_SPEED,
    "wind_direction": WIND_DIRECTION,
    "code": WEATHER_CODE,
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of each string or numeric column.

    Values are counted map-side, so only distinct values are shuffled rather than every row.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_counts = reduce(
        DataFrame.union, (_value_counts(df, dtype) for dtype in dtypes)
    )
    profiles = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("is_null"), col("count"))).alias("n_null"),
        count_if(~col("is_null")).alias("n_distinct"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return column_names.join(profiles, "column_name", "left").fillna(
        0, ["n_rows", "n_null", "n_distinct"]
    )


def _value_counts(df: DataFrame, dtype: str) -> DataFrame:
    columns = [name for name, column_type in df.dtypes if column_type == dtype]
    value = col("value")
    number, text = (lit(None), value) if dtype == "string" else (value, lit(None))
    return (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select(
            "column_name",
            "count",
            value.isNull().alias("is_null"),
            finite_or_null(number.cast("double")).alias("number"),
            text.cast("string").alias("text"),
        )
    )


def find_rule_violations(raw: DataFrame) -> DataFrame:
    """Return inconsistent or invalid rows, with the ``rules`` that each one violates.

    Null measures are allowed; a null date, hour, load timestamp or coordinate is a violation.
    """
    label = col(HOUR_LABEL)
    checks = {
        "label": hour_index(label).isNotNull(),
        "fecha": col(LABEL_DATE) == label_day(label),
        "hora": col(LABEL_HOUR) == extract_label_hour(label),
        "stamp": clock.load_timestamp_to_seconds(col(LOADED_AT)).isNotNull(),
        "coordinates": is_valid_coordinate(col(LATITUDE), col(LONGITUDE)),
        **{
            rule: isnull(name) | is_in_valid_range(name)
            for rule, name in _RANGE_RULES.items()
        },
    }
    failed_rules = concat_ws(
        ",", *(when(check, None).otherwise(rule) for rule, check in checks.items())
    )
    violations = computed_once(raw, "rules", failed_rules).where(col("rules") != "")
    return violations.withColumn("rules", split("rules", ","))


def count_violations_by_city(violations: DataFrame) -> DataFrame:
    """Count violations per city and rule, with the first and last affected hour labels."""
    return (
        violations.select(*KEY_COLUMNS, explode("rules").alias("rule_name"))
        .groupBy(CITY, "rule_name")
        .agg(
            count("*").alias("n_rows"),
            F.min(HOUR_LABEL).alias("first_label"),
            F.max(HOUR_LABEL).alias("last_label"),
        )
    )


def find_hour_gaps(raw: DataFrame) -> DataFrame:
    """Find the ranges of missing hours between each city's first and last loaded hour."""
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    return series.gaps(with_hour(raw.select(*KEY_COLUMNS).distinct())).select(
        CITY,
        hour_index_to_label(first_hour).alias("first_missing"),
        hour_index_to_label(last_hour).alias("last_missing"),
        (last_hour - first_hour + 1).alias("n_hours"),
    )


def labels_to_utc(raw: DataFrame, zone: str = defaults.ZONE) -> DataFrame:
    """Convert each local hour label to a UTC timestamp.

    A label is ``skipped`` in a DST gap and ``ambiguous`` in a DST overlap, where the earlier
    instant is used. Labels with seconds, or a space instead of the ``T``, are also accepted.
    """
    local_seconds = col("local")
    pattern = clock.DATE_PATTERN + r"[T ]\d\d:\d\d(:\d\d)?"

    def offset_if_valid(reference_seconds: Column) -> Column:
        offset = clock.zone_offset(reference_seconds, zone)
        return when(clock.zone_offset(local_seconds - offset, zone) == offset, offset)

    # Only the offsets in effect a day earlier and a day later can apply.
    candidate_offsets = {
        "before": offset_if_valid(local_seconds - clock.DAY_SECONDS),
        "after": offset_if_valid(local_seconds + clock.DAY_SECONDS),
    }
    offset = greatest("before", "after")
    status = (
        when(local_seconds.isNull(), "unreadable")
        .when(offset.isNull(), "skipped")
        .when(col("before") != col("after"), "ambiguous")
        .otherwise("ok")
    )
    keys = raw.select(*KEY_COLUMNS).distinct()
    return (
        computed_once(
            keys, "local", clock.parse_epoch_seconds(col(HOUR_LABEL), pattern)
        )
        .withColumns(candidate_offsets)
        .select(
            *KEY_COLUMNS,
            status.alias("status"),
            timestamp_seconds(local_seconds - offset).alias("hour_utc"),
            offset.cast("int").alias("offset_seconds"),
        )
    )


def find_suspect_temperatures(
    raw: DataFrame, spike_threshold: float = 8, stuck_hours: int = 6
) -> DataFrame:
    """Find temperature readings that are likely to be wrong.

    A ``spike`` is more than ``spike_threshold`` degrees above, or below, both adjacent hours. A
    ``stuck`` reading is one of at least ``stuck_hours`` consecutive hours with the same value.
    """
    temperature = col(TEMPERATURE)
    span = stuck_hours - 1

    def flag_anomalies(window: WindowSpec) -> dict[str, Column]:
        deltas = [
            F.round(
                temperature - series.value_at_offset(temperature, offset, window), 2
            )
            for offset in (-1, 1)
        ]
        is_spike = ((deltas[0] > spike_threshold) & (deltas[1] > spike_threshold)) | (
            (deltas[0] < -spike_threshold) & (deltas[1] < -spike_threshold)
        )
        trailing_window = window.rangeBetween(-span, 0)
        is_constant = F.min(temperature).over(trailing_window) == F.max(
            temperature
        ).over(trailing_window)
        ends_constant_run = is_constant & (
            count("*").over(trailing_window) == stuck_hours
        )
        is_stuck = F.max(ends_constant_run).over(window.rangeBetween(0, span))
        return {"flag": when(is_spike, "spike").when(is_stuck, "stuck")}

    valid_readings = readings(raw, TEMPERATURE).where(temperature.isNotNull())
    flagged = series.with_hourly_window(
        valid_readings, flag_anomalies, before=max(span, 1), after=max(span, 1)
    )
    return flagged.where(col("flag").isNotNull()).select(
        *KEY_COLUMNS, TEMPERATURE, "flag"
    )
