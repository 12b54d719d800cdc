"""Weather statistics over each city's hourly time series.

Each statistic takes the raw or curated table and uses the latest version of each hour.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count_if,
    explode,
    greatest,
    grouping,
    isnan,
    isnull,
    lead,
    lit,
    mode,
    sequence,
    stddev_samp,
    struct,
    substring,
    when,
)

from hourlake import defaults
from hourlake.functions.labels import (
    hour_index_to_date,
    hour_of_day,
    hour_index_to_label,
)
from hourlake.functions.measures import WET_THRESHOLD_MM, is_in_valid_range
from hourlake.operators import series
from hourlake.operators.curation import with_temperature_band
from hourlake.operators.parts import append_partition_key
from hourlake.operators.versions import HOUR, newest, readings, top_n_per_key
from hourlake.schemas import (
    TEMPERATURE_BAND,
    CITY,
    WEATHER_CODE,
    HUMIDITY,
    KEY_COLUMNS,
    HOUR_LABEL,
    PRECIPITATION,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)

LOCAL_DATE = "local_date"

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_KMH = 1


def get_temperature_readings(raw: DataFrame) -> DataFrame:
    """Return the readings with a non-null temperature."""
    return readings(raw, TEMPERATURE).where(col(TEMPERATURE).isNotNull())


def local_date() -> Column:
    """Return a reading's date, aliased as ``local_date``."""
    return hour_index_to_date(col(HOUR)).alias(LOCAL_DATE)


def _peak_sort_key(value: Column) -> Column:
    """Build a struct that sorts by value descending, then hour ascending; null for a null value."""
    return when(value.isNotNull(), struct((-value).alias("negated"), HOUR))


def _span_label_columns() -> list[Column]:
    return [
        hour_index_to_label(col(f"{bound}_hour")).alias(f"{bound}_label")
        for bound in ("first", "last")
    ]


def daily_summary(raw: DataFrame) -> DataFrame:
    """Aggregate extremes, means, precipitation and the modal weather code per city and day."""
    # Spark's mode breaks ties with the lowest value. Bitwise NOT makes it pick the highest.
    modal_code = bitwise_not(mode(bitwise_not(WEATHER_CODE), deterministic=True))
    return (
        readings(raw, TEMPERATURE, HUMIDITY, PRECIPITATION, WIND_SPEED, WEATHER_CODE)
        .groupBy(CITY, local_date())
        .agg(
            F.count("*").alias("n_hours"),
            F.min(TEMPERATURE).alias("temp_min"),
            F.max(TEMPERATURE).alias("temp_max"),
            avg(TEMPERATURE).alias("temp_mean"),
            hour_of_day(F.min(_peak_sort_key(col(TEMPERATURE)))[HOUR]).alias(
                "hottest_hour"
            ),
            avg(HUMIDITY).alias("humidity_mean"),
            F.sum(PRECIPITATION).alias("precipitation_total"),
            F.max(WIND_SPEED).alias("wind_max"),
            modal_code.alias("main_code"),
        )
    )


def daily_extremes(raw: DataFrame) -> DataFrame:
    """Aggregate the temperature range, frost hours and precipitation per city and day."""
    return (
        readings(raw, TEMPERATURE, PRECIPITATION)
        .groupBy(*append_partition_key(raw, [CITY]), local_date())
        .agg(
            F.count("*").alias("n_hours"),
            F.min(TEMPERATURE).alias("temp_min"),
            F.max(TEMPERATURE).alias("temp_max"),
            count_if(col(TEMPERATURE) < 0).alias("frost_hours"),
            F.sum(PRECIPITATION).alias("precipitation_total"),
        )
    )


def count_band_hours(raw: DataFrame) -> DataFrame:
    """Count the hours in each band by city and month, with subtotals for both and a grand total.

    ``n_unknown`` counts hours that default to the hottest band due to a null or NaN temperature.
    """
    count_conditions = {
        "n_hours": lit(True),
        **{
            f"n_{b.lower().replace(' ', '_')}": col(TEMPERATURE_BAND) == b
            for b in defaults.BAND_NAMES
        },
        "n_unknown": isnull(TEMPERATURE) | isnan(TEMPERATURE),
    }
    monthly_counts = (
        with_temperature_band(newest(raw, [*KEY_COLUMNS, TEMPERATURE]))
        .groupBy(CITY, substring(HOUR_LABEL, 1, 7).alias("label_month"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    # Spark's cube returns no grand total for empty input, so add a row of zeros.
    zero_row = raw.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).alias(name) for name in count_conditions)
    )
    is_grand_total = (grouping(CITY) + grouping("label_month") == 2).alias(
        "grand_total"
    )
    return (
        monthly_counts.unionByName(zero_row, allowMissingColumns=True)
        .cube(CITY, "label_month")
        .agg(*(F.sum(name).alias(name) for name in count_conditions), is_grand_total)
        .where((col("n_hours") > 0) | col("grand_total"))
        .drop("grand_total")
    )


def find_band_streaks(raw: DataFrame) -> DataFrame:
    """Find each city's streaks of consecutive hours in the same temperature band."""
    aggregations = {
        "n_hours": (F.sum, lit(1)),
        "temp_min": (F.min, col(TEMPERATURE)),
        "temp_max": (F.max, col(TEMPERATURE)),
    }
    streaks = series.sessionize(
        with_temperature_band(get_temperature_readings(raw)),
        [CITY, TEMPERATURE_BAND],
        aggregations,
    )
    return streaks.select(CITY, *_span_label_columns(), TEMPERATURE_BAND, *aggregations)


def find_rain_events(raw: DataFrame, max_step: int = 3) -> DataFrame:
    """Sessionize each city's wet hours into events, joining those up to ``max_step`` hours apart."""
    precipitation = col(PRECIPITATION)
    aggregations = {
        "wet_hours": (F.sum, lit(1)),
        "total_mm": (F.sum, precipitation),
        "peak": (F.min, _peak_sort_key(precipitation)),
    }
    wet_readings = readings(raw, PRECIPITATION).where(precipitation >= WET_THRESHOLD_MM)
    return series.sessionize(wet_readings, [CITY], aggregations, max_step).select(
        CITY,
        *_span_label_columns(),
        "wet_hours",
        "total_mm",
        (-col("peak.negated")).alias("peak_mm"),
        hour_index_to_label(col("peak")[HOUR]).alias("peak_label"),
    )


def compute_rolling_24h_stats(raw: DataFrame) -> DataFrame:
    """Compute trailing 24-hour statistics and the day-over-day temperature change for each hour."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_24h = window.rangeBetween(-23, 0)
        return {
            "n_hours": F.count("*").over(trailing_24h),
            "temp_mean": avg(TEMPERATURE).over(trailing_24h),
            "temp_min": F.min(TEMPERATURE).over(trailing_24h),
            "temp_max": F.max(TEMPERATURE).over(trailing_24h),
            "precipitation_total": F.sum(PRECIPITATION).over(trailing_24h),
            "temp_change": col(TEMPERATURE)
            - series.value_at_offset(TEMPERATURE, -24, window),
        }

    rolling_stats = series.with_hourly_window(
        readings(raw, TEMPERATURE, PRECIPITATION), build_rolling_columns, before=24
    )
    return rolling_stats.drop(HOUR, TEMPERATURE, PRECIPITATION)


def interpolate_gaps(raw: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return the temperature readings, linearly interpolating gaps of up to ``max_gap_hours``."""
    temperature = col(TEMPERATURE)
    step = col("step")
    steps = col("steps")

    def build_lead_deltas(window: WindowSpec) -> dict[str, Column]:
        return {
            "steps": lead(HOUR).over(window) - col(HOUR),
            "rise": lead(temperature).over(window) - temperature,
        }

    last_step = when(steps <= max_gap_hours + 1, steps - 1).otherwise(0)
    is_filled = step > 0
    interpolated = temperature + col("rise") * step / steps
    return (
        series.with_hourly_window(
            get_temperature_readings(raw), build_lead_deltas, after=max_gap_hours + 1
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            CITY,
            when(is_filled, hour_index_to_label(col(HOUR) + step))
            .otherwise(col(HOUR_LABEL))
            .alias(HOUR_LABEL),
            when(is_filled, interpolated).otherwise(temperature).alias(TEMPERATURE),
            is_filled.alias("filled"),
        )
    )


def compute_anomaly_scores(
    raw: DataFrame, baseline_days: int = 14, min_samples: int = 5
) -> DataFrame:
    """Compute each temperature's z-score against the same city and hour of day on preceding days."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rangeBetween(-24 * baseline_days, -24)
        return {
            "n_baseline": F.count("*").over(baseline_window),
            "baseline_mean": avg(TEMPERATURE).over(baseline_window),
            "baseline_sd": stddev_samp(TEMPERATURE).over(baseline_window),
        }

    stddev = col("baseline_sd")
    z_score = when(stddev >= 0.001, (col(TEMPERATURE) - col("baseline_mean")) / stddev)
    return (
        series.with_hourly_window(
            get_temperature_readings(raw),
            build_baseline_columns,
            24 * baseline_days,
            by=[hour_of_day(col(HOUR))],
        )
        .where(col("n_baseline") >= min_samples)
        .withColumn("z_score", z_score)
        .drop(HOUR, TEMPERATURE)
    )


def wind_rose(raw: DataFrame) -> DataFrame:
    """Aggregate wind frequency and speed per city and compass sector."""
    sector_width = 360 / len(SECTORS)
    sector = when(col(WIND_SPEED) < CALM_KMH, "calm")
    for index, name in enumerate(SECTORS):
        sector = sector.when(col(WIND_DIRECTION) < (index + 0.5) * sector_width, name)
    n_hours = F.count("*")
    return (
        readings(raw, WIND_SPEED, WIND_DIRECTION)
        .where(is_in_valid_range(WIND_SPEED) & is_in_valid_range(WIND_DIRECTION))
        .groupBy(CITY, sector.otherwise(SECTORS[0]).alias("sector"))
        .agg(
            n_hours.alias("n_hours"),
            (n_hours / F.sum(n_hours).over(Window.partitionBy(CITY))).alias("share"),
            avg(WIND_SPEED).alias("speed_mean"),
            F.max(WIND_SPEED).alias("speed_max"),
        )
    )


def compute_degree_days(
    raw: DataFrame, base_temperature: float = 18, min_hours: int = 20
) -> DataFrame:
    """Compute each city's daily and cumulative heating and cooling degree days.

    The running sums use daily rows, so a city's window partition grows by only 365 rows a year.
    """
    degrees_above_base = col(TEMPERATURE) - base_temperature
    cumulative_window = (
        Window.partitionBy(CITY)
        .orderBy(LOCAL_DATE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        get_temperature_readings(raw)
        .groupBy(CITY, local_date())
        .agg(
            F.count("*").alias("n_hours"),
            avg(greatest(lit(0.0), -degrees_above_base)).alias("heating"),
            avg(greatest(lit(0.0), degrees_above_base)).alias("cooling"),
        )
        .where(col("n_hours") >= min_hours)
        .withColumn("heating_to_date", F.sum("heating").over(cumulative_window))
        .withColumn("cooling_to_date", F.sum("cooling").over(cumulative_window))
    )


def extreme_cities(raw: DataFrame, count: int = 10) -> DataFrame:
    """Rank each day's hottest, coldest and windiest cities, with the first hour of each extreme."""
    scores = {
        "hottest": col(TEMPERATURE),
        "coldest": -col(TEMPERATURE),
        "windiest": col(WIND_SPEED),
    }
    negated_score = col("peak.negated")
    peaks = (
        readings(raw, TEMPERATURE, WIND_SPEED)
        .groupBy(CITY, local_date())
        .agg(
            *(
                F.min(_peak_sort_key(score)).alias(kind)
                for kind, score in scores.items()
            )
        )
        .unpivot([CITY, LOCAL_DATE], list(scores), "kind", "peak")
        .where(col("peak").isNotNull())
    )
    return top_n_per_key(
        peaks, [LOCAL_DATE, "kind"], [negated_score, col(CITY)], count
    ).select(
        LOCAL_DATE,
        "kind",
        "place",
        CITY,
        when(col("kind") == "coldest", negated_score)
        .otherwise(-negated_score)
        .alias("value"),
        hour_index_to_label(col("peak")[HOUR]).alias(HOUR_LABEL),
    )
