"""Detect persistent level shifts in a city's temperatures relative to its neighbours.

Weather affects nearby cities similarly, so a step change in the difference between two cities
indicates a data change in one of them, such as new coordinates. As in pairwise homogenisation
(Menne and Williams, 2009), a shift is attributed to the city that shows it against most neighbours
within the radius, strongest first. Shifts are subtracted and detection repeats until none remain.

City pairs are compared on their common hours, and each day is compared with the nearest common
days on either side, so partial or missing days neither mask shifts nor cause false positives.

A city's hourly data is shuffled once per proximity group rather than once per neighbour. Each
pair's daily differences are packed into one row, and each iteration only reprocesses the cities
affected by the previous iteration's shifts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    getbit,
    greatest,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from hourlake.analytics.spatial import get_geolocated_temperatures
from hourlake.functions.labels import hour_index_to_date, hour_of_day
from hourlake.functions.measures import is_in_valid_range
from hourlake.operators.neighbours import (
    SITE,
    Neighbourhoods,
    assign_proximity_groups,
    member_bitmask,
)
from hourlake.operators.parts import (
    PARTITION_COLUMN,
    append_partition_key,
    repartition_by_city_day,
)
from hourlake.operators.versions import HOUR
from hourlake.schemas import CITY, TEMPERATURE
from hourlake.session import stored, estimate_shuffle_partitions

# With only one neighbour, a shift could be attributed to either city.
_MIN_NEIGHBOURS = 2


def find_level_shifts(
    raw: DataFrame,
    smallest: float = 2.0,
    days_each_side: int = 3,
    radius_km: float = 50,
) -> DataFrame:
    """Return one row per level shift of at least ``smallest`` degrees Celsius.

    ``shift_date`` is the first day with data at the new level, and ``shift_c`` is the offset to
    subtract from that day on. Cities without a shift get one row with a null date. ``days_tested``
    distinguishes a city with no shifts from one with too little history or too few neighbours.
    """
    days = stored(_aggregate_city_days(raw))
    cities = assign_proximity_groups(
        _get_eligible_cities(days, 2 * days_each_side), radius_km
    )
    pairs = stored(_find_neighbour_pairs(cities, radius_km))
    num_partitions = estimate_shuffle_partitions(
        raw.sparkSession, pairs.agg(F.sum("n_days")).first()[0] or 0
    )
    differences = stored(_compute_pair_differences(days, cities, pairs, num_partitions))
    steps = stored(
        _steps(_explode_by_day(differences, num_partitions), smallest, days_each_side)
    )
    tested_day_counts = (
        days.select(CITY, lit(0).alias("tested"))
        .union(steps.select(CITY, lit(1)))
        .groupBy(CITY)
        .agg(F.sum("tested").alias("days_tested"))
    )

    shifts_by_pass = []
    while True:
        shifts = stored(_select_strongest_shifts(steps, pairs, days_each_side))
        shifts_by_pass.append(
            shifts.withColumn("pass_no", lit(len(shifts_by_pass) + 1))
        )
        all_shifts = reduce(DataFrame.union, shifts_by_pass)
        if shifts.isEmpty():
            break
        affected_cities = stored(_get_affected_cities(shifts, pairs))
        adjusted = _subtract_shifts(
            differences.join(affected_cities, CITY, "left_semi"),
            all_shifts,
            num_partitions,
        )
        recomputed_steps = _steps(adjusted, smallest, days_each_side)
        # Each city-day is adjusted at most once, which guarantees termination.
        recomputed_steps = recomputed_steps.join(all_shifts, [CITY, "day"], "left_anti")
        steps = stored(
            steps.join(affected_cities, CITY, "left_anti").unionByName(recomputed_steps)
        )

    return tested_day_counts.join(all_shifts, CITY, "left").select(
        CITY,
        "days_tested",
        col("day").alias("shift_date"),
        "shift_c",
        "n_neighbours",
        "pass_no",
    )


def _aggregate_city_days(raw: DataFrame) -> DataFrame:
    """Return one row per city and day, with its latest ``site`` and a map of hourly temperatures.

    Deduplicating to each hour's latest version and aggregating by day share a single shuffle.
    """
    raw = repartition_by_city_day(raw)
    return (
        get_geolocated_temperatures(raw)
        .where(is_in_valid_range(TEMPERATURE))
        .groupBy(
            *append_partition_key(raw, [CITY]),
            hour_index_to_date(col(HOUR)).alias("day"),
        )
        .agg(
            collect_list(struct(hour_of_day(col(HOUR)), TEMPERATURE)).alias("hours"),
            max_by(struct(*SITE), HOUR).alias("site"),
        )
        .withColumn("hours", map_from_entries(sort_array("hours")))
        .drop(PARTITION_COLUMN)
    )


def _get_eligible_cities(days: DataFrame, min_days: int) -> DataFrame:
    """Return cities with at least ``min_days`` of data, with ``n_days`` and their most common site.

    A pairwise test requires ``min_days`` common days, so cities with fewer can never be tested.
    """
    most_common_site = F.max(struct("count", "site"))["site"].alias("site")
    site_counts = days.groupBy(CITY, "site").count()
    cities = site_counts.groupBy(CITY).agg(
        most_common_site, F.sum("count").alias("n_days")
    )
    return cities.where(col("n_days") >= min_days).select(CITY, "n_days", "site.*")


def _find_neighbour_pairs(cities: DataFrame, radius_km: float) -> DataFrame:
    """Pair each city with every ``other`` city within the radius."""
    neighbourhoods = Neighbourhoods.of(cities, radius_km)
    cities_by_patch = neighbourhoods.gather(
        cities, [], collect_list(CITY).alias("others")
    )
    pairs = neighbourhoods.around(cities, cities_by_patch, []).withColumn(
        "other", explode("others")
    )
    return pairs.where(col(CITY) != col("other")).drop("others", *SITE)


def _get_affected_cities(shifts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the cities whose pairwise differences are affected by ``shifts``."""
    affected_pairs = pairs.join(
        shifts.select(col(CITY).alias("other")), "other", "left_semi"
    )
    return affected_pairs.select(CITY).union(shifts.select(CITY)).distinct()


def _compute_pair_differences(
    days: DataFrame, cities: DataFrame, pairs: DataFrame, tasks: int
) -> DataFrame:
    """Compute each pair's ``by_day`` map of median differences, null on days with no common hours."""
    # The materialised daily data is far larger than its file size suggests, so avoid a broadcast.
    histories = (
        days.join(cities.hint("shuffle_hash"), CITY)
        .groupBy(CITY, "team", "seat")
        .agg(map_from_entries(collect_list(struct("day", "hours"))).alias("history"))
    )
    neighbour_histories = histories.select(
        col(CITY).alias("other"), col("history").alias("its_history")
    )
    group_neighbours = (
        pairs.groupBy("team", "other")
        .agg(member_bitmask())
        .join(neighbour_histories.hint("merge"), "other")
    )

    def median(sorted_values: Column) -> Column:
        return (
            sum(
                get(sorted_values, shiftright(size(sorted_values) - offset, 1))
                for offset in (0, 1)
            )
            / 2
        )

    def compute_sorted_diffs(day: Column, hours: Column) -> Column:
        hourly_diffs = map_zip_with(
            hours,
            col("its_history")[day],
            lambda _, temp, other_temp: temp - other_temp,
        )
        return sort_array(array_compact(map_values(hourly_diffs)))

    by_day = transform_values(
        transform_values("history", compute_sorted_diffs),
        lambda _, diffs: median(diffs),
    )
    return (
        group_neighbours.repartition(tasks, "team")
        .join(histories.repartition(tasks, "team").hint("merge"), "team")
        .where(getbit("seats", "seat") == 1)
        .select(CITY, "other", by_day.alias("by_day"))
    )


def _explode_by_day(differences: DataFrame, tasks: int) -> DataFrame:
    """Repartition by city, then explode to one row per pair and ``day``."""
    repartitioned = differences.repartition(tasks, CITY)
    return repartitioned.select("*", explode("by_day").alias("day", "difference")).drop(
        "by_day"
    )


def _steps(differences: DataFrame, smallest: float, side: int) -> DataFrame:
    """Return each testable city-day, with ``shift_c`` set if most neighbours show a clear step.

    A step is clear if all values after it are well separated from all values before it, which
    excludes transient spikes.
    """
    pair_window = Window.partitionBy(CITY, "other").orderBy("day")

    def get_nearest_non_null(function_name: str) -> list[Column]:
        exprs = (
            f"{function_name}(difference, {n}) IGNORE NULLS" for n in range(1, side + 1)
        )
        return [F.expr(expr).over(pair_window) for expr in exprs]

    window_columns = {
        "before": array_compact(array(*get_nearest_non_null("lag"))),
        "after": F.slice(
            array_compact(array("difference", *get_nearest_non_null("lead"))), 1, side
        ),
    }
    step = sum(get("after", n) - get("before", n) for n in range(side)) / side
    gap = greatest(
        array_min("after") - array_max("before"),
        array_min("before") - array_max("after"),
    )
    votes = F.sum(when(gap >= F.abs(step) / 2, signum(step)).otherwise(0))
    is_shift = (2 * F.abs(votes) > count("*")) & (F.abs(F.median(step)) >= smallest)
    return (
        differences.withColumns(window_columns)
        .where((size("before") == side) & (size("after") == side))
        .groupBy(CITY, "day")
        .agg(
            when(is_shift, F.median(step)).alias("shift_c"),
            count("*").alias("n_neighbours"),
        )
        .where(col("n_neighbours") >= _MIN_NEIGHBOURS)
    )


def _select_strongest_shifts(
    steps: DataFrame, pairs: DataFrame, side: int
) -> DataFrame:
    """Return shifts that cannot be artefacts of a stronger one in the same or a neighbouring city."""
    strength = struct(F.abs("shift_c").alias("size"), "day", CITY)
    centred_window = Window.partitionBy(CITY).orderBy("day").rowsBetween(-side, side)
    peaks = steps.withColumn("best", F.max(strength).over(centred_window)).where(
        col("shift_c").isNotNull() & (strength == col("best"))
    )
    neighbour_peaks = pairs.join(
        peaks.select(col(CITY).alias("other"), "best"), "other"
    ).select(col(CITY).alias("near"), col("best").alias("rival"))
    within_window = F.abs(datediff("rival.day", "day")) <= side
    has_stronger_neighbour = (
        (col("near") == col(CITY)) & within_window & (col("rival") > col("best"))
    )
    return peaks.join(neighbour_peaks, has_stronger_neighbour, "left_anti").drop("best")


def _subtract_shifts(
    differences: DataFrame, shifts: DataFrame, tasks: int
) -> DataFrame:
    """Correct the pairwise differences for both cities' shifts, from each shift's date onwards."""
    shifts_by_city = shifts.groupBy(CITY).agg(collect_list(struct("day", "shift_c")))

    def cumulative_shift(column: str) -> Column:
        offsets = F.filter(column, lambda shift: shift["day"] <= col("day"))["shift_c"]
        return coalesce(aggregate(offsets, lit(0.0), lambda acc, x: acc + x), lit(0.0))

    with_neighbour_shifts = differences.join(
        shifts_by_city.toDF("other", "its"), "other", "left"
    )
    return (
        _explode_by_day(
            with_neighbour_shifts.join(shifts_by_city.toDF(CITY, "own"), CITY, "left"),
            tasks,
        )
        .withColumn(
            "difference",
            col("difference") - cumulative_shift("own") + cumulative_shift("its"),
        )
        .select(CITY, "other", "day", "difference")
    )
