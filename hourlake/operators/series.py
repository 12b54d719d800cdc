"""Windowing, sessionization and gap detection for hourly time series.

The input has at most one row per city and ``hour``. Time is partitioned into fixed-size blocks,
which bounds the hours per city in a task regardless of the length of its history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    lag,
    lead,
    sequence,
    when,
)

from hourlake.functions.clock import floor_div
from hourlake.operators.versions import HOUR
from hourlake.schemas import CITY

BLOCK_HOURS = 4096

_BLOCK = "_block"

# An aggregate function that can merge its partial results (e.g. sum, min, max) and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def _block_index(hour: Column) -> Column:
    return floor_div(hour, BLOCK_HOURS)


def with_hourly_window(
    rows: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Add window columns that look at most ``before`` hours back and ``after`` hours ahead.

    ``build_columns`` receives a window partitioned by city and ``by``, and ordered by hour.
    Rows near a block boundary are replicated to adjacent blocks, so blocks don't affect the result.
    """
    hour = col(HOUR)
    blocks = sequence(_block_index(hour - after), _block_index(hour + before))
    window = Window.partitionBy(CITY, _BLOCK, *by).orderBy(HOUR)
    return (
        rows.withColumn(_BLOCK, explode(blocks))
        .withColumns(dict(build_columns(window)))
        .where(col(_BLOCK) == _block_index(hour))
        .drop(_BLOCK)
    )


def value_at_offset(value: Column | str, hours: int, window: WindowSpec) -> Column:
    """Return ``value`` exactly ``hours`` later (earlier if negative), or null if missing."""
    return first(value).over(window.rangeBetween(hours, hours))


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    max_step: int = 1,
) -> DataFrame:
    """Group each key's rows into sessions whose consecutive hours are at most ``max_step`` apart.

    Return one row per session with ``first_hour``, ``last_hour`` and the ``aggregates``. Sessions
    are built per block first; only those at a boundary (at most two) are compared across blocks.
    """
    hour = col(HOUR)
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    aggregates = {"first_hour": (F.min, hour), "last_hour": (F.max, hour), **aggregates}

    def merge_intervals(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, _BLOCK).orderBy(first_hour)
        gap_count = count_if(first_hour - lag(last_hour).over(window) > max_step)
        return (
            intervals.withColumn(
                "_run", gap_count.over(window.rowsBetween(Window.unboundedPreceding, 0))
            )
            .groupBy(*keys, _BLOCK, "_run")
            .agg(
                *(
                    agg_func(col(name)).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                )
            )
        )

    values = (value.alias(name) for name, (_, value) in aggregates.items())
    block_sessions = merge_intervals(
        rows.select(*keys, _block_index(hour).alias(_BLOCK), *values)
    )
    is_interior = _block_index(first_hour - max_step) == _block_index(
        last_hour + max_step
    )
    sessions = merge_intervals(
        block_sessions.withColumn(_BLOCK, when(is_interior, col(_BLOCK)))
    )
    return sessions.select(*keys, *aggregates)


def gaps(rows: DataFrame) -> DataFrame:
    """Return the ``first_hour`` and ``last_hour`` of each gap in a city's series.

    Gaps that cross a block boundary are detected from each block's first and last hours.
    """
    hour, next_hour = col(HOUR), col("_next")
    window = Window.partitionBy(CITY, _BLOCK).orderBy(HOUR)
    is_interior = (
        lag(hour).over(window).isNotNull() & lead(hour).over(window).isNotNull()
    )
    return (
        rows.select(CITY, HOUR, _block_index(hour).alias(_BLOCK))
        .withColumns({"_next": lead(hour).over(window), "_interior": is_interior})
        .where(~col("_interior") | (next_hour > hour + 1))
        .withColumn(_BLOCK, when(col("_interior"), col(_BLOCK)))
        .withColumn("_next", coalesce(next_hour, lead(hour).over(window)))
        .where(next_hour > hour + 1)
        .select(
            CITY, (hour + 1).alias("first_hour"), (next_hour - 1).alias("last_hour")
        )
    )
