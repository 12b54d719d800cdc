"""Deduplicate and rank the versions of each city-hour.

Every run reloads yesterday and today, so a key has many rows. The latest has the greatest load
timestamp. Timestamps only have second precision, so ties are broken by the greatest values in the
remaining columns, in table order, with nulls lowest. The result never depends on input order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hourlake.functions.labels import hour_index, may_be_full_hour
from hourlake.functions.measures import finite_or_null
from hourlake.operators.columns import computed_once
from hourlake.operators.parts import append_partition_key, deduplicate_by_city
from hourlake.operators.sequences import Sequences, position
from hourlake.schemas import KEY_COLUMNS, HOUR_LABEL, LOADED_AT, RAW_COLUMNS

VERSION_ORDER = [
    LOADED_AT,
    *(name for name in RAW_COLUMNS if name not in (*KEY_COLUMNS, LOADED_AT)),
]

# Column holding a reading's label as hours since the Unix epoch.
HOUR = "hour"


def newest_first() -> list[Column]:
    """Return the sort order that puts a key's latest version first."""
    return [desc(name) for name in VERSION_ORDER]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered in ``rank_col``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each
    input partition shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``version`` columns for each key."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in version], 1, "_place"
    ).drop("_place")


def newest(
    raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS, needed: Column | None = None
) -> DataFrame:
    """Return ``columns`` from the latest raw row for each city-hour.

    Tie-breakers after the last requested column can't affect the result and are pruned. Large
    inputs are counted first to bound the per-task sort size here and in downstream per-city steps.
    Keys that don't match the ``needed`` predicate may be omitted from the result.
    """
    deduplicate = partial(latest_per_key, version=required_order_columns(columns))
    return deduplicate_by_city(raw, KEY_COLUMNS, deduplicate, needed).select(
        *append_partition_key(raw, columns)
    )


def required_order_columns(columns: Sequence[str]) -> list[str]:
    """Return the shortest prefix of ``VERSION_ORDER`` that determines the values of ``columns``."""
    last_index = max(
        (VERSION_ORDER.index(name) for name in columns if name not in KEY_COLUMNS),
        default=0,
    )
    return VERSION_ORDER[: last_index + 1]


def with_hour(rows: DataFrame) -> DataFrame:
    """Add the ``hour`` index column and drop rows whose label is not a valid full hour."""
    return computed_once(rows, HOUR, hour_index(col(HOUR_LABEL))).where(
        col(HOUR).isNotNull()
    )


def readings(raw: DataFrame, *numeric_cols: str) -> DataFrame:
    """Return each city's cleaned hourly series: key columns, ``hour`` and ``numeric_cols``.

    A reading is the latest row for a valid full-hour label, with non-finite values set to null.
    Sub-hourly labels are excluded, so they never make a city too large for one task.
    """
    rows = with_hour(
        newest(raw, [*KEY_COLUMNS, *numeric_cols], may_be_full_hour(col(HOUR_LABEL)))
    )
    return rows.withColumns({name: finite_or_null(col(name)) for name in numeric_cols})


def rank_versions(raw: DataFrame) -> DataFrame:
    """Number each city-hour's rows in ``rn``, latest first. Row 1 is the published version."""
    ranked_df = (
        Sequences.of(raw, KEY_COLUMNS, newest_first()).scan(rn=position()).rows()
    )
    return ranked_df.select(*RAW_COLUMNS, "rn")
