"""Skew-tolerant window functions over ordered groups.

A window sends each group to one task, which fails when one city-hour or location holds a large
share of the table, or when the whole table is one group. ``Sequences`` first counts the rows per
hash bucket of the key. Non-skewed groups use a regular window. Skewed groups are range-partitioned
by their sort order, each range is windowed separately, and one summary row per range propagates
the result across range boundaries. Both paths produce identical values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hourlake.operators.parts import PARTITION_COLUMN
from hourlake.session import checkpoint, get_shuffle_partitions

BUCKETS_PER_TASK = 8
SMALLEST_CROWD = 20_000

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"


class Scan(Protocol):
    """A window function that can be computed per range and then merged."""

    def within(self, rows: WindowSpec) -> Column:
        """Evaluate the function over a whole group or a single range."""

    def summary(self) -> Column:
        """Return the partial aggregate of a range that the other ranges need."""

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute this range's carry-over value from the summaries of the group's other ranges."""

    def complete(self, result: Column, carry: Column) -> Column:
        """Merge a row's result within its range with the carry-over value."""


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from the group's first row through the current row.

    ``fold`` must be order-independent and accept its own results; ``combine`` merges two results.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, rows: WindowSpec) -> Column:
        return self.fold(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self) -> Column:
        return self.fold(self.value)

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(replace(self, value=summary).within(summary_window)).over(
            summary_window
        )

    def complete(self, result: Column, carry: Column) -> Column:
        return coalesce(self.combine(carry, result), result, carry)


@dataclass(frozen=True)
class AdjacentValue:
    """The lag (``step`` -1) or lead (``step`` 1) of ``value``, which must never be null."""

    value: Column
    step: int

    def within(self, rows: WindowSpec) -> Column:
        return lead(self.value, self.step).over(rows)

    def summary(self) -> Column:
        return min_by(self.value, col(_POSITION) * self.step)

    def across(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary, self.step).over(summary_window)

    def complete(self, result: Column, carry: Column) -> Column:
        return coalesce(result, carry)


def total(value: Column) -> RunningAggregate:
    """Return the running sum of ``value``."""
    return RunningAggregate(value, F.sum, lambda acc, x: acc + x)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return total(lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def lag_value(value: Column) -> AdjacentValue:
    """Return ``value`` from the previous row, or null for a group's first row."""
    return AdjacentValue(value, -1)


def lead_value(value: Column) -> AdjacentValue:
    """Return ``value`` from the next row, or null for a group's last row."""
    return AdjacentValue(value, 1)


@dataclass(frozen=True)
class Sequences:
    """Rows in ordered groups. Chain ``scan`` and ``where``, then call ``rows`` for the result.

    Example::

        Sequences.of(responses, ["location_id"], ["fetched_at", "response_id"])
            .scan(attempt=position())
            .rows()
    """

    keys: Sequence[str]
    order: Sequence[Column]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        distinct: bool = False,
    ) -> "Sequences":
        """Group by ``keys``, or use one global group if empty. Sort ties are broken arbitrarily.

        With ``distinct``, duplicates are dropped after skew detection, which saves a shuffle.
        Detection is skipped if ``keys`` includes ``PARTITION_COLUMN``, as bucketing already did it.
        """
        order_by = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        is_skewed = (
            _skewed_group_condition(rows, keys)
            if keys and PARTITION_COLUMN not in keys
            else None
        )
        rows = rows.distinct() if distinct else rows
        if not keys:
            return cls(keys, order_by, None, _partition_by_range(rows, keys, order_by))
        if is_skewed is None:
            return cls(keys, order_by, rows, None)
        return cls(
            keys,
            order_by,
            rows.where(~is_skewed),
            _partition_by_range(rows.where(is_skewed), keys, order_by),
        )

    def scan(self, **columns: Scan) -> "Sequences":
        """Add one window column per keyword argument."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return self._apply(
            lambda rows: rows.withColumns(
                {name: scan.within(window) for name, scan in columns.items()}
            ),
            lambda rows: _scan_slices(rows, columns),
        )

    def where(self, condition: Column) -> "Sequences":
        """Filter by ``condition``. Later scans see only the matching rows."""
        return self._apply(
            lambda rows: rows.where(condition), lambda rows: rows.where(condition)
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        helper_cols = (_GROUP, _SLICE, _POSITION)
        dfs = (df for df in (self.whole, self.sliced) if df is not None)
        return reduce(DataFrame.unionByName, (df.drop(*helper_cols) for df in dfs))

    def _apply(
        self, transform_whole: Callable, transform_sliced: Callable
    ) -> "Sequences":
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def _skewed_group_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a filter for hash buckets above half the mean rows per task, or None if none are."""
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_tasks * BUCKETS_PER_TASK))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(SMALLEST_CROWD, sum(bucket_sizes.values()) / (2 * num_tasks))
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def _partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition ``rows`` and tag each row with its range ID and position.

    Spark resamples the range boundaries on every evaluation, so the result must be checkpointed.
    """
    # A unique ID lets duplicates span ranges. Sorting keeps the IDs deterministic on task retry.
    indexed_df = rows.sortWithinPartitions(xxhash64(*rows.columns)).withColumn(
        _POSITION, monotonically_increasing_id()
    )
    # Skewed groups are known to be large; a whole table may be tiny, so let Spark size its ranges.
    num_partitions_arg = [get_shuffle_partitions(rows.sparkSession)] if keys else []
    return checkpoint(
        indexed_df.repartitionByRange(*num_partitions_arg, *keys, *order_by, _POSITION)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
        .withColumn(_GROUP, struct(lit(0).alias("_all"), *keys))
    )


def _scan_slices(rows: DataFrame, columns: dict[str, Scan]) -> DataFrame:
    slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(_POSITION)
    summary_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carry = struct(
        *(
            scan.across(col(name), summary_window).alias(name)
            for name, scan in columns.items()
        )
    )
    spans_slices = count("*").over(Window.partitionBy(_GROUP)) > 1
    carry_df = checkpoint(
        rows.groupBy(_SLICE, _GROUP)
        .agg(*(scan.summary().alias(name) for name, scan in columns.items()))
        .select(_SLICE, _GROUP, when(spans_slices, carry).alias("_carry"))
        .where(col("_carry").isNotNull())
    )
    result_cols = {
        name: scan.complete(scan.within(slice_window), col("_carry")[name])
        for name, scan in columns.items()
    }
    return (
        rows.join(carry_df, [_SLICE, _GROUP], "left")
        .withColumns(result_cols)
        .drop("_carry")
    )
