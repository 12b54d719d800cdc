"""Global running totals, range-partitioned so that each task processes only one key range."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from hourlake.llm.frames import get_unused_column_name
from hourlake.session import get_shuffle_partitions


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of an integer key, with the cumulative row count and size before each range.

    The boundaries are fixed, so a retried task sees the same rows in its range.
    """

    splits: list[int]
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def measure(cls, df: DataFrame, key_col: str, size_col: str) -> "KeyRanges":
        """Compute one range per shuffle partition, with similar row counts. Scans ``df`` twice."""
        num_partitions = max(get_shuffle_partitions(df.sparkSession), 2)
        fractions = [i / num_partitions for i in range(1, num_partitions)]
        (quantiles,) = df.agg(
            percentile_approx(key_col, fractions, 10 * num_partitions)
        ).first()
        splits = sorted(set(quantiles or []))
        counts = [0] * (len(splits) + 1)
        sizes = [0] * (len(splits) + 1)
        totals = df.groupBy(count_reached(splits, col(key_col))).agg(
            F.count("*"), F.sum(size_col)
        )
        for range_id, row_count, range_size in totals.collect():
            counts[range_id], sizes[range_id] = row_count, range_size
        return cls(splits, [0, *accumulate(counts)], [0, *accumulate(sizes)])

    @property
    def total(self) -> int:
        """The total size of all rows."""
        return self.size_before[-1]

    def with_totals(
        self,
        df: DataFrame,
        output_col: str,
        key_col: str,
        size_col: str,
        tiebreakers: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Add the struct ``output_col`` of preceding ``rows`` and their ``size``. Nulls sort first."""
        range_col = get_unused_column_name(df, "_range")
        window = Window.partitionBy(range_col).orderBy(key_col, size_col, *tiebreakers)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_offsets = row_number().over(window) - 1, F.sum(size_col).over(
            running_window
        ) - col(size_col)
        global_offsets = struct(
            (
                get(long_array(self.rows_before), col(range_col)) + local_offsets[0]
            ).alias("rows"),
            (
                get(long_array(self.size_before), col(range_col)) + local_offsets[1]
            ).alias("size"),
        )
        return (
            df.withColumn(range_col, count_reached(self.splits, col(key_col)))
            .repartitionById(len(self.splits) + 1, range_col)
            .withColumn(output_col, global_offsets)
            .drop(range_col)
        )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single literal, regardless of its length."""
    return from_json(lit(str(list(values))), "array<bigint>")


def count_reached(boundaries: Sequence[int], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are <= ``value`` by binary search; 0 for null."""
    steps = [
        1 << power for power in reversed(range(max(len(boundaries), 1).bit_length()))
    ]
    boundary_array = long_array(boundaries)

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)
