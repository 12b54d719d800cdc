"""Repartition once for both the per-city-hour operations and the date-partitioned write.

Shuffling by key spreads every day across all tasks, so a second shuffle is needed before writing.
Instead, each *bucket* holds a subset of the cities in one date partition. It co-locates all
versions of a key, is written as one file, and keeps a city's hours adjacent for good compression.

Bucketed rows carry ``PARTITION_COLUMN``. Operators that add it to their keys with
``append_partition_key`` need no further shuffle, and tables write such rows without repartitioning.

Report inputs are not written by date, so ``deduplicate_by_city`` partitions them by city only.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hourlake.functions.labels import label_day
from hourlake.schemas import CITY, KEY_COLUMNS, HOUR_LABEL
from hourlake.session import is_small

PARTITION_COLUMN = "_part"

# Approximate maximum rows per bucket, and the target average rows per task.
PART_ROWS = 250_000

# Skew threshold: a city with more rows than this in one table partition is too large for one task.
CROWD_ROWS = 1_000_000

# Sorting this many full raw rows takes about 700 MB.
SORT_ROWS = 3_000_000

# A task buffers all its output for a wide shuffle. This many full raw rows take about 450 MB.
SEND_ROWS = 2_000_000

# Enough for a 128 MB Parquet row group. Beyond that, spilling is cheaper than rereading.
_MAX_SLICES = 16

# Rows that won't be written are hashed into this many day groups, regardless of their labels.
_DAY_GROUPS = 1024

# Keeps one row per key. Must select the same row when first applied to subsets of the input.
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


def append_partition_key(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return ``columns``, plus ``PARTITION_COLUMN`` if ``rows`` is already bucketed."""
    return (
        [*columns, PARTITION_COLUMN]
        if PARTITION_COLUMN in rows.columns
        else list(columns)
    )


def is_crowd(rows: int) -> bool:
    """Return whether a city's row count in one table partition exceeds the skew threshold."""
    return rows > CROWD_ROWS


@dataclass(frozen=True)
class Parts:
    """Row counts (``sizes``) per table partition. ``folder`` must be determined by the row key.

    ``peaks`` holds an upper bound on any single city's row count in each table partition.
    """

    folder: Column
    sizes: Counter
    peaks: Counter
    crowded: bool

    @classmethod
    def of(cls, rows: DataFrame, partition_expr: Column) -> "Parts":
        """Count ``rows`` per table partition. The number of dates bounds the collected result."""
        city_counts = rows.groupBy(partition_expr.alias("folder"), CITY).count()
        stats = (
            city_counts.groupBy("folder").agg(F.sum("count"), F.max("count")).collect()
        )
        sizes = Counter({name: size for name, size, _ in stats})
        max_city_rows = Counter({name: max_rows for name, _, max_rows in stats})
        return cls(
            partition_expr,
            sizes,
            max_city_rows,
            any(map(is_crowd, max_city_rows.values())),
        )

    def including(self, rows: "DataFrame | Parts") -> "Parts":
        """Combine these counts with those of ``rows``, a DataFrame or precomputed ``Parts``."""
        other = rows if isinstance(rows, Parts) else Parts.of(rows, self.folder)
        sizes = self.sizes + other.sizes
        max_city_rows = self.peaks + other.peaks
        return Parts(self.folder, sizes, max_city_rows, self.crowded or other.crowded)

    @property
    def folders(self) -> list[str]:
        """The sorted names of the non-empty table partitions."""
        return sorted(self.sizes)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by bucket.

        If any city is skewed, return the input unchanged. The operators' own shuffles then give
        the same result by partially deduplicating or splitting the skewed keys.
        """
        if self.crowded or not self.sizes:
            return rows
        spark, num_buckets = rows.sparkSession, lit(1)
        bucket_counts = {
            name: math.ceil(size / PART_ROWS) for name, size in self.sizes.items()
        }
        tagged_df = rows.withColumn(PARTITION_COLUMN, self.folder)
        if max(bucket_counts.values()) > 1:
            lookup = pa.table(
                {
                    PARTITION_COLUMN: list(bucket_counts),
                    "_parts": list(bucket_counts.values()),
                }
            )
            tagged_df = tagged_df.join(
                broadcast(spark.createDataFrame(lookup)), PARTITION_COLUMN, "left"
            )
            num_buckets = coalesce("_parts", num_buckets)
        bucket = F.hash(PARTITION_COLUMN, pmod(F.hash(CITY), num_buckets)).alias(
            PARTITION_COLUMN
        )
        min_tasks = min(
            spark.sparkContext.defaultParallelism, sum(bucket_counts.values())
        )
        num_tasks = max(min_tasks, math.ceil(self.sizes.total() / PART_ROWS))
        return tagged_df.select(*rows.columns, bucket).repartition(
            num_tasks, PARTITION_COLUMN
        )


def repartition_by_city_day(rows: DataFrame) -> DataFrame:
    """Repartition hourly ``rows`` so that all rows for a city and day share a bucket."""
    day_group = pmod(F.hash(label_day(col(HOUR_LABEL))), lit(_DAY_GROUPS))
    return Parts.of(rows, day_group.cast("string")).deal(rows)


def deduplicate_by_city(
    rows: DataFrame,
    keys: Sequence[str],
    deduplicate: Deduplicator,
    key_filter: Column | None = None,
) -> DataFrame:
    """Apply ``deduplicate`` on ``keys``, which must include the city and hour label.

    An input split can't be smaller than a Parquet row group, and the session's shuffle partition
    count doesn't scale with the input. Inputs too large for one sort are therefore repartitioned
    based on their row count. Each task receives whole cities, so downstream per-city windows and
    aggregations run in the same task without another shuffle.

    ``key_filter`` is a predicate on the keys. For skewed cities, non-matching keys may be dropped.
    """
    if PARTITION_COLUMN in rows.columns or rows.isStreaming or is_small(rows):
        return deduplicate(rows, append_partition_key(rows, keys))
    city, row_count = col(CITY), col("count")
    skewed_agg = collect_list(when(row_count > CROWD_ROWS, struct(city, row_count)))
    total_rows, skewed_cities = (
        rows.groupBy(city).count().agg(F.sum(row_count), skewed_agg).first()
    )
    if not total_rows or total_rows <= SORT_ROWS:
        return deduplicate(rows, keys)

    num_tasks = _num_tasks(rows, total_rows)
    skewed_counts = dict(skewed_cities)
    if not skewed_counts:
        return deduplicate(_slice_large_splits(rows).repartition(num_tasks, CITY), keys)

    matches_city = city.isin([name for name in skewed_counts if name is not None])
    is_skewed = (
        matches_city | city.isNull()
        if None in skewed_counts
        else matches_city & city.isNotNull()
    )
    skewed_df = rows.where(is_skewed if key_filter is None else is_skewed & key_filter)
    deduped_df = _deduplicate_within_splits(
        _slice_large_splits(skewed_df), sum(skewed_counts.values()), keys, deduplicate
    )
    rows = _slice_large_splits(rows.where(~is_skewed)).unionByName(deduped_df)
    # A city with too many distinct labels is still skewed after deduplication and must be split.
    label_counts = skewed_df.groupBy(city).agg(
        approx_count_distinct(HOUR_LABEL).alias("count")
    )
    partition_keys = (
        [CITY] if label_counts.where(row_count > CROWD_ROWS).isEmpty() else KEY_COLUMNS
    )
    return deduplicate(rows.repartition(num_tasks, *partition_keys), keys)


def _slice_large_splits(rows: DataFrame) -> DataFrame:
    """Distribute oversized input splits across several tasks without changing the rows.

    Each task reads the whole split and filters it to its own subset of the keys.
    """
    max_split_rows = (
        rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    num_slices = min(math.ceil((max_split_rows or 0) / SEND_ROWS), _MAX_SLICES)
    if num_slices <= 1:
        return rows
    slice_id = pmod(xxhash64(*KEY_COLUMNS), lit(num_slices))
    sliced_df = reduce(
        DataFrame.union, (rows.where(slice_id == i) for i in range(num_slices))
    )
    # Add an empty input: Spark merges union inputs into the same tasks if all are co-partitioned.
    return sliced_df.unionByName(
        rows.sparkSession.range(0).select(), allowMissingColumns=True
    )


def _deduplicate_within_splits(
    rows: DataFrame, row_count: int, keys: Sequence[str], deduplicate: Deduplicator
) -> DataFrame:
    """Deduplicate per input split, then globally, so no task receives every version of a key."""
    num_tasks = _num_tasks(rows, row_count)
    split_keys = [*keys, "_split"]
    salted_df = rows.withColumn("_split", spark_partition_id()).repartition(
        num_tasks, *split_keys
    )
    return deduplicate(
        deduplicate(salted_df, split_keys).drop("_split").repartition(num_tasks, *keys),
        keys,
    )


def _num_tasks(rows: DataFrame, row_count: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / PART_ROWS),
    )
