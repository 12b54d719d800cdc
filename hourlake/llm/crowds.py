"""Skew-aware joins between rows and their per-key aggregates.

The aggregates include a row ``count`` per key, so hot keys are known before the join and can be
salted. This does not rely on adaptive query execution (AQE), which does not optimize a skewed join
if one side is an aggregate or if the next operator requires the same partitioning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from hourlake.llm import frames
from hourlake.llm.words import lengths_to_offsets, make_list_array, mix64
from hourlake.session import get_shuffle_partitions, stored

# Target number of rows per salt bucket of a hot key.
PART_ROWS = 100_000

# Maximum number of keys to salt, since their list is broadcast. On very large tables the salt
# buckets grow to stay within this limit.
_MAX_HOT_KEYS = 100_000

# Keys per 64-bit Bloom filter cell, which gives a false positive rate of about 2%.
_KEYS_PER_CELL = 4

# Approximate maximum bucket size when counting array elements.
_BUCKET_ELEMENTS = 2_000_000


def aggregate_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Materialize the ``count`` and ``totals`` for each duplicated value of ``keys``."""
    aggregated = rows.groupBy(*keys).agg(count("*").alias("count"), *totals)
    return stored(aggregated.where(col("count") > 1))


def aggregate_duplicate_elements(
    arrays: DataFrame, name: str, max_elements: int
) -> DataFrame:
    """Like ``aggregate_duplicate_keys``, but for the elements of an ``array<bigint>`` column.

    ``max_elements`` is an upper bound on the total element count. Elements are shuffled as one
    array per batch and bucket, which is much cheaper than one row each. Each batch is
    pre-aggregated, so a hot value does not skew its bucket.
    """
    n_buckets = max(
        4 * get_shuffle_partitions(arrays.sparkSession),
        max_elements // _BUCKET_ELEMENTS,
    )

    def count_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(
                batch[0].flatten().to_numpy(), return_counts=True
            )
            bucket = (mix64(values.view(np.uint64)) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            bucket_ids, sizes = np.unique(bucket, return_counts=True)
            order, offsets = np.argsort(bucket, kind="stable"), lengths_to_offsets(
                sizes
            )
            packed = (
                make_list_array(offsets, arr[order])
                for arr in (values, counts.astype(np.int32))
            )
            yield pa.record_batch(
                [bucket_ids.astype(np.int64), *packed], ["bucket", "values", "counts"]
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        values, counts = (
            bucket[column].combine_chunks().flatten().to_numpy()
            for column in ("values", "counts")
        )
        distinct, totals = np.unique(values, return_counts=True)
        is_repeated = counts > 1
        np.add.at(
            totals,
            np.searchsorted(distinct, values[is_repeated]),
            counts[is_repeated] - 1,
        )
        return pa.table({name: distinct[totals > 1], "count": totals[totals > 1]})

    partials = arrays.mapInArrow(
        count_and_bucket, "bucket bigint, values array<bigint>, counts array<int>"
    )
    return stored(
        partials.groupBy("bucket").applyInArrow(
            merge_counts, f"{name} bigint, count bigint"
        )
    )


def apply_bloom_filter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in the materialized ``build_side``, plus false positives.

    Used before a join, this avoids shuffling most unmatched rows. Each build-side key sets two bits
    in a broadcast Bloom filter. Its size is capped, so the false positive rate rises once the keys
    exceed its capacity.
    """
    n_cells = max(
        min(build_side.count() // _KEYS_PER_CELL, frames.MAX_BROADCAST_ROWS), 1
    )
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    cell = pmod(shiftright(key_hash, 12), lit(n_cells))
    bit_indices = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, index) for index in bit_indices
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_side.groupBy(cell.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_cell", cell).join(broadcast(bloom_filter), "_cell")
    return joined.where(col("_bits").bitwiseAND(mask) == mask).select(*rows.columns)


def join_totals(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    salt: Sequence[Column | str],
    how: str = "inner",
    entries: int | None = None,
) -> DataFrame:
    """Broadcast join the narrow ``totals`` if small enough, otherwise fall back to ``split_join``.

    If ``totals`` has array columns, pass the total element count as ``entries``.
    """
    if (totals.count() if entries is None else entries) <= frames.MAX_BROADCAST_ROWS:
        return rows.join(broadcast(totals.drop("count")), list(keys), how)
    return split_join(rows, totals, keys, salt, how)


def split_join(
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    salt: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join of ``rows`` to the materialized ``totals``, omitting their ``count``.

    Supports inner, left and semi joins. A hot key's rows are hashed into buckets by the ``salt``
    columns, and its totals are replicated to every bucket. Rows with a null key never match and are
    also salted.
    """
    key_counts = (
        totals.where(col("count") > PART_ROWS).select(*keys, "count").distinct()
    )
    hot_row_count = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_bucket = max(PART_ROWS, hot_row_count / _MAX_HOT_KEYS)
    n_buckets = greatest(ceil(col("count") / rows_per_bucket), lit(1))
    hot_keys = key_counts.select(*keys, n_buckets.alias("_parts")).where(
        col("_parts") > 1
    )

    hashed = xxhash64(*salt)
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    bucket = when(has_null_key, hashed).otherwise(
        coalesce(pmod(hashed, "_parts"), lit(0))
    )
    salted = rows.join(broadcast(hot_keys), list(keys), "left").withColumn(
        "_part", bucket
    )
    replicated = totals.withColumn("_part", explode(sequence(lit(0), n_buckets - 1)))
    return (
        salted.drop("_parts")
        .join(replicated.drop("count"), [*keys, "_part"], how)
        .drop("_part")
    )
