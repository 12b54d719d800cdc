"""Partitioning of documents into contiguous, size-balanced shards, using only DataFrame functions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, greatest, lit, octet_length

from hourlake.llm.frames import get_unused_column_name
from hourlake.llm.offsets import KeyRanges, count_reached, long_array
from hourlake.session import stored


def text_size() -> Column:
    """Return the UTF-8 byte length of the text (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``offset`` (total size of earlier rows), ``shard`` and ``slot`` in the shard.

    Rows are ordered by ``doc_id``, and their cumulative size is split into ``num_shards`` equal
    ranges. Each row goes to the shard containing its midpoint, so no shard deviates from the target
    size by more than the largest row. ``size`` defaults to ``text_size``; null or negative sizes
    count as 0.

    Null ids sort first. Rows that share an id are ordered by size, and each gets its own slot.
    Identical texts are not co-located, since one such group could exceed the size of a shard. With
    fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = text_size() if size is None else greatest(size.cast("bigint"), lit(0))
    docs = docs.withColumn("size", size)
    sizes = stored(docs.select("doc_id", "size"))
    ranges = KeyRanges.measure(sizes, "doc_id", "size")

    offsets_col = get_unused_column_name(docs, "_before")
    offsets = col(offsets_col)
    doubled_boundaries = [
        -(-2 * ranges.total * i // num_shards) for i in range(1, num_shards)
    ]
    shard = count_reached(doubled_boundaries, 2 * offsets["size"] + col("size"))
    rows_per_shard = dict(
        ranges.with_totals(sizes, offsets_col, "doc_id", "size")
        .groupBy(shard)
        .count()
        .collect()
    )
    shard_start_rows = long_array(
        [0, *accumulate(rows_per_shard.get(i, 0) for i in range(num_shards))]
    )
    return (
        ranges.with_totals(docs, offsets_col, "doc_id", "size")
        .withColumns({"offset": offsets["size"], "shard": shard})
        .withColumn("slot", offsets["rows"] - get(shard_start_rows, col("shard")))
        .drop(offsets_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write Parquet partitioned by shard (``shard=0`` etc.) to ``path``, which must not exist."""
    sharded = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
