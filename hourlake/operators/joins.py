"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the same ``keys``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its keys and would not be
    reshuffled, so a hash of the keys is added as an extra join key to force the shuffle.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_hash", key_hash)
        .join(aggregate_df.withColumn("_hash", key_hash), [*keys, "_hash"], how)
        .drop("_hash")
    )
