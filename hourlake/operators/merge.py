"""Key-based upserts for Parquet tables, which do not support ``MERGE``."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lead,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from hourlake.operators.parts import PARTITION_COLUMN, append_partition_key

ACTION = "action"
INSERT, UPDATE, KEEP = "insert", "update", "keep"

# Update predicate that takes the target's and the source's non-key columns as structs.
UpdateRule = Callable[[Column, Column], Column]


def join_target_and_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, with the target's other columns in the structs ``old`` and ``new``.

    A struct is null where its side has no row. Null keys match nothing.
    """
    values = struct(*(name for name in target.columns if name not in keys))
    old = target.select(*keys, values.alias("old"))
    new = source.select(*keys, values.alias("new"))
    return old.join(new, list(keys), how)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateRule | None = None,
) -> DataFrame:
    """Merge the source into the target and return the result with each row's ``action``.

    Source rows with new keys are inserted. Matched rows replace the whole target row, including
    with nulls, subject to ``update_condition`` if given. No rows are deleted. As with SQL
    ``MERGE``, duplicate source keys fail the query because the result would be ambiguous.
    """
    old, new = col("old"), col("new")
    should_update = (
        new.isNotNull() & update_condition(old, new)
        if update_condition
        else new.isNotNull()
    )
    action = when(old.isNull(), INSERT).when(should_update, UPDATE).otherwise(KEEP)
    keys, source = append_partition_key(source, keys), _assert_unique_keys(source, keys)
    if PARTITION_COLUMN in keys:
        joined = _full_join_via_window(target, source, keys)
    else:
        joined = join_target_and_source(target, source, keys, "full")
    return (
        joined.withColumn(ACTION, action)
        .withColumn("winner", when(col(ACTION) == KEEP, old).otherwise(new))
        .select(*keys, "winner.*", ACTION)
        .select(*target.columns, ACTION)
    )


def split_by_range(
    target: DataFrame, source: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows in the source's ``key`` range and the rest, which cannot match."""
    in_range = col(key).between(*source.agg(F.min(key), F.max(key)).first())
    return target.where(in_range), target.where(~in_range.eqNullSafe(True))


def _full_join_via_window(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute a full outer ``join_target_and_source`` using a window over the union of both sides.

    The source must have unique keys and be co-partitioned with the target. A join would reshuffle
    both sides by the full key, whereas the window reuses the existing partitioning.
    """
    values = struct(*(name for name in target.columns if name not in keys)).alias(
        "values"
    )
    combined = source.select(*keys, values, lit(False).alias("held")).union(
        target.select(*keys, values, lit(True))
    )
    is_target = col("held")
    keys_not_null = _keys_not_null(keys)
    source_first_window = Window.partitionBy(*keys).orderBy(is_target)
    running_window = source_first_window.rowsBetween(Window.unboundedPreceding, 0)
    source_values = when(
        keys_not_null, first(when(~is_target, col("values"))).over(running_window)
    )
    merge_columns = {
        "old": when(is_target, col("values")),
        "new": when(is_target, source_values).otherwise(col("values")),
        "matched": keys_not_null & lead(is_target, 1, False).over(source_first_window),
    }
    return (
        combined.withColumns(merge_columns)
        .where(is_target | ~col("matched"))
        .select(*keys, "old", "new")
    )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, (col(name).isNotNull() for name in keys))


def _assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the query on duplicate non-null keys.

    The window count needs no ordering, so it can share any existing shuffle and sort by key.
    """
    is_duplicate = (
        count("*").over(Window.partitionBy(*append_partition_key(source, keys))) > 1
    )
    keys_not_null = _keys_not_null(keys)
    error_message = concat(
        lit("the merge source repeats the key "), to_json(struct(*keys))
    )
    return (
        source.withColumn("_repeated", is_duplicate)
        .where(
            when(
                col("_repeated") & keys_not_null, raise_error(error_message)
            ).otherwise(True)
        )
        .drop("_repeated")
    )
