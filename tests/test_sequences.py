"""Tests comparing ordered scans to a Python reference implementation on data with one hot key."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id

from hourlake.operators import sequences
from hourlake.operators.sequences import Sequences
from tests.comparison import assert_same_rows
from tests.rows import make_df

SCHEMA = "key string, at int, value bigint"


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch, configure):
    monkeypatch.setattr(sequences, "SMALLEST_CROWD", 10)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def reference_scan(rows: list[tuple]) -> list[tuple]:
    results, non_null_values = [], []
    times = [None, *(time for _, time, _ in rows), None]
    for row_number, row in enumerate(rows, start=1):
        non_null_values += [] if row[2] is None else [row[2]]
        aggregates = (
            (sum(non_null_values), min(non_null_values), max(non_null_values))
            if non_null_values
            else (None,) * 3
        )
        results.append(
            (
                *row,
                row_number,
                *aggregates,
                times[row_number - 1],
                times[row_number + 1],
            )
        )
    return results


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_of_split_groups_matches_reference(spark, keys):
    rng = random.Random(1)
    key_values = ["hot"] * 60 + [None] * 20 + [f"cold {n}" for n in range(20)]
    rows = [
        (rng.choice(key_values), time, rng.choice([None] * 30 + [-4, 9]))
        for time in range(600)
    ]
    value_col, time_col = col("value"), col("at")
    ordered = Sequences.of(make_df(spark, rows, SCHEMA), keys, [desc("at")])
    assert ordered.sliced is not None
    result = ordered.where(~time_col.between(200, 400)).scan(
        number=sequences.position(),
        total=sequences.total(value_col),
        least=sequences.running_min(value_col),
        greatest=sequences.running_max(value_col),
        before=sequences.lag_value(time_col),
        after=sequences.lead_value(time_col),
    )

    def get_group_key(row):
        return repr(row[0]) if keys else ""

    filtered_rows = sorted(
        (row for row in rows[::-1] if not 200 <= row[1] <= 400), key=get_group_key
    )
    groups = (list(group) for _, group in groupby(filtered_rows, get_group_key))
    assert_same_rows(
        result.rows(), [row for group in groups for row in reference_scan(group)]
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 800, 1, 1).select(
        lit("hot").alias("key"), lit(0).alias("at")
    )
    ordered = Sequences.of(duplicates_df, ["key"], ["at"])
    partition_sizes = ordered.sliced.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 200
    numbered = ordered.scan(number=sequences.position())
    lagged_df = numbered.scan(before=sequences.lag_value(col("number"))).rows()
    assert_same_rows(
        lagged_df.select("number", "before"), [(n + 1, n or None) for n in range(800)]
    )


def test_unskewed_groups_use_standard_window(spark):
    df = spark.range(2000).select(floor(col("id") / 2).alias("key"), "id")
    assert Sequences.of(df, ["key"], ["id"]).sliced is None
