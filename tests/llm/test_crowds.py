from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from hourlake.llm import crowds


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_matches_regular_join_without_skew(
    spark, monkeypatch, configure, how
):
    monkeypatch.setattr(crowds, "PART_ROWS", 20)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    bucket = col("id") % 3
    join_key = when(bucket == 0, -1).when(bucket == 1, floor(col("id") / 5))
    df = spark.range(6000).withColumn("key", join_key)
    totals = crowds.aggregate_duplicate_keys(df, ["key"], F.min("id").alias("first"))

    joined = crowds.split_join(df, totals, ["key"], ["id"], how)
    actual = joined.withColumn("task", spark_partition_id()).collect()
    expected = df.join(totals.drop("count"), "key", how).collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4
