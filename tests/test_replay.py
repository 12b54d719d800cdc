"""Tests for replaying stored rows as files in a landing directory."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, when

from hourlake.streaming.replay import replay_as_files


def test_replay_writes_each_batch_separately(spark, tmp_path, written_plans):
    ids_per_run = []

    def start_query(landing_dir: str) -> Mock:
        rows = (
            spark.read.option("recursiveFileLookup", True)
            .parquet(landing_dir)
            .collect()
        )
        ids_per_run.append(sorted(row.id for row in rows))
        return Mock()

    batch_id = when(col("id") > 0, col("id") % 2 * 2)
    replay_as_files(spark.range(5), str(tmp_path), start_query, lot=batch_id)
    assert ids_per_run == [[0, 2, 4], [0, 2, 4], [0, 1, 2, 3, 4]]
    assert [f", {n} AS delivery" in plan for n, plan in enumerate(written_plans)] == [
        True
    ] * 3
    with pytest.raises(FileExistsError):
        replay_as_files(spark.range(5), str(tmp_path), start_query, lot=batch_id)
