"""Tests for input split sizes when reading hourly tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hourlake import schemas
from hourlake.sources import splits
from hourlake.sources.dataset import ParquetDataset
from hourlake.streaming.batches import StreamConfig, read_parquet_stream
from tests.rows import make_arrow_table, make_raw_row

FILES, FILE_ROWS = 6, 24


@pytest.fixture
def data(spark, tmp_path, monkeypatch, configure) -> ParquetDataset:
    """Create single-split raw files that the session config alone would pack into one partition."""
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1GB",
        }
    )
    raw_dir = tmp_path / "raw_weather.parquet"
    raw_dir.mkdir()
    (tmp_path / "locations.parquet").mkdir()
    for n in range(FILES):
        rows = [make_raw_row(f"Town {n}", hour) for hour in range(FILE_ROWS)]
        pq.write_table(make_arrow_table(rows, schemas.RAW), raw_dir / f"{n}.parquet")
    monkeypatch.setattr(
        splits, "SPLIT_BYTES", max(f.stat().st_size for f in raw_dir.iterdir())
    )
    return ParquetDataset(spark, str(tmp_path))


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_split_size_does_not_affect_other_scans_in_session(spark, data):
    original_conf = spark.conf.getAll
    assert data.raw.sparkSession is spark
    assert spark.conf.getAll == original_conf
    assert count_rows_per_partition(spark.read.parquet(data.path("raw_weather"))) == [
        FILES * FILE_ROWS
    ]


def test_each_streaming_task_reads_one_split(spark, data, tmp_path):
    partition_sizes = []
    stream_config = StreamConfig(str(tmp_path / "progress"))
    stream_df = read_parquet_stream(spark, data.path("raw_weather"), schemas.RAW)
    stream_config.start(
        stream_df,
        lambda batch: partition_sizes.extend(count_rows_per_partition(batch.rows)),
    ).awaitTermination()
    assert partition_sizes == [FILE_ROWS] * FILES
