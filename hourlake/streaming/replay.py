"""Replay stored rows through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from hourlake.sources import files


def replay_as_files(
    df: DataFrame,
    replay_dir: str,
    start_query: Callable[[str], StreamingQuery],
    file_format: str = "parquet",
    num_deliveries: int = 3,
    lot: Column | None = None,
) -> None:
    """Replay all rows of ``df``, unchanged, as files in a new landing directory in ``replay_dir``.

    ``lot`` is a numeric grouping key: rows that share it are delivered together. By default rows
    are assigned individually. Groups are assigned to deliveries round-robin, so many arrive late.
    After each delivery, ``start_query`` is called with the landing directory and must resume from
    stored state. ``lot`` must be a deterministic function of the row's values, because the input
    is then scanned once per delivery.
    """
    spark = df.sparkSession
    staging_dir = f"{replay_dir}/pending"
    landing_dir = f"{replay_dir}/landing"
    if files.exists(spark, staging_dir):
        raise FileExistsError(f"{replay_dir} has been used for a replay before")
    for split_df in _split_deliveries(df, num_deliveries, lot):
        split_df.write.mode("append").partitionBy("delivery").save(
            staging_dir, file_format
        )
    files.make_dirs(spark, landing_dir)
    for delivery_id in range(num_deliveries):
        if files.exists(spark, path := f"{staging_dir}/delivery={delivery_id}"):
            files.move(spark, path, f"{landing_dir}/{delivery_id}")
        start_query(landing_dir).awaitTermination()


def _split_deliveries(
    df: DataFrame, num_deliveries: int, lot: Column | None
) -> list[DataFrame]:
    """Add a ``delivery`` column and split the rows into DataFrames to write sequentially.

    A task that writes to several deliveries first sorts all its rows, so each delivery is written
    in its own pass. Without ``lot``, rows are assigned by position, which is only stable within a
    single pass, so one DataFrame is returned.
    """
    if lot is None:
        return [
            df.withColumn("delivery", monotonically_increasing_id() % num_deliveries)
        ]
    delivery = pmod(coalesce(lot, lit(0)), lit(num_deliveries))
    return [
        df.where(delivery == n).withColumn("delivery", lit(n))
        for n in range(num_deliveries)
    ]
