"""Plans that replay a table through a streaming job and return the job's sink table.

Rows arrive out of order in three batches, and the streaming query is restarted for each batch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from hourlake.functions.labels import label_day
from hourlake.plans.workspace import PlanWorkspace
from hourlake.schemas import CITY, HOUR_LABEL, LOADED_AT, TEMPERATURE, TRANSFORMED_AT
from hourlake.sources import layouts
from hourlake.sources.dataset import ParquetDataset
from hourlake.sources.tables import Table
from hourlake.streaming import activity, loading, views
from hourlake.streaming.batches import (
    StreamConfig,
    read_lines_stream,
    read_parquet_stream,
)
from hourlake.streaming.replay import replay_as_files

StreamJob = Callable[[DataFrame, Table, StreamConfig], StreamingQuery]

# Number of buckets per day. A micro-batch rewrites only the buckets that contain its keys.
BUCKETS = 4


def _replay_stream(
    df: DataFrame,
    job: StreamJob,
    layout: layouts.TableLayout,
    as_text: bool = False,
    lot: Column | None = None,
) -> DataFrame:
    spark = df.sparkSession
    workspace = PlanWorkspace(spark)
    table = Table(spark, workspace.path("table"), layout, buckets=BUCKETS)
    config = StreamConfig(workspace.path("progress"))

    def start_query(landing_dir: str) -> StreamingQuery:
        if as_text:
            return job(read_lines_stream(spark, landing_dir), table, config)
        return job(read_parquet_stream(spark, landing_dir, df.schema), table, config)

    replay_as_files(
        df, workspace.folder, start_query, "text" if as_text else "parquet", lot=lot
    )
    return table.read()


def _replay_raw_stream(
    dataset: ParquetDataset, job: StreamJob, layout: layouts.TableLayout, *cols: str
) -> DataFrame:
    """Replay raw rows (only ``cols``, if given) in four-day groups by load date, keeping each load intact."""
    load_day = unix_date(label_day(col(LOADED_AT)).try_cast("date"))
    return _replay_stream(
        dataset.raw.select(*cols or "*"), job, layout, lot=floor(load_day / 4)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each incoming API response exactly once and return the raw table."""
    dataset = ParquetDataset(spark, data_dir)

    def start_ingest(
        responses_df: DataFrame, raw_table: Table, config: StreamConfig
    ) -> StreamingQuery:
        return loading.ingest_stream(responses_df, dataset.locations, raw_table, config)

    return _replay_stream(dataset.responses, start_ingest, layouts.RAW)


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each JSON Lines file as it arrives and return the raw table."""
    lines_df = ParquetDataset(spark, data_dir).lines.select("line_text")
    return _replay_stream(lines_df, loading.load_stream, layouts.RAW, as_text=True)


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming raw rows and return the curated table without its transformation timestamp."""
    dataset = ParquetDataset(spark, data_dir)
    return _replay_raw_stream(dataset, loading.merge_stream, layouts.CURATED).drop(
        TRANSFORMED_AT
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily extremes and precipitation, updated as revisions arrive."""
    return _replay_raw_stream(
        ParquetDataset(spark, data_dir),
        views.daily_summary_stream,
        views.DAILY_EXTREMES_LAYOUT,
    )


def stream_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of revisions that changed an hour's temperature band."""
    return _replay_raw_stream(
        ParquetDataset(spark, data_dir),
        views.band_change_stream,
        views.BAND_CHANGES_LAYOUT,
    )


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed request to its location's next successful response within 24 hours, if any."""
    return _replay_stream(
        ParquetDataset(spark, data_dir).responses,
        views.recovery_stream,
        views.RECOVERIES_LAYOUT,
    )


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows and null temperatures in three-hour sliding windows over load time."""
    dataset = ParquetDataset(spark, data_dir)
    return _replay_raw_stream(
        dataset,
        activity.window_stream,
        activity.WINDOWS_LAYOUT,
        HOUR_LABEL,
        TEMPERATURE,
        LOADED_AT,
    )


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's loads into session windows."""
    dataset = ParquetDataset(spark, data_dir)
    return _replay_raw_stream(
        dataset,
        activity.session_stream,
        activity.SESSIONS_LAYOUT,
        CITY,
        HOUR_LABEL,
        LOADED_AT,
    )
