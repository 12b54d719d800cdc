"""Streaming jobs that monitor the timing and volume of loads into the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    left,
    lit,
    lpad,
    sequence,
    substr,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hourlake import schemas
from hourlake.functions import clock
from hourlake.functions.labels import extract_label_hour
from hourlake.operators.columns import computed_once
from hourlake.operators.sequences import Sequences, running_max, lag_value, total
from hourlake.schemas import CITY, HOUR_LABEL, LOADED_AT, TEMPERATURE
from hourlake.session import checkpoint
from hourlake.sources.layouts import TableLayout
from hourlake.sources.tables import Table
from hourlake.streaming.batches import Batch, StreamConfig

WINDOWS_LAYOUT = TableLayout(schemas.LOAD_WINDOWS)
SESSIONS_LAYOUT = TableLayout(
    schemas.LOAD_SESSIONS,
    lambda: clock.seconds_to_date(clock.load_timestamp_to_seconds(col("last_loaded"))),
)


def _with_load_time(raw: DataFrame) -> DataFrame:
    parsed_df = computed_once(
        raw, "seconds", clock.load_timestamp_to_seconds(col(LOADED_AT))
    )
    return parsed_df.where(col("seconds").isNotNull())


def window_stream(
    raw: DataFrame, windows: Table, schedule: StreamConfig, hours: int = 3
) -> StreamingQuery:
    """Maintain row counts over load-time windows of length ``hours``, sliding every UTC hour.

    The state store holds one row per clock hour regardless of volume, so no watermark is needed.
    The sliding windows are rolled up from those hourly aggregates rather than from the input.
    """
    hourly_df = (
        _with_load_time(raw)
        .groupBy(clock.floor_div(col("seconds"), clock.HOUR_SECONDS).alias("hour"))
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull(TEMPERATURE)).alias("n_null_temperature"),
            F.max(HOUR_LABEL).alias("newest_label"),
        )
    )
    windows.ensure()

    def process_batch(batch: Batch) -> None:
        windows.replace(
            batch.rows.withColumn(
                "start", explode(sequence(col("hour") - hours + 1, "hour"))
            )
            .groupBy(
                timestamp_seconds(col("start") * clock.HOUR_SECONDS).alias(
                    "window_start"
                )
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_null_temperature").alias("n_null_temperature"),
                F.max("newest_label").alias("newest_label"),
            )
        )

    return schedule.start(hourly_df, process_batch, "complete")


def session_stream(
    raw: DataFrame, sessions: Table, schedule: StreamConfig, gap_seconds: int = 1800
) -> StreamingQuery:
    """Sessionize each city's loads, grouping those that are at most ``gap_seconds`` apart.

    The sessions table is the only state. Each batch is merged with the partitions it can affect,
    so a late row can merge two sessions. Rows are first pre-aggregated into bins as wide as the
    gap, so that an over-polled city doesn't skew the shuffle.
    """
    sessions.ensure()

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(sessions):
            return
        loads_df = _with_load_time(_aggregate_label_ranges(batch.rows)).withColumns(
            {
                **dict.fromkeys(("first_loaded", "last_loaded"), col(LOADED_AT)),
                "group": clock.floor_div(col("seconds"), gap_seconds),
            }
        )
        bins_df = checkpoint(_aggregate_sessions(loads_df))
        partitions = _find_partitions_within_gap(sessions, bins_df, gap_seconds)
        merged_df = _sessionize_spans(
            sessions.read(partitions).unionByName(bins_df), gap_seconds
        )
        sessions.replace_days(partitions, merged_df, notes=batch.receipt)

    return schedule.start(raw, process_batch)


def _aggregate_label_ranges(raw: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the label range per load, grouping labels that differ only by hour.

    Spark sorts all of a task's rows to compute the min or max of a string, but not of a number,
    so the numeric hour is aggregated instead. A label without an hour forms its own group.
    """
    label, hour = col(HOUR_LABEL), col("hour")
    prefix = when(hour.isNotNull(), left(label, lit(11))).otherwise(label).alias("head")
    suffix = when(hour.isNotNull(), substr(label, lit(14))).alias("tail")

    def build_label(hour_col: Column) -> Column:
        return coalesce(
            concat("head", lpad(hour_col.cast("string"), 2, "0"), "tail"), "head"
        )

    return (
        raw.withColumn("hour", extract_label_hour(label))
        .groupBy(CITY, LOADED_AT, prefix, suffix)
        .agg(
            count("*").alias("n_rows"),
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
        )
        .withColumns(
            {f"{bound}_label": build_label(col(bound)) for bound in ("first", "last")}
        )
        .select(CITY, LOADED_AT, "n_rows", "first_label", "last_label")
    )


def _find_partitions_within_gap(
    sessions: Table, bins_df: DataFrame, gap_seconds: int
) -> list[str]:
    """Return the partitions with a session within the gap of the same city's new loads."""
    start, end = (
        clock.load_timestamp_to_seconds(col(name))
        for name in ("first_loaded", "last_loaded")
    )
    city_ranges_df = bins_df.groupBy(col(CITY).alias("loading")).agg(
        (F.min(start) - gap_seconds).alias("since"),
        (F.max(end) + gap_seconds).alias("until"),
    )
    (first_day,) = bins_df.agg(
        clock.seconds_to_date(F.min(start) - gap_seconds).cast("string")
    ).first()
    recent_df = sessions.read(
        [day for day in sessions.days() if first_day and day >= first_day]
    )
    overlaps = (end >= col("since")) & (start <= col("until"))
    join_condition = (col(CITY) == col("loading")) & overlaps
    return sessions.days_of(recent_df.join(city_ranges_df, join_condition, "left_semi"))


def _sessionize_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    idle_seconds = clock.load_timestamp_to_seconds(
        col("first_loaded")
    ) - clock.load_timestamp_to_seconds(col("busy_until"))
    return _aggregate_sessions(
        Sequences.of(spans_df, [CITY], ["first_loaded"])
        .scan(reach=running_max(col("last_loaded")))
        .scan(busy_until=lag_value(col("reach")))
        .scan(group=total(when(idle_seconds > gap_seconds, 1).otherwise(0)))
        .rows()
    )


def _aggregate_sessions(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.groupBy(CITY, "group")
        .agg(
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_label").alias("first_label"),
            F.max("last_label").alias("last_label"),
        )
        .drop("group")
    )
