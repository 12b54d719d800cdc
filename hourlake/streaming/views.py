"""Streaming jobs that maintain materialized views over arbitrarily late data.

A late row can lower a maximum or retract a result, so it must not be dropped by a watermark.
Spark's state store would have to hold every key forever. Instead, each batch is reduced and added
to a history table that is partitioned by day and bucket like the view. Only the partitions
affected by the batch are recomputed from their history and overwritten.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hourlake import schemas
from hourlake.analytics import revisions, service, weather
from hourlake.operators.parts import PARTITION_COLUMN, Parts, append_partition_key
from hourlake.operators.versions import required_order_columns, newest, with_hour
from hourlake.schemas import KEY_COLUMNS, LOADED_AT, PRECIPITATION, TEMPERATURE
from hourlake.sources.layouts import (
    RESPONSES,
    UNDATED,
    TableLayout,
    date_of_instant,
    date_of_label,
    strip_bucket_suffix,
    partition_for_key,
)
from hourlake.sources.tables import Table
from hourlake.streaming.batches import Batch, StreamConfig

DAILY_EXTREMES_LAYOUT = TableLayout(
    schemas.DAILY_EXTREMES, lambda: col(weather.LOCAL_DATE)
)
BAND_CHANGES_LAYOUT = TableLayout(schemas.BAND_CHANGES, date_of_label)
RECOVERIES_LAYOUT = TableLayout(
    schemas.RECOVERIES, partial(date_of_instant, "failed_at"), spread_by="location_id"
)


def daily_summary_stream(
    raw: DataFrame, daily: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain each city's daily extremes. A revision supersedes its hour's earlier values."""

    def deduplicate_hours(df: DataFrame) -> DataFrame:
        columns = [*KEY_COLUMNS, *required_order_columns([PRECIPITATION])]
        latest_df = with_hour(newest(df, columns))
        return latest_df.select(
            *append_partition_key(df, columns), weather.local_date()
        )

    return _maintain_view(
        raw, daily, schedule, deduplicate_hours, weather.daily_extremes
    )


def band_change_stream(
    raw: DataFrame, feed: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain a feed of the loads that changed an hour's band, correcting it for late loads."""
    # A batch's scan is planned before foreachBatch runs, so columns must be pruned on the stream.
    pruned_df = raw.select(*KEY_COLUMNS, LOADED_AT, TEMPERATURE)
    return _maintain_view(
        pruned_df, feed, schedule, revisions.loads, revisions.band_changes
    )


def _open_history_table(
    view: Table, reduced_df: DataFrame, day_expr: Callable[[], Column]
) -> Table:
    schema = schemas.build_schema(
        {field.name: field.dataType for field in reduced_df.schema}
    )
    layout = TableLayout(schema, day_expr, spread_by=view.layout.spread_by)
    return Table(view.spark, f"{view.location}/history", layout, buckets=view.buckets())


def _maintain_view(
    stream: DataFrame,
    view: Table,
    schedule: StreamConfig,
    reduce_batch: Callable[[DataFrame], DataFrame],
    compute_view: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Incrementally maintain ``view`` as the result of ``compute_view`` over all rows so far.

    Each view row must depend only on the rows of one city and day. A batch replayed after a
    restart may already be in the history table, in which case only the view is refreshed.
    """
    view.ensure()

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(view):
            return
        batch_plan = Parts.of(batch.rows, partition_for_key(view.buckets()))
        reduced_df = reduce_batch(batch_plan.deal(batch.rows))
        history = _open_history_table(
            view, reduced_df.drop(PARTITION_COLUMN), view.layout.day
        )
        history.ensure()
        batch.add_to(history, reduced_df, batch_plan)
        history_plan = history.parts(batch_plan.folders)
        recomputed_df = compute_view(
            history_plan.deal(history.read(batch_plan.folders))
        )
        view.replace_days(
            batch_plan.folders, recomputed_df, notes=batch.receipt, parts=history_plan
        )

    return schedule.start(stream, process_batch)


def recovery_stream(
    responses: DataFrame, failures: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Match each failed request to its location's next successful response within a day."""
    failures.ensure()

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(failures):
            return
        attempts_df = service.get_request_attempts(batch.rows)
        history = _open_history_table(failures, attempts_df, RESPONSES.day)
        batch.add_to(history, attempts_df)
        # A success can resolve the previous day's failures, and a failure can recover the next day.
        partitions = _expand_partitions(history.days_of(attempts_df), -1)
        recoveries_df = service.find_recoveries(
            history.read(_expand_partitions(partitions, 1))
        )
        recomputed_df = recoveries_df.where(failures.folder_name().isin(partitions))
        failures.replace_days(partitions, recomputed_df, notes=batch.receipt)

    return schedule.start(responses, process_batch)


def _expand_partitions(partitions: Sequence[str], offset_days: int) -> list[str]:
    """Return ``partitions``, the same buckets ``offset_days`` away, and the undated partition."""
    expanded = {*partitions, UNDATED}
    for name in expanded - {UNDATED}:
        ordinal = (
            date.fromisoformat(strip_bucket_suffix(name)).toordinal() + offset_days
        )
        if 1 <= ordinal <= date.max.toordinal():
            expanded.add(
                name.replace(strip_bucket_suffix(name), str(date.fromordinal(ordinal)))
            )
    return sorted(expanded)
