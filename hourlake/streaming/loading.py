"""Streaming jobs that load the raw and curated tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.jobs.curate import merge_rows
from hourlake.jobs.ingest import load_responses
from hourlake.jobs.load import append_lines
from hourlake.operators import payloads
from hourlake.operators.versions import VERSION_ORDER
from hourlake.session import checkpoint
from hourlake.sources import layouts
from hourlake.sources.tables import Table
from hourlake.streaming.batches import Batch, StreamConfig

_SEEN_RESPONSES_LAYOUT = layouts.TableLayout(
    StructType([schemas.RESPONSES["response_id"], schemas.RESPONSES["fetched_at"]]),
    layouts.RESPONSES.day,
)


def ingest_stream(
    responses: DataFrame, locations: DataFrame, raw: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Append each valid response's rows to ``raw`` once, and quarantine the other responses.

    A duplicate can arrive at any time, so the seen IDs can never expire. They are stored in a
    table partitioned by day rather than in Spark's state store: a duplicate has the same timestamp
    as its original, so a batch only reads the IDs for its own days.
    """
    seen_ids = Table(
        raw.spark, f"{raw.location}/seen_responses", _SEEN_RESPONSES_LAYOUT
    )
    raw.ensure()
    seen_ids.ensure()

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(seen_ids):
            return
        seen_df = seen_ids.read(seen_ids.days_of(batch.rows))
        unseen_df = batch.rows.join(seen_df, "response_id", "left_anti")
        enriched_df = checkpoint(payloads.answers(unseen_df, locations))
        if batch.is_new_to(raw):
            load_responses(enriched_df, raw, notes=batch.receipt)
        batch.add_to(seen_ids, enriched_df.select(*_SEEN_RESPONSES_LAYOUT.schema.names))

    return schedule.start(responses, process_batch)


def load_stream(lines: DataFrame, raw: Table, schedule: StreamConfig) -> StreamingQuery:
    """Append each valid JSON line to ``raw`` once. Quarantine invalid lines, not whole files."""
    raw.ensure()

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(raw):
            append_lines(batch.rows, raw, batch.receipt)

    return schedule.start(lines, process_batch)


def merge_stream(
    raw: DataFrame, curated: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the latest row for each city-hour into ``curated``, regardless of arrival order."""
    curated.ensure()

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(curated):
            merge_rows(batch.rows, curated, update_if=_is_newer, notes=batch.receipt)

    return schedule.start(raw, process_batch)


def _is_newer(old: Column, new: Column) -> Column:
    old_version, new_version = (
        struct(*(row[c] for c in VERSION_ORDER)) for row in (old, new)
    )
    return new_version > old_version
