"""Write the latest version of each city-hour, with its temperature band, to the curated table."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourlake import defaults
from hourlake.functions import clock
from hourlake.operators.curation import filter_date_range, curate, on_day
from hourlake.operators.merge import UpdateRule
from hourlake.operators.parts import Parts
from hourlake.schemas import KEY_COLUMNS, LOADED_AT
from hourlake.sources.tables import MergeCounts, Notes, Table

log = logging.getLogger(__name__)

# Metadata key on the curated table for the latest load timestamp merged so far.
WATERMARK = "watermark"


def curate_today(
    raw: DataFrame, now: datetime | None = None, zone: str = defaults.ZONE
) -> DataFrame:
    """Return the curated rows for the current date in ``zone``, including forecasts."""
    now = clock.resolve_now(now)
    return curate(on_day(raw, clock.today(now, zone)), now)


def rebuild(
    raw: DataFrame,
    curated: Table,
    now: datetime | None = None,
    zone: str = defaults.ZONE,
) -> int:
    """Create or replace the curated table with today's rows, and return the row count.

    Earlier days are dropped. If there are no rows for today, the table is empty but readable.
    """
    row_count = curated.replace(curate_today(raw, now, zone))
    log.info("rebuilt %s with %d rows", curated.location, row_count)
    return row_count


def merge_rows(
    raw: DataFrame,
    curated: Table,
    now: datetime | None = None,
    update_if: UpdateRule | None = None,
    notes: Notes = None,
    days: list[str] | None = None,
) -> MergeCounts:
    """Curate and upsert all the given raw rows, targeting the ``days`` partitions if provided."""
    partitions = Parts.of(raw, curated.folder_name())
    days = partitions.folders if days is None else days
    partitions = partitions.including(curated.parts(days))
    counts = curated.merge(
        curate(partitions.deal(raw), now),
        KEY_COLUMNS,
        update_if,
        notes,
        days,
        partitions,
    )
    log.info(
        "%s: %d rows inserted, %d updated",
        curated.location,
        counts.inserted,
        counts.updated,
    )
    return counts


def merge_today(
    raw: DataFrame,
    curated: Table,
    now: datetime | None = None,
    zone: str = defaults.ZONE,
) -> MergeCounts:
    """Upsert today's rows into the curated table, preserving history. The table must exist.

    The raw table is the source of truth: it overwrites a matched row even if that row looks newer.
    """
    now = clock.resolve_now(now)
    return merge_rows(on_day(raw, clock.today(now, zone)), curated, now)


def backfill(
    raw: DataFrame,
    curated: Table,
    now: datetime | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> MergeCounts:
    """Upsert a date range (all dates by default) to pick up late-arriving revisions."""
    return merge_rows(filter_date_range(raw, first_day, last_day), curated, now)


def merge_since_watermark(
    raw: DataFrame | Table, curated: Table, now: datetime | None = None
) -> MergeCounts:
    """Incrementally upsert the rows loaded after the watermark, for any day.

    A row only replaces an older one. The new watermark is committed atomically with the rows, so
    it never gets ahead of the data. If ``raw`` is a ``Table``, only the commits since the last
    incremental merge are read.
    """
    notes = {}
    if isinstance(raw, Table):
        raw, source_version_key = raw.pinned(), f"merged from {raw.location}"
        notes[source_version_key] = raw.publication()
        raw = raw.read_after(curated.note(source_version_key, 0))
    watermark = curated.note(WATERMARK)
    loaded_at = col(LOADED_AT)
    new_rows = raw.where(
        loaded_at.isNotNull() if watermark is None else loaded_at > watermark
    )
    latest_load_by_day = dict(
        new_rows.groupBy(curated.folder_name()).agg(F.max(loaded_at)).collect()
    )
    if latest_load_by_day:
        notes[WATERMARK] = max(latest_load_by_day.values())
    return merge_rows(
        new_rows, curated, now, _is_newer_load, notes, list(latest_load_by_day)
    )


def _is_newer_load(old: Column, new: Column) -> Column:
    return old[LOADED_AT].isNull() | (old[LOADED_AT] < new[LOADED_AT])
