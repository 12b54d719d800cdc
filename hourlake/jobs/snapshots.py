"""Save a JSON snapshot of a batch before a load, and restore from snapshots after a failure."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from hourlake.operators.records import parse_arrays
from hourlake.schemas import CITY, LOADED_AT
from hourlake.session import checkpoint
from hourlake.sources.tables import Table

# Maximum number of load hashes (8 bytes each) to broadcast during a restore.
MAX_BROADCAST_LOADS = 2_000_000


@dataclass(frozen=True)
class RestoreResult:
    """The rows that were ``recovered``, and any files ``skipped`` as incomplete or invalid."""

    rows_recovered: int
    recovered: DataFrame
    skipped: DataFrame | None = None


def save_snapshot(rows: DataFrame, snapshot: Table) -> int:
    """Overwrite the snapshot with ``rows``. An empty batch or a failure leaves it unchanged."""
    return snapshot.replace(rows, unless_empty=True)


def restore_rows(saved: DataFrame, raw: Table) -> RestoreResult:
    """Append the distinct ``saved`` rows that are missing from the raw table.

    Rows are compared on all columns, so the restore is idempotent. Only the days covered by
    ``saved`` are read from the table.
    """
    raw = raw.pinned()
    raw.ensure()
    existing = _filter_to_saved_loads(raw.read(raw.days_of(saved)), saved).distinct()
    recovered = checkpoint(saved.distinct().subtract(existing))
    return RestoreResult(raw.append(recovered), recovered)


def restore(files: DataFrame, raw: Table) -> RestoreResult:
    """Restore from files whose ``file_text`` is a single JSON array of records."""
    parsed = checkpoint(parse_arrays(files))
    skipped = parsed.where(col("records").isNull()).drop("records")
    return replace(restore_rows(parsed.select(inline("records")), raw), skipped=skipped)


def _filter_to_saved_loads(rows: DataFrame, saved: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to the load hashes in ``saved``, if those fit in the broadcast limit."""
    load_hash = xxhash64(CITY, LOADED_AT)
    saved_hashes = checkpoint(saved.select(load_hash.alias("load")).distinct())
    if saved_hashes.count() > MAX_BROADCAST_LOADS:
        return rows
    return rows.join(broadcast(saved_hashes), load_hash == col("load"), "left_semi")
