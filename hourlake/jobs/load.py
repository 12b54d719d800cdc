"""Load rows and newline-delimited JSON into the raw table, in append or truncate mode."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from hourlake.defaults import APPEND, TRUNCATE
from hourlake.operators import records
from hourlake.operators.sequences import Sequences, running_max, total
from hourlake.session import checkpoint, repartition_if_small, stored
from hourlake.sources import catalog, layouts, targets
from hourlake.sources.tables import Notes, Table

log = logging.getLogger(__name__)

# Batch statuses, in order of precedence.
EMPTY = "empty"
BAD_MODE = "bad_mode"
REJECTED = "rejected"
REPLACED, APPENDED = "replaced", "appended"

_QUARANTINE = "quarantined_lines"
_QUARANTINE_SCHEMA = (
    "file string, batch_id bigint, line_no bigint, "
    "reason string, column_name string, line_text string"
)


@dataclass(frozen=True)
class LoadResult:
    """The number of rows loaded and the table's row count after the load."""

    rows_loaded: int
    table_rows: int


def _build_load_result(rows_loaded: int, raw: Table) -> LoadResult:
    table_rows = raw.count()
    log.info("loaded %d rows; %s holds %d", rows_loaded, raw.location, table_rows)
    return LoadResult(rows_loaded, table_rows)


def load_rows(rows: DataFrame, raw: Table, mode: str = APPEND) -> LoadResult:
    """Append ``rows`` to the table or overwrite it, creating the table if it does not exist.

    An empty batch is a no-op, even in truncate mode.
    """
    count = (
        raw.replace(rows, unless_empty=True)
        if _is_truncate_mode(mode)
        else raw.append(rows)
    )
    return _build_load_result(count, raw)


def load_catalog_table(
    rows: DataFrame, table_name: str, mode: str = APPEND
) -> LoadResult:
    """Load ``rows`` into a regular catalog table, as ``load_rows`` does for a ``Table``.

    Raises ``IncompatibleTargetError`` if the target is a view, does not exist or has different
    column types.
    """
    count = targets.insert(rows, table_name, layouts.RAW, _is_truncate_mode(mode))
    table_rows = rows.sparkSession.table(catalog.identifier(table_name)).count()
    log.info("loaded %d rows; %s holds %d", count, table_name, table_rows)
    return LoadResult(count, table_rows)


def _is_truncate_mode(mode: str) -> bool:
    if mode not in (APPEND, TRUNCATE):
        raise ValueError(f"the mode must be {APPEND} or {TRUNCATE}, not {mode!r}")
    return mode == TRUNCATE


def load_batch(lines: DataFrame, raw: Table, mode: str = APPEND) -> LoadResult:
    """Load JSON lines as one batch. Any invalid line fails it and leaves the table unchanged."""
    return load_rows(records.rows_or_fail(records.parse_lines(lines)), raw, mode)


def append_lines(lines: DataFrame, raw: Table, notes: Notes = None) -> int:
    """Append every valid ``line_text`` and quarantine the invalid ones, in a single write."""
    parsed = records.parse_lines(lines)
    parsed = checkpoint(
        parsed.withColumn("line_text", when(col("record").isNull(), col("line_text")))
    )
    rejected = records.rejected_lines(parsed)
    return raw.append(
        records.valid_rows(parsed), logs={_QUARANTINE: rejected}, notes=notes
    )


def load_lines(lines: DataFrame, raw: Table) -> LoadResult:
    """Validate and load each line independently of its batch, and return the row counts."""
    return _build_load_result(append_lines(lines, raw), raw)


def quarantined_lines(raw: Table) -> DataFrame:
    """Return all quarantined lines with their source (file, or batch and line) and reason."""
    return raw.log(_QUARANTINE, _QUARANTINE_SCHEMA)


def classify_batches(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each batch's records and assign its ``status``. Any invalid record rejects it."""
    counts = (
        records.parse_lines(repartition_if_small(lines, "batch_id", "line_no"))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_records"),
            count_if(isnull("record")).alias("n_invalid"),
        )
    )
    mode = coalesce("modo", lit(APPEND))
    status = (
        when(col("n_records") == 0, EMPTY)
        .when(~mode.isin(APPEND, TRUNCATE), BAD_MODE)
        .when(col("n_invalid") > 0, REJECTED)
        .when(mode == TRUNCATE, REPLACED)
        .otherwise(APPENDED)
    )
    rows_loaded = when(
        col("status").isin(REPLACED, APPENDED), col("n_records")
    ).otherwise(0)
    return (
        batches.join(counts, "batch_id", "left")
        .fillna(0, ["n_records", "n_invalid"])
        .withColumn("status", status)
        .withColumn("rows_loaded", rows_loaded)
        .drop("modo")
    )


def load_batches(batches: DataFrame, lines: DataFrame, raw: Table) -> LoadResult:
    """Load the batches with the same result as applying them in submission order.

    The last accepted truncate would overwrite everything before it, so only that batch and later
    ones are loaded, in a single write instead of one per batch.
    """
    sort_key = struct(unix_micros("submitted_at").alias("micros"), "batch_id")
    classified = stored(classify_batches(batches, lines).withColumn("turn", sort_key))
    last_truncation, rejected_count = classified.agg(
        F.max(when(col("status") == REPLACED, col("turn"))),
        count_if(col("status").isin(BAD_MODE, REJECTED)),
    ).first()
    if rejected_count:
        log.warning(
            "%d batches were refused for an invalid record or an unknown mode",
            rejected_count,
        )

    batches_to_load = classified.where(col("rows_loaded") > 0)
    if last_truncation:
        lower_bound = struct(*(lit(value).cast("long") for value in last_truncation))
        batches_to_load = batches_to_load.where(col("turn") >= lower_bound)
    mode = TRUNCATE if last_truncation else APPEND
    result = load_batch(lines.join(batches_to_load, "batch_id", "left_semi"), raw, mode)
    if not result.rows_loaded:
        raw.ensure()
    return result


def build_batch_report(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each batch's status and the row count after it, assuming an initially empty table."""
    rows_loaded = col("rows_loaded")
    cumulative_rows = col("ever_loaded")
    return (
        Sequences.of(classify_batches(batches, lines), [], ["submitted_at", "batch_id"])
        .scan(ever_loaded=total(rows_loaded))
        .scan(
            wiped=running_max(
                when(col("status") == REPLACED, cumulative_rows - rows_loaded)
            )
        )
        .rows()
        .withColumn("table_rows", cumulative_rows - coalesce("wiped", lit(0)))
        .select(
            "batch_id", "n_records", "n_invalid", "status", "rows_loaded", "table_rows"
        )
    )
