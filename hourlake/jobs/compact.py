"""Compact the raw table, which grows with every run."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hourlake import schemas
from hourlake.functions.labels import label_day
from hourlake.operators.parts import PARTITION_COLUMN, Parts, append_partition_key
from hourlake.operators.sequences import Sequences, lag_value
from hourlake.operators.versions import VERSION_ORDER, newest_first
from hourlake.schemas import KEY_COLUMNS, HOUR_LABEL, RAW_COLUMNS
from hourlake.session import new_scratch_path
from hourlake.sources import files
from hourlake.sources.layouts import partition_for_key
from hourlake.sources.splits import read_with_small_splits
from hourlake.sources.tables import Table

log = logging.getLogger(__name__)

_ARCHIVE = "archive"


def flag_redundant_rows(raw: DataFrame, keep_versions_from: date) -> DataFrame:
    """Flag as ``surplus`` all duplicates, and superseded versions of hours before the cutoff."""
    version = struct(*VERSION_ORDER)
    newer_version = col("newer")
    is_before_cutoff = col(HOUR_LABEL) < keep_versions_from.isoformat()
    is_redundant = newer_version.isNotNull() & (
        is_before_cutoff | (newer_version == version)
    )
    versions = Sequences.of(raw, append_partition_key(raw, KEY_COLUMNS), newest_first())
    with_newer_version = versions.scan(newer=lag_value(version)).rows()
    return with_newer_version.select(
        *append_partition_key(raw, RAW_COLUMNS), is_redundant.alias("surplus")
    )


def compact(
    raw: Table,
    keep_versions_from: date,
    first_day: date | None = None,
    last_day: date | None = None,
) -> int:
    """Move redundant rows to the table's archive and return the number archived.

    The latest row for each key is preserved. The compacted table and the archive are committed
    atomically, so after an interruption each row is in exactly one of them. Pass a date range to
    avoid rewriting the full history during routine compaction.
    """
    raw = raw.pinned()
    days = raw.days(first_day, last_day)
    rows = raw.read(days)
    # Attached rows aren't partitioned by day, so the date range must also be applied per row.
    day = label_day(col(HOUR_LABEL))
    in_range = (day >= str(first_day or "")) & (
        day <= str(last_day) if last_day else lit(True)
    )
    partitions = Parts.of(rows.where(in_range), partition_for_key(raw.buckets()))
    flagged_rows = _stage_rows(
        flag_redundant_rows(partitions.deal(rows.where(in_range)), keep_versions_from)
    )
    redundant_rows = flagged_rows.where("surplus").drop("surplus", PARTITION_COLUMN)
    archived_count = redundant_rows.count()
    if not archived_count:
        return 0
    retained_rows = flagged_rows.where(~col("surplus")).drop("surplus")
    out_of_range_rows = rows.where(~in_range.eqNullSafe(True))
    if PARTITION_COLUMN in retained_rows.columns:
        out_of_range_rows = out_of_range_rows.withColumn(
            PARTITION_COLUMN, F.hash(raw.folder_name())
        ).hint("rebalance", PARTITION_COLUMN)
    raw.replace_days(
        days,
        retained_rows.unionByName(out_of_range_rows),
        logs={_ARCHIVE: redundant_rows},
    )
    log.info("archived %d rows of %s", archived_count, raw.location)
    return archived_count


def _stage_rows(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet. Each task writes one file, keeping partitions together."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return read_with_small_splits(
        df.sparkSession,
        lambda spark: spark.read.schema(df.schema).parquet(files.escape_glob(path)),
    )


def read_archived_rows(raw: Table) -> DataFrame:
    """Read all rows archived by compaction."""
    return raw.log(_ARCHIVE, schemas.RAW)
