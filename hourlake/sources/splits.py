"""Read weather tables in input splits small enough for a task to sort in memory.

Parquet compresses an hourly row to about six bytes, which expand to about 200 in a sort. Spark
sizes splits by bytes on disk, so its default of 128 MB would give one task several gigabytes.
"""

import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 8 << 20

# Approximate maximum number of small files per split, matching Spark's defaults.
_FILES_PER_SPLIT = 32


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with splits capped at ``SPLIT_BYTES`` and return a DataFrame bound to ``spark``.

    Spark takes the split size from the session that opened the files. They are opened in a cloned
    session with otherwise identical settings, so the caller's session and scans are unaffected.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // _FILES_PER_SPLIT,
    }
    overrides = {
        key: str(min(limit, _parse_byte_size(spark.conf.get(key))))
        for key, limit in limits.items()
    }
    read_session = _clone_session(
        spark, frozenset((spark.conf.getAll | overrides).items())
    )
    view = f"hourlake_{uuid.uuid4().hex}"
    read(read_session).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    new_session = spark.newSession()
    for key, value in settings - new_session.conf.getAll.items():
        # Static configs cannot be set at runtime, but they already apply application-wide.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``16m`` or ``134217728b``, into a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )
