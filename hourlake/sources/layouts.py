"""Schemas and date partitioning for each kind of stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.functions import clock
from hourlake.functions.labels import label_day
from hourlake.schemas import CITY, KEY_COLUMNS, HOUR_LABEL, LABEL_DATE

# The default partition for rows without a partition date. Every read includes it.
UNDATED = "undated"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, non-nullable columns and partition date expression.

    A bucketed table splits each date partition by the hash of the ``spread_by`` column.
    """

    schema: StructType
    day: Callable[[], Column] | None = None
    required: Sequence[str] = ()
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    spread_by: str = CITY

    def folder_name(self, num_buckets: int = 1) -> Column:
        """Return a row's partition name, e.g. ``2024-01-15``, or ``2024-01-15_3`` for bucket 3."""
        if not self.day:
            return lit(UNDATED)
        partition_name = self.day().cast("string")
        if num_buckets > 1:
            bucket = pmod(xxhash64(self.spread_by), lit(num_buckets))
            partition_name = concat(partition_name, lit("_"), bucket.cast("string"))
        return coalesce(partition_name, lit(UNDATED))

    def mismatch(self, schema: StructType) -> str | None:
        """Describe the first missing column or type mismatch in ``schema``, or return None."""
        actual_types = {
            column.name.lower(): column.dataType.simpleString() for column in schema
        }
        for column in self.schema:
            if actual_types.get(column.name) != (
                expected := column.dataType.simpleString()
            ):
                return f"{column.name} is {actual_types.get(column.name, 'missing')}, not {expected}"
        return None

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate the schema eagerly and add runtime not-null checks on the required columns."""
        if mismatch := self.mismatch(df.schema):
            raise TypeError(mismatch)
        return df.withColumns(
            {
                name: coalesce(
                    col(name), raise_error(f"the required column {name} is null")
                )
                for name in self.required
            }
        )


def strip_bucket_suffix(partition_name: str) -> str:
    """Return the partition name without its bucket suffix."""
    return partition_name.partition("_")[0]


def date_of_label() -> Column:
    """Return the hour label's date. It derives from the key, so a merge can prune partitions.

    Invalid dates become null, which keeps arbitrary text out of partition paths.
    """
    day = label_day(col(HOUR_LABEL))
    return when(clock.parse_date_strict(day).isNotNull(), day)


def partition_for_key(num_buckets: int) -> Column:
    """Return the partition name for a city-hour key in a table partitioned by label date."""
    return CURATED.folder_name(num_buckets)


def date_of_instant(column: str) -> Column:
    """Return the UTC date of a timestamp column, or null if its year is outside 1 to 9999."""
    day = clock.utc_date(col(column))
    return when(year(day).between(1, 9999), day)


def _raw_partition_date() -> Column:
    """Return the hour label's date, or null if the date column conflicts with it.

    Conflicting rows go to the undated partition, so a filter on either column still finds them.
    """
    day = label_day(col(HOUR_LABEL))
    return when(coalesce(col(LABEL_DATE), day) == day, date_of_label())


RAW = TableLayout(schemas.RAW, _raw_partition_date, KEY_COLUMNS)
CURATED = TableLayout(schemas.CURATED, date_of_label, KEY_COLUMNS)
RESPONSES = TableLayout(
    schemas.RESPONSES,
    partial(date_of_instant, "fetched_at"),
    ["response_id", "run_id", "location_id", "fetched_at"],
    spread_by="location_id",
)

# JSON Lines in UTF-8, with explicit nulls and unescaped accented characters.
SNAPSHOT = TableLayout(
    schemas.RAW, format="json", options={"ignoreNullFields": "false"}
)
