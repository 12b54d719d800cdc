"""Load data into standard catalog tables created outside this project."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourlake.session import stored
from hourlake.sources import catalog
from hourlake.sources.catalog import IncompatibleTargetError
from hourlake.sources.layouts import TableLayout
from hourlake.sources.tables import Logs, Notes, Table

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def insert(
    rows: DataFrame, name: str, layout: TableLayout, truncate: bool = False
) -> int:
    """Append ``rows`` to the table ``name``, or overwrite it, and return the number written.

    The table must have the layout's columns and types, in any order. Its schema is preserved, and
    extra columns are set to null. All rows are validated and materialized before the write, so an
    invalid row leaves the table intact. Empty input is a no-op, even when truncating.
    """
    spark = rows.sparkSession
    quoted_name = catalog.identifier(name)
    if not catalog.is_table(spark, name):
        raise IncompatibleTargetError(f"{name} is not a table")
    target_schema = spark.table(quoted_name).schema
    if mismatch := layout.mismatch(target_schema):
        raise IncompatibleTargetError(f"in {name}, {mismatch}")
    staged_df = stored(layout.checked(rows).select(*layout.schema.names))
    count = staged_df.count()
    if count:
        source_columns = set(layout.schema.names)
        projection = (
            col(c) if c.lower() in source_columns else lit(None).alias(c)
            for c in target_schema.names
        )
        previous_mode = spark.conf.get(_OVERWRITE_MODE_KEY)
        # Dynamic partition overwrite would keep the partitions that receive no new rows.
        spark.conf.set(_OVERWRITE_MODE_KEY, "static")
        try:
            staged_df.select(*projection).write.insertInto(
                quoted_name, overwrite=truncate
            )
        finally:
            spark.conf.set(_OVERWRITE_MODE_KEY, previous_mode)
    return count


class CatalogTable(Table):
    """A standard catalog table used as a load target. ``location`` holds only logs and notes.

    They are committed separately, after the data, so a job that fails between the two steps loads
    its rows again on restart (at-least-once).
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout, name: str
    ):
        super().__init__(spark, location, layout)
        self.target = name
        if mismatch := layout.mismatch(spark.table(catalog.identifier(name)).schema):
            raise IncompatibleTargetError(f"in {name}, {mismatch}")

    def exists(self) -> bool:
        return True

    def read(self, days: Iterable | None = None) -> DataFrame:
        return self.spark.table(catalog.identifier(self.target)).select(
            *self.layout.schema.names
        )

    def count(self) -> int:
        return self.read().count()

    def append(self, rows: DataFrame, logs: Logs = None, notes: Notes = None) -> int:
        return self._insert(rows, False, logs, notes)

    def replace(
        self,
        rows: DataFrame,
        logs: Logs = None,
        notes: Notes = None,
        unless_empty: bool = False,
    ) -> int:
        return self._insert(rows, True, logs, notes) if unless_empty else self._refuse()

    def _insert(self, rows: DataFrame, truncate: bool, logs: Logs, notes: Notes) -> int:
        version = self._current()
        count = insert(rows, self.target, self.layout, truncate)
        if logs or notes:
            self._publish(version, logs, notes)
        return count

    def _refuse(self, *args: object, **kwargs: object) -> int:
        raise IncompatibleTargetError(
            f"{self.target} is an ordinary table, which can only be loaded"
        )

    attach = merge = replace_days = days = parts = _refuse


def open_table(
    spark: SparkSession, location: str, layout: TableLayout, name: str | None
) -> Table:
    """Open the standard catalog table ``name`` if any, else the versioned table at ``location``."""
    table_class = CatalogTable if name and catalog.is_table(spark, name) else Table
    return table_class(spark, location, layout, name)
