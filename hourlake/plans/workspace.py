"""Scratch workspace for the tables that a plan writes."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators.curation import with_temperature_band
from hourlake.schemas import CURATED_WITHOUT_BAND
from hourlake.session import new_scratch_path, stored
from hourlake.sources import layouts
from hourlake.sources.dataset import ParquetDataset
from hourlake.sources.layouts import TableLayout
from hourlake.sources.tables import Table

log = logging.getLogger(__name__)

# Default current time for plans, fixed so that their results are reproducible.
AS_OF = datetime(2024, 1, 15, 12, tzinfo=UTC)


class PlanWorkspace:
    """A unique directory under ``spark.checkpoint.dir`` and a unique namespace for one plan run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark)
        self.namespace = f"hourlake_{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: TableLayout, in_catalog: bool = False) -> Table:
        """Return a handle to a workspace table, which may not exist yet."""
        qualified_name = f"{self.namespace}.{name}" if in_catalog else None
        return Table(self.spark, self.path(name), layout, qualified_name)

    def raw(
        self, dataset: ParquetDataset | None = None, in_catalog: bool = False
    ) -> Table:
        """Return the raw table, seeded from ``dataset`` without copying, or not yet created if none is given."""
        table = self.table("raw_weather", layouts.RAW, in_catalog)
        if dataset:
            table.attach(dataset.path("raw_weather"))
        return table

    def curated(self, dataset: ParquetDataset) -> Table:
        """Return the curated table, seeded with the dataset's curated rows and their temperature bands."""
        table = self.table("curated_weather", layouts.CURATED)
        table.replace(with_temperature_band(dataset.curated))
        return table

    def unbanded(self, dataset: ParquetDataset) -> Table:
        """Return the curated table backed by the dataset's export; it has no band column until replaced."""
        self.table("curated_weather", TableLayout(CURATED_WITHOUT_BAND)).attach(
            dataset.path("curated_prior")
        )
        return self.table("curated_weather", layouts.CURATED, in_catalog=True)

    def snapshot(self) -> Table:
        """Return a handle to the JSON snapshot table."""
        return self.table("snapshot", layouts.SNAPSHOT)

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        return stored(df, self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a side output as JSON for manual inspection and log its path."""
        df.write.json(self.path(name))
        log.info("%s are listed in %s", name.replace("_", " "), self.path(name))
