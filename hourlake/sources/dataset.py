"""Read a directory of Parquet exports, one per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourlake import schemas
from hourlake.sources.splits import read_with_small_splits


@dataclass(frozen=True)
class ParquetDataset:
    """Reads ``<folder>/<table>.parquet`` with an explicit schema instead of schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_hourly(self, table: str, schema: StructType) -> DataFrame:
        path = self.path(table)
        return read_with_small_splits(
            self.spark, lambda spark: spark.read.schema(schema).parquet(path)
        )

    @property
    def locations(self) -> DataFrame:
        """The locations to fetch weather data for."""
        return self._read("locations", schemas.LOCATIONS)

    @property
    def responses(self) -> DataFrame:
        """API requests and their responses. May contain duplicate deliveries."""
        return self._read("api_responses", schemas.RESPONSES)

    @property
    def raw(self) -> DataFrame:
        """The raw table: one row per city, hour and load."""
        return self._read_hourly("raw_weather", schemas.RAW)

    @property
    def spring(self) -> DataFrame:
        """Raw rows from an earlier season, stored separately from the raw table."""
        return self._read_hourly("raw_spring", schemas.RAW)

    @property
    def curated(self) -> DataFrame:
        """The curated table from previous runs, exported without the temperature band column."""
        return self._read_hourly("curated_prior", schemas.CURATED_WITHOUT_BAND)

    @property
    def batches(self) -> DataFrame:
        """Load batches, one per loader invocation."""
        return self._read("load_batches", schemas.LOAD_BATCHES)

    @property
    def lines(self) -> DataFrame:
        """The JSON lines of each load batch."""
        return self._read("load_lines", schemas.LOAD_LINES)

    @property
    def snapshot_files(self) -> DataFrame:
        """JSON array snapshots that previous runs saved just before loading."""
        return self._read("snapshot_files", schemas.SNAPSHOT_FILES)

    @property
    def elapsed_runs(self) -> DataFrame:
        """Runs of the task that computes the time elapsed since a date."""
        return self._read("elapsed_runs", schemas.ELAPSED_RUNS)
