"""Read-only access to job inputs."""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hourlake.sources.layouts import TableLayout
from hourlake.sources.splits import read_with_small_splits
from hourlake.sources.tables import Table

CATALOG_PREFIX = "table:"


def read_rows(
    spark: SparkSession,
    source: str,
    schema: StructType,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the ``schema`` columns from ``table:<catalog name>``, a stored table or plain Parquet.

    The date range only prunes a stored table's partitions; callers must still filter the rows.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif (table := Table(spark, source, TableLayout(schema))).exists():
        df = table.read(table.days(start_date, end_date))
    else:
        df = read_with_small_splits(
            spark, lambda session: session.read.schema(schema).parquet(source)
        )
    return df.select(*schema.names)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read newline-delimited JSON files as one (``file``, ``line_text``) row per line."""
    return reader.text(path, lineSep="\n").select(
        _file_path_column(), col("value").alias("line_text")
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files containing a single JSON array as one (``file``, ``file_text``) row per file."""
    return spark.read.text(path, wholetext=True).select(
        _file_path_column(), col("value").alias("file_text")
    )


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")
