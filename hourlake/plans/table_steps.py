"""Plans that run each table operation in isolation to smoke-test a cluster's storage and catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hourlake import schemas
from hourlake.defaults import APPEND, TRUNCATE
from hourlake.jobs import load
from hourlake.jobs.snapshots import save_snapshot
from hourlake.operators.curation import with_temperature_band
from hourlake.plans.ingestion_steps import observation_projection
from hourlake.plans.workspace import PlanWorkspace
from hourlake.session import stored
from hourlake.sources import catalog
from hourlake.sources.dataset import ParquetDataset


def ensure_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun namespace creation with the raw table present and return its unchanged row counts per city."""
    workspace = PlanWorkspace(spark)
    raw_table = workspace.raw(ParquetDataset(spark, data_dir), in_catalog=True)
    catalog.ensure_namespace(spark, workspace.namespace, workspace.folder)
    return (
        spark.table(raw_table.name)
        .groupBy(schemas.CITY)
        .agg(count("*").alias("n_rows"))
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table, append valid response rows, rerun the idempotent create and return the table."""
    raw_table = PlanWorkspace(spark).raw(in_catalog=True)
    raw_table.ensure()
    raw_table.append(observation_projection(spark, data_dir))
    raw_table.ensure()
    return raw_table.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 14 raw columns using the table's qualified name."""
    raw_table = PlanWorkspace(spark).raw(
        ParquetDataset(spark, data_dir), in_catalog=True
    )
    return spark.table(raw_table.name).select(*schemas.RAW_COLUMNS)


def json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid response rows to a JSON snapshot and read them back."""
    observations_df = observation_projection(spark, data_dir)
    snapshot = PlanWorkspace(spark).snapshot()
    return (
        snapshot.read() if save_snapshot(observations_df, snapshot) else observations_df
    )


def schema_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new raw table loaded with the batches whose JSON lines all pass schema validation."""
    raw_table = PlanWorkspace(spark).raw()
    raw_table.ensure()
    load.load_batch(
        _filter_lines_by_batch(ParquetDataset(spark, data_dir), col("n_invalid") == 0),
        raw_table,
    )
    return raw_table.read()


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid response rows to the raw table and return it."""
    return _load_and_read_raw(spark, data_dir, APPEND)


def truncate_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with valid response rows and return it."""
    return _load_and_read_raw(spark, data_dir, TRUNCATE)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count after ``append_sink``; Spark reads it from the file footers."""
    return append_sink(spark, data_dir).agg(count("*").alias("table_rows"))


def empty_batch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only empty batches in truncate mode and return the raw table's unchanged row count."""
    dataset = ParquetDataset(spark, data_dir)
    raw_table = PlanWorkspace(spark).raw(dataset)
    load.load_batch(
        _filter_lines_by_batch(dataset, col("status") == load.EMPTY),
        raw_table,
        TRUNCATE,
    )
    return raw_table.read().agg(count("*").alias("table_rows"))


def replace_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the curated export with a query over itself that adds the band column, and return it."""
    curated_table = PlanWorkspace(spark).unbanded(ParquetDataset(spark, data_dir))
    curated_table.replace(with_temperature_band(curated_table.read()))
    return curated_table.read()


def _filter_lines_by_batch(dataset: ParquetDataset, condition: Column) -> DataFrame:
    matching_batches_df = stored(
        load.classify_batches(dataset.batches, dataset.lines).where(condition)
    )
    return dataset.lines.join(matching_batches_df, "batch_id", "left_semi")


def _load_and_read_raw(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    raw_table = PlanWorkspace(spark).raw(ParquetDataset(spark, data_dir))
    load.load_rows(observation_projection(spark, data_dir), raw_table, mode)
    return raw_table.read()
