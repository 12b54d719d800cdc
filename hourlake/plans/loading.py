"""Plans that load JSON into the raw table and run table maintenance."""

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from hourlake.defaults import APPEND, TRUNCATE
from hourlake.functions import clock
from hourlake.functions.labels import label_day
from hourlake.jobs import load, snapshots
from hourlake.jobs.compact import compact
from hourlake.jobs.rename import repair_city_names
from hourlake.operators import records
from hourlake.plans.workspace import AS_OF, PlanWorkspace
from hourlake.schemas import (
    CITY,
    KEY_COLUMNS,
    HOUR_LABEL,
    LABEL_HOUR,
    LOADED_AT,
    RAW_COLUMNS,
    CURATED_WITHOUT_BAND,
)
from hourlake.session import stored
from hourlake.sources import catalog
from hourlake.sources.dataset import ParquetDataset

log = logging.getLogger(__name__)


def batch_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all load batches to a new raw table and return the table."""
    dataset = ParquetDataset(spark, data_dir)
    raw_table = PlanWorkspace(spark).raw(in_catalog=True)
    load.load_batches(dataset.batches, dataset.lines, raw_table)
    return raw_table.read()


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's load status, rows loaded and resulting table row count."""
    dataset = ParquetDataset(spark, data_dir)
    return load.build_batch_report(dataset.batches, dataset.lines)


def load_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all JSON lines without loading them, and quarantine invalid lines with the reason."""
    rejected = records.rejected_lines(
        records.parse_lines(ParquetDataset(spark, data_dir).lines)
    )
    return PlanWorkspace(spark).stored("quarantine", rejected)


def raw_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid lines to the existing raw table and report row counts by day."""
    dataset = ParquetDataset(spark, data_dir)
    raw_table = PlanWorkspace(spark).raw(dataset, in_catalog=True)
    rows_before = raw_table.read()
    load.load_lines(dataset.lines, raw_table)
    day = label_day(col(HOUR_LABEL)).alias("label_day")
    is_after_load = col("after")
    return (
        rows_before.select(day, lit(False).alias("after"))
        .union(raw_table.read().select(day, lit(True)))
        .groupBy("label_day")
        .agg(
            count_if(~is_after_load).alias("rows_before"),
            (count_if(is_after_load) - count_if(~is_after_load)).alias("rows_added"),
            count_if(is_after_load).alias("rows_after"),
        )
    )


def existing_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid lines into four targets created with plain Spark and report daily counts for each.

    One table is appended to and one is truncated and reloaded. A table with a mismatched schema
    and a view are rejected.
    """
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    catalog.ensure_namespace(spark, workspace.namespace, workspace.folder)
    prior_rows = dataset.curated.select(*RAW_COLUMNS)
    mistyped_rows = prior_rows.withColumn(LABEL_HOUR, col(LABEL_HOUR).cast("string"))
    seed_data = {
        "append": dataset.raw,
        "truncate": prior_rows,
        "mistyped": mistyped_rows,
    }
    table_names = {
        target: f"{workspace.namespace}.to_{target}" for target in (*seed_data, "view")
    }
    for target, df in seed_data.items():
        df.write.saveAsTable(table_names[target], "parquet")
    export_table_name = f"{workspace.namespace}.raw_export"
    spark.catalog.createTable(
        export_table_name, dataset.path("raw_weather"), "parquet", dataset.raw.schema
    )
    spark.sql(f"CREATE VIEW {table_names['view']} AS SELECT * FROM {export_table_name}")

    def count_by_day(df: DataFrame, count_alias: str, *extra_aggs: Column) -> DataFrame:
        day = label_day(col(HOUR_LABEL)).alias("label_day")
        return df.groupBy(day).agg(count("*").alias(count_alias), *extra_aggs)

    valid_rows = stored(records.valid_rows(records.parse_lines(dataset.lines)))
    is_empty, reports = valid_rows.isEmpty(), []
    for target, table_name in table_names.items():
        counts_before = stored(count_by_day(spark.table(table_name), "rows_before"))
        status = (
            "empty"
            if is_empty
            else _try_load(valid_rows, table_name, target == "truncate")
        )
        loaded_rows = valid_rows.where(lit(status == "loaded"))
        reports.append(
            counts_before.join(
                count_by_day(spark.table(table_name), "rows_after", _count_cities()),
                "label_day",
                "full",
            )
            .join(count_by_day(loaded_rows, "rows_loaded"), "label_day", "left")
            .withColumns({"target": lit(target), "status": lit(status)})
        )
    count_columns = "rows_before", "rows_loaded", "rows_after", "n_cities"
    report = reduce(DataFrame.union, reports)
    return report.select("target", "label_day", "status", *count_columns).fillna(0)


def _count_cities() -> Column:
    return count_distinct(CITY).alias("n_cities")


def _try_load(df: DataFrame, table_name: str, truncate: bool) -> str:
    try:
        load.load_catalog_table(df, table_name, TRUNCATE if truncate else APPEND)
    except catalog.IncompatibleTargetError as error:
        log.warning("nothing was loaded: %s", error)
        return "refused"
    return "loaded"


def city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw and curated city names and return curated rows with their raw row counts."""
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    raw_table = workspace.raw(dataset)
    curated_table = workspace.curated(dataset)
    workspace.report(
        "replaced_spellings",
        repair_city_names(dataset.locations, raw_table, curated_table),
    )
    raw_counts = (
        raw_table.read().groupBy(*KEY_COLUMNS).agg(count("*").alias("raw_rows"))
    )
    curated_with_counts = (
        curated_table.read().join(raw_counts, KEY_COLUMNS, "left").fillna(0, "raw_rows")
    )
    return curated_with_counts.select(*CURATED_WITHOUT_BAND.names, "raw_rows")


def json_snapshot_export(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Save the rows loaded on the current UTC day as the JSON snapshot, and read it back."""
    day = clock.resolve_now(now).date().isoformat()
    batch = ParquetDataset(spark, data_dir).raw.where(col(LOADED_AT).startswith(day))
    snapshot = PlanWorkspace(spark).snapshot()
    return snapshot.read() if snapshots.save_snapshot(batch, snapshot) else batch


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshot records missing from the raw table and return them."""
    dataset = ParquetDataset(spark, data_dir)
    workspace = PlanWorkspace(spark)
    result = snapshots.restore(dataset.snapshot_files, workspace.raw(dataset))
    workspace.report("skipped_files", result.skipped)
    return result.recovered


def raw_compaction(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compact the raw table, retaining all record versions for the last week, and return it."""
    raw_table = PlanWorkspace(spark).raw(ParquetDataset(spark, data_dir))
    compact(raw_table, keep_versions_from=clock.today(now) - timedelta(days=7))
    return raw_table.read()
