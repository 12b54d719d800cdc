"""Compute time elapsed since a date column in one projection, without shuffles or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from hourlake import defaults
from hourlake.functions.clock import naive_as_utc
from hourlake.functions.elapsed import (
    split_elapsed,
    format_elapsed,
    format_iso_instant,
    parse_instant,
    seconds_between,
)
from hourlake.operators.columns import computed_once

PARTS = ["dias", "horas", "minutos", "segundos"]


def as_instant(df: DataFrame, column: str) -> Column:
    """Convert a string or timestamp column to an instant, assuming UTC if it has no time zone."""
    data_type = df.schema[column].dataType
    if data_type == StringType():
        return parse_instant(col(column))
    if data_type == TimestampNTZType():
        return naive_as_utc(col(column))
    if data_type == TimestampType():
        return col(column)
    raise TypeError(f"{column} is {data_type.simpleString()}, not text or a timestamp")


def parse_input_dates(
    runs: DataFrame, default: str = defaults.ELAPSED_SINCE
) -> DataFrame:
    """Fill null ``diff_date`` values with the default and add the parsed instant as ``since``."""
    filled_df = runs.fillna({"diff_date": default})
    return computed_once(filled_df, "since", as_instant(filled_df, "diff_date"))


def with_elapsed(df: DataFrame, since: Column, now: Column) -> DataFrame:
    """Add both instants as ISO strings, the elapsed time components and the formatted ``texto``.

    All added columns are null where ``since`` is null.
    """
    since_col = col("_since")
    return (
        computed_once(df, "_since", since)
        .withColumn("_seconds", seconds_between(since_col, now))
        .withColumns(
            {
                "diff_date": format_iso_instant(since_col),
                "ahora_utc": when(since_col.isNotNull(), format_iso_instant(now)),
                **split_elapsed(col("_seconds")),
            }
        )
        .withColumn("texto", format_elapsed(*map(col, PARTS)))
        .drop("_since", "_seconds")
    )


def elapsed_since_input_dates(
    runs: DataFrame, default: str = defaults.ELAPSED_SINCE, strict: bool = False
) -> DataFrame:
    """Compute the time from each run's user-supplied ``diff_date`` to its start.

    An unparseable date affects only its own run and is reported in ``rejected_value``. With
    ``strict``, the query fails instead, with an error that includes the invalid value.
    """
    parsed_df = parse_input_dates(runs, default).withColumn("given", col("diff_date"))
    elapsed_df = with_elapsed(parsed_df, col("since"), col("started_at"))
    is_invalid = col("since").isNull()
    if strict:
        error_message = format_string(
            "'%s' is not year-month-day [hour:minute:second]", "given"
        )
        elapsed_df = elapsed_df.where(
            when(is_invalid, raise_error(error_message)).otherwise(True)
        )
    return elapsed_df.select(
        "task_id",
        "diff_date",
        "ahora_utc",
        *PARTS,
        "texto",
        when(is_invalid, col("given")).alias("rejected_value"),
    )


def elapsed_since_timestamps(runs: DataFrame) -> DataFrame:
    """Compute the time from each run's non-null ``diff_naive`` and ``diff_aware`` to its start."""
    instants_df = runs.select(
        "task_id",
        "started_at",
        as_instant(runs, "diff_naive").alias("naive"),
        as_instant(runs, "diff_aware").alias("aware"),
    ).unpivot(["task_id", "started_at"], ["naive", "aware"], "kind", "since")
    non_null_df = instants_df.where(col("since").isNotNull())
    elapsed_df = with_elapsed(non_null_df, col("since"), col("started_at"))
    return elapsed_df.select("task_id", "kind", "diff_date", "ahora_utc", *PARTS)
