"""Validate JSON records against the raw schema.

A valid record is a JSON object with a city and an hour label, in which every non-null raw column
has the expected JSON type. Missing columns become null and unknown fields are ignored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, VariantType

from hourlake.functions.documents import is_number_type, json_type, parse_json_strict
from hourlake.operators.columns import computed_once
from hourlake.schemas import KEY_COLUMNS, RAW_COLUMNS, RAW_TYPES, build_schema

NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
MISSING_REQUIRED = "missing_required"

_TEXT_COLUMNS = [name for name, dtype in RAW_TYPES.items() if dtype == StringType()]

# The parser itself rejects type mismatches in numeric columns. Identifying the offending column
# requires the slower all-variant schema, which is only applied to rejected lines.
_TYPED_SCHEMA = build_schema(RAW_TYPES | dict.fromkeys(_TEXT_COLUMNS, VariantType()))
_VARIANT_SCHEMA = build_schema(dict.fromkeys(RAW_COLUMNS, VariantType()))


def _validate_record(parsed: Column) -> Column:
    """Cast a parsed object to a struct of raw columns, or null if a string column is invalid."""
    type_checks = (
        json_type(parsed[name]).isin(
            ["STRING"] if name in KEY_COLUMNS else ["STRING", "VOID"]
        )
        for name in _TEXT_COLUMNS
    )
    record = struct(
        *(parsed[name].try_cast(dtype).alias(name) for name, dtype in RAW_TYPES.items())
    )
    return when(reduce(Column.__and__, type_checks), record)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse each ``line_text`` into ``record``, which is null if invalid."""
    non_blank_df = lines.where(trim("line_text") != "")
    parsed = computed_once(
        non_blank_df, "parsed", parse_json_strict(col("line_text"), _TYPED_SCHEMA)
    )
    return computed_once(parsed, "record", _validate_record(col("parsed"))).drop(
        "parsed"
    )


def valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as raw rows, keeping duplicates."""
    return parsed_lines.where(col("record").isNotNull()).select("record.*")


def rows_or_fail(parsed_lines: DataFrame) -> DataFrame:
    """Return all lines as raw rows. An invalid line fails the query and is quoted in the error."""
    error_message = concat(lit("not a valid raw record: "), "line_text")
    return parsed_lines.select(
        inline(array(coalesce("record", raise_error(error_message))))
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return invalid lines with the rejection ``reason`` and first offending ``column_name``."""
    invalid_df = parsed_lines.where(col("record").isNull()).drop("record")
    fields = col("members")
    first_mistyped = coalesce(
        *(when(~_has_type(fields, name), name) for name in RAW_COLUMNS)
    )
    first_missing = coalesce(
        *(when(json_type(fields[name]) == "VOID", name) for name in KEY_COLUMNS)
    )
    reason = when(fields.isNull(), NOT_OBJECT).when(
        col("mistyped").isNotNull(), WRONG_TYPE
    )
    return (
        computed_once(
            invalid_df, "members", parse_json_strict(col("line_text"), _VARIANT_SCHEMA)
        )
        .withColumn("mistyped", first_mistyped)
        .select(
            *invalid_df.drop("line_text").columns,
            reason.otherwise(MISSING_REQUIRED).alias("reason"),
            when(fields.isNotNull(), coalesce("mistyped", first_missing)).alias(
                "column_name"
            ),
            "line_text",
        )
    )


def _has_type(fields: Column, name: str) -> Column:
    actual_type = json_type(fields[name])
    if RAW_TYPES[name] == StringType():
        return actual_type.isin("VOID", "STRING")
    if RAW_TYPES[name] == LongType():
        return actual_type.isin("VOID", "BIGINT")
    return (actual_type == "VOID") | is_number_type(actual_type)


def parse_arrays(files: DataFrame) -> DataFrame:
    """Replace each ``file_text``, a single JSON array, with its parsed ``records``.

    ``records`` is null if the array is truncated or has an invalid record, to avoid partial loads.
    """
    records = transform(
        parse_json_strict(col("file_text"), ArrayType(_TYPED_SCHEMA)), _validate_record
    )
    all_valid = forall("records", lambda record: record.isNotNull())
    return (
        computed_once(files, "records", records)
        .withColumn("records", when(all_valid, col("records")))
        .drop("file_text")
    )
