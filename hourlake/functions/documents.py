"""Strict JSON parsing with Spark's built-in parser.

``from_json`` alone is too permissive for ingestion: it ignores trailing content, keeps partially
parsed documents and coerces numbers to strings. ``parse_json_strict`` fixes the first two
problems. Fields that must be strings are parsed as ``variant`` and checked with ``json_type``.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from hourlake.schemas import build_schema

_STANDARD_JSON_ONLY = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Random field name, so that input data can't forge it.
_SECRET = f"_{secrets.token_hex(8)}"


def parse_json_strict(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``.

    The schema must describe an object or an array of objects. The input is parsed as the first
    element of an array, followed by a sentinel that any trailing content displaces. The sentinel
    and the array use a random field name, so the input can't forge one or reopen the other.
    """
    is_array = isinstance(schema, ArrayType)
    object_schema = schema.elementType if is_array else schema
    schema_with_sentinel = StructType(
        [*object_schema, StructField(_SECRET, BooleanType())]
    )
    sentinel = f'{{"{_SECRET}":true}}'
    if is_array:
        schema_with_sentinel = ArrayType(schema_with_sentinel)
        sentinel = f"[{sentinel}]"
    envelope_schema = build_schema(
        {_SECRET: ArrayType(schema_with_sentinel), "broken": StringType()}
    )
    wrapped_json = concat(lit(f'{{"{_SECRET}":['), text, lit(f",{sentinel}]}}"))

    def drop_sentinel(value: Column) -> Column:
        return value.dropFields(_SECRET)

    def unwrap(parsed: Column) -> Column:
        value = get(parsed[_SECRET], 0)
        trailer = get(parsed[_SECRET], 1)
        is_valid = (
            parsed["broken"].isNull()
            & (get(trailer, 0) if is_array else trailer)[_SECRET]
        )
        return when(
            is_valid,
            transform(value, drop_sentinel) if is_array else drop_sentinel(value),
        )

    # Bind the result to a lambda variable so it is parsed once, however often ``unwrap`` uses it.
    results = array(from_json(wrapped_json, envelope_schema, _STANDARD_JSON_ONLY))
    return get(transform(results, unwrap), 0)


def json_type(value: Column) -> Column:
    """Return the Spark type name of a variant, or ``VOID`` if it is null or missing."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def is_number_type(type_name: Column) -> Column:
    """Check whether a type name from ``json_type`` represents a JSON number."""
    return substring_index(type_name, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")


def json_text(value: Column) -> Column:
    """Extract a string from a variant; null for any other type."""
    return when(json_type(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Extract a number from a variant; null for any other type, including numeric strings."""
    return when(is_number_type(json_type(value)), value.try_cast("double"))
