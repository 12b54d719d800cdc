"""Builders for small test inputs. All locations and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake import schemas

NOW = datetime(2024, 1, 15, 12, tzinfo=UTC)


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = schemas.RAW
) -> DataFrame:
    """Build a DataFrame from the rows, using the raw schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def label(hours: int) -> str:
    """Return the ISO hour label for ``hours`` hours after 2024-01-15T00:00."""
    return (datetime(2024, 1, 15) + timedelta(hours=hours)).isoformat(
        timespec="minutes"
    )


def make_raw_row(
    city: str = "Alba",
    hour: int | str = 8,
    temperature: float | None = 10.0,
    loaded: str | None = "2024-01-15T03:00:00",
    **overrides,
) -> dict:
    """Build a raw row. ``hour`` is either an hour label or an offset passed to ``label``."""
    hour_label = label(hour) if isinstance(hour, int) else hour
    return (
        dict.fromkeys(schemas.RAW_COLUMNS)
        | {
            "ciudad": city,
            "latitud": 40.0,
            "longitud": -3.0,
            "timestamp_hora": hour_label,
        }
        | {
            "fecha": hour_label[:10],
            "hora": int(hour_label[11:13]) if hour_label[11:13].isdigit() else None,
        }
        | {"temperatura_c": temperature, "cargado_en_utc": loaded}
        | overrides
    )


def body(hours: int = 3, **hourly_fields) -> str:
    """Build a JSON response body with ``hours`` hour labels and only the given extra fields."""
    return json.dumps(
        {"hourly": {"time": [label(n) for n in range(hours)]} | hourly_fields}
    )


def make_response(response_id: int, payload: str | None = body(), **overrides) -> dict:
    """Build a response row, defaulting to a successful response for run 1 and location 1."""
    return (
        {"response_id": response_id, "run_id": 1, "location_id": 1, "fetched_at": NOW}
        | {"days_back": 1, "http_status": 200, "duration_ms": 80, "body": payload}
        | overrides
    )


# Synthetic suffixes that try to close any JSON wrapper a parser may have added around its input.
JSON_INJECTION_SUFFIXES = [
    ',null],"end":true} garbage',
    ',null],"x":[1',
    ",{}]}",
    '],"items":[{}',
    ",[{}]]}",
]
