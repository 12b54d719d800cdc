"""DuckDB reference queries for the table operations."""

from hourlake.plans.shared_sql import (
    VALID_RESPONSE_ROWS,
    RAW_COLUMNS,
    RECORDS_CTE,
    temperature_band_sql,
)

ENSURE_NAMESPACE = "SELECT ciudad, count(*) AS n_rows FROM raw_weather GROUP BY ciudad"

ENSURE_TABLE = VALID_RESPONSE_ROWS

TABLE_SCAN = "SELECT * FROM raw_weather"

JSON_SNAPSHOT = VALID_RESPONSE_ROWS

SCHEMA_CHECKED_LOAD = f"""
WITH {RECORDS_CTE}
SELECT {RAW_COLUMNS} FROM records JOIN load_batches USING (batch_id)
QUALIFY count(reason) OVER (PARTITION BY batch_id) = 0
"""

APPEND_SINK = f"SELECT * FROM raw_weather UNION ALL ({VALID_RESPONSE_ROWS})"

TRUNCATE_SINK = f"""
WITH batch AS ({VALID_RESPONSE_ROWS})
SELECT * FROM batch UNION ALL SELECT * FROM raw_weather WHERE NOT EXISTS (FROM batch)
"""

TABLE_ROW_COUNT = f"SELECT count(*) AS table_rows FROM ({APPEND_SINK})"

EMPTY_BATCH_GUARD = "SELECT count(*) AS table_rows FROM raw_weather"

REPLACE_TABLE_AS = (
    f"SELECT *, {temperature_band_sql()} AS categoria_temperatura FROM curated_prior"
)
