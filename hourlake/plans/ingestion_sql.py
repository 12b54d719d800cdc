"""DuckDB SQL reference queries for the ingestion plans."""

from hourlake import defaults, schemas
from hourlake.plans.shared_sql import RESPONSES_CTE

_DEFAULT_LOCATIONS = ", ".join(
    str((location_id, *location))
    for location_id, location in enumerate(defaults.LOCATIONS, 1)
)

LOCATIONS_OR_DEFAULTS = f"""(
    SELECT * FROM locations
    UNION ALL SELECT * FROM (VALUES {_DEFAULT_LOCATIONS}) WHERE NOT EXISTS (FROM locations)
)"""

REQUEST_TABLE = f"""
SELECT location_id, city, lat AS latitude, lon AS longitude,
    'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,'
        || 'wind_speed_10m,wind_direction_10m,weather_code' AS hourly,
    '2024-01-14' AS start_date, '2024-01-15' AS end_date,
    'Europe/Madrid' AS timezone, 'kmh' AS wind_speed_unit
FROM {LOCATIONS_OR_DEFAULTS}
"""

FETCH_LOCATIONS = f"""
WITH {RESPONSES_CTE}, latest AS (
    SELECT * FROM classified
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT location_id, city, coalesce(finding, 'network_error') AS outcome, http_status,
    CASE WHEN finding = 'ok' THEN len(labels) ELSE 0 END AS n_rows
FROM locations LEFT JOIN latest USING (location_id)
"""

INGEST_JOB = f"WITH {RESPONSES_CTE} SELECT * FROM ingested"

INGEST_RESUME = f"""
WITH {RESPONSES_CTE}
SELECT run_id,
    CASE WHEN ended_at < TIMESTAMPTZ '2024-01-15 00:00:00+00' THEN 1 ELSE 2 END AS start_no,
    rows_loaded
FROM runs WHERE status = 'loaded'
"""

_ON_TIME_RESPONSES_CTE = RESPONSES_CTE.replace(
    "FROM api_responses", "FROM api_responses WHERE coalesce(duration_ms, 0) <= 500"
)

INGEST_EXIT_STATUS = f"""
WITH prompt AS (WITH {_ON_TIME_RESPONSES_CTE} FROM runs), complete AS (WITH {RESPONSES_CTE} FROM runs)
SELECT 1 AS attempt, run_id, rows_loaded, 0::BIGINT AS n_late, (rows_loaded = 0)::INT AS exit_status
FROM prompt
UNION ALL
SELECT 2, run_id, 0, complete.n_requests - prompt.n_requests, 0
FROM complete JOIN prompt USING (run_id) WHERE prompt.rows_loaded > 0
UNION ALL
SELECT 2, run_id, rows_loaded, 0, (rows_loaded = 0)::INT
FROM complete ANTI JOIN (SELECT run_id FROM prompt WHERE rows_loaded > 0) USING (run_id)
"""

_NULL_MEASURES = " + ".join(
    f"({column} IS NULL)::INT" for column in schemas.MEASURE_COLUMNS
)

INGEST_WITH_QUARANTINE = f"""
WITH {RESPONSES_CTE}, counts AS (
    SELECT response_id, count(*) AS n_rows, sum({_NULL_MEASURES}) AS n_nulls
    FROM answer_rows GROUP BY response_id
)
SELECT response_id, run_id, outcome, coalesce(n_rows, 0) AS rows_loaded,
    coalesce(n_nulls, 0)::BIGINT AS n_missing_values
FROM answers LEFT JOIN counts USING (response_id)
"""

INGEST_RUN_REPORT = f"""
WITH {RESPONSES_CTE}
SELECT * EXCLUDE (ended_at),
    ((SELECT count(*) FROM raw_weather)
        + sum(rows_loaded) OVER (ORDER BY ended_at, run_id))::BIGINT AS table_rows
FROM runs
"""
