"""DuckDB SQL reference queries for the ingestion steps."""

from hourlake import schemas
from hourlake.plans.ingestion_sql import (
    FETCH_LOCATIONS,
    LOCATIONS_OR_DEFAULTS,
    REQUEST_TABLE,
)
from hourlake.plans.shared_sql import (
    RESPONSES_CTE,
    COLUMN_TYPES,
    VALID_RESPONSE_ROWS,
    VALID_RECORDS,
    stamp,
)

LOCATION_SOURCE = f"SELECT * FROM {LOCATIONS_OR_DEFAULTS}"

VARIABLE_LIST = f"SELECT location_id, hourly FROM ({REQUEST_TABLE})"

LOOKBACK_WINDOW = """
SELECT DISTINCT response_id,
    end_date - if(days_back BETWEEN 0 AND 36500, days_back, 1) AS start_date, end_date
FROM (SELECT *, timezone('UTC', fetched_at)::DATE AS end_date FROM api_responses)
"""

ZONED_CURRENT_DATE = """
SELECT DISTINCT response_id, timezone('Europe/Madrid', fetched_at)::DATE AS today FROM api_responses
"""

LOAD_STAMP = f"""
SELECT DISTINCT response_id, {stamp("fetched_at")} AS cargado_en_utc FROM api_responses
"""

HTTP_JSON_SCAN = f"""
SELECT location_id, http_status, if(response_id IS NULL, 'NotRecorded', failure) AS failure, body
FROM locations LEFT JOIN api_responses USING (location_id)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FETCH_ERROR_ISOLATION = (
    f"SELECT * EXCLUDE (n_rows) FROM ({FETCH_LOCATIONS}) WHERE outcome <> 'ok'"
)

_LENGTHS = ", ".join(
    f"if(json_type(doc, '$.hourly.{variable}') = 'ARRAY', "
    f"json_array_length(doc, '$.hourly.{variable}'), NULL)::INT AS n_{variable}"
    for variable in schemas.API_VARIABLE_TO_COLUMN
)

PAYLOAD_DECODE = f"""
WITH {RESPONSES_CTE}
SELECT response_id, len(labels)::INT AS n_labels, {_LENGTHS} FROM classified WHERE readable
"""

_LAST_VALUES = ", ".join(
    f"(doc ->> '$.hourly.{variable}[*]')[len(labels)]::{COLUMN_TYPES[column]} AS {variable}"
    for variable, column in schemas.API_VARIABLE_TO_COLUMN.items()
)

SAFE_ARRAY_GET = f"""
WITH {RESPONSES_CTE} SELECT response_id, {_LAST_VALUES} FROM classified WHERE readable
"""

DROP_EMPTY_PAYLOADS = f"""
WITH {RESPONSES_CTE} SELECT response_id, len(labels) AS n_rows FROM classified WHERE finding = 'ok'
"""

_VARIABLES = ", ".join(
    f"{column} AS {variable}"
    for variable, column in schemas.API_VARIABLE_TO_COLUMN.items()
)

UNNEST_PARALLEL_ARRAYS = f"""
WITH {RESPONSES_CTE} SELECT response_id, pos, timestamp_hora, {_VARIABLES} FROM hours
"""

OBSERVATION_PROJECTION = VALID_RESPONSE_ROWS

ROWS_PER_LOCATION = (
    f"SELECT ciudad, count(*) AS n_rows FROM ({VALID_RESPONSE_ROWS}) GROUP BY ciudad"
)

BATCH_COUNTS = f"""
WITH {RESPONSES_CTE}
SELECT run_id, n_requests, count(response_id) AS rows_fetched, rows_loaded
FROM runs LEFT JOIN answer_rows USING (run_id) GROUP BY ALL
"""

UNION_BATCHES = f"({VALID_RESPONSE_ROWS}) UNION ALL ({VALID_RECORDS})"
