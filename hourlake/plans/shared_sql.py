"""Shared DuckDB SQL fragments used to build the plans' reference queries."""

from hourlake import schemas

RAW_COLUMNS = ", ".join(schemas.RAW_COLUMNS)
MEASURES = ", ".join(schemas.MEASURE_COLUMNS)

NOW = "TIMESTAMPTZ '2024-01-15 12:00:00+00'"

NEWEST_FIRST = """
    cargado_en_utc DESC NULLS LAST, latitud DESC NULLS LAST, longitud DESC NULLS LAST,
    fecha DESC NULLS LAST, hora DESC NULLS LAST, temperatura_c DESC NULLS LAST,
    humedad_pct DESC NULLS LAST, temp_aparente_c DESC NULLS LAST, precipitacion_mm DESC NULLS LAST,
    velocidad_viento_kmh DESC NULLS LAST, dir_viento_grados DESC NULLS LAST,
    codigo_clima DESC NULLS LAST"""

# DuckDB JSON type names accepted for string, integer and floating-point columns.
JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
COLUMN_TYPES = {name: dtype.simpleString() for name, dtype in schemas.RAW_TYPES.items()}


def temperature_band_sql(temperature: str = "temperatura_c") -> str:
    """Return a CASE expression that maps a temperature to its band."""
    return (
        f"CASE WHEN {temperature} < 0 THEN 'Helada' WHEN {temperature} < 10 THEN 'Fria' "
        f"WHEN {temperature} < 20 THEN 'Templada' WHEN {temperature} < 30 THEN 'Calida' "
        "ELSE 'Muy calida' END"
    )


def _parse_strict(expr: str, fmt: str) -> str:
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0, {parsed}, NULL)"


def parse_date(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date (null if invalid)."""
    return _parse_strict(expr, "%Y-%m-%d") + "::DATE"


def parse_hour_label(expr: str = "timestamp_hora") -> str:
    """Return SQL that parses a whole-hour label as a naive timestamp (null if invalid)."""
    return _parse_strict(expr, "%Y-%m-%dT%H:00")


def parse_load_timestamp(expr: str = "cargado_en_utc") -> str:
    """Return SQL that parses a load timestamp string as a naive timestamp (null if invalid)."""
    return _parse_strict(expr, "%Y-%m-%dT%H:%M:%S")


def label(timestamp: str) -> str:
    """Return SQL that formats a naive timestamp as an hour label."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:00')"


def stamp(timestamp: str) -> str:
    """Return SQL that formats a timezone-aware timestamp as a UTC load timestamp string."""
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m-%dT%H:%M:%S')"


def to_local_time(utc_time: str) -> str:
    """Return SQL that converts a naive UTC timestamp to Europe/Madrid local time."""
    return f"timezone('Europe/Madrid', timezone('UTC', {utc_time}))"


def floor_div(value: str, divisor: int) -> str:
    """Return SQL for integer division that rounds toward negative infinity."""
    return (
        f"((({value}) - (({value}) % {divisor} + {divisor}) % {divisor}) // {divisor})"
    )


def elapsed_parts(seconds: str) -> str:
    """Return SQL that splits a duration into floored days and non-negative hours, minutes and seconds."""
    remainder = f"((({seconds}) % 86400 + 86400) % 86400)"
    return (
        f"{floor_div(seconds, 86400)} AS dias, {remainder} // 3600 AS horas, "
        f"{remainder} % 3600 // 60 AS minutos, {remainder} % 60 AS segundos"
    )


def select_latest(condition: str = "true", table: str = "raw_weather") -> str:
    """Return a subquery that selects the latest row per key among rows matching ``condition``."""
    return f"""(
        SELECT * FROM {table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY ciudad, timestamp_hora ORDER BY {NEWEST_FIRST}) = 1
    )"""


_FINITE_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name, dtype in COLUMN_TYPES.items()
    if dtype == "double"
)

# Cleaned, deduplicated hourly readings, with the parsed hour label in column t.
READINGS_CTE = f"""readings AS (
    SELECT * REPLACE ({_FINITE_COLUMNS}), {parse_hour_label()} AS t FROM {select_latest()} WHERE t IS NOT NULL
)"""


def _array_matches_type(field: str, dtype: str) -> str:
    path = f"$.hourly.{field}"
    return (
        f"coalesce(json_type(doc, '{path}'), 'NULL') IN ('NULL', 'ARRAY') "
        f"AND list_has_all([{JSON_TYPES[dtype]}, 'NULL'], json_type(doc, '{path}[*]'))"
    )


_ARRAY_TYPES = {"time": "string"} | {
    v: COLUMN_TYPES[c] for v, c in schemas.API_VARIABLE_TO_COLUMN.items()
}
_ARRAY_TYPE_CHECKS = " AND ".join(
    _array_matches_type(field, dtype) for field, dtype in _ARRAY_TYPES.items()
)
_UNNESTED_COLUMNS = ", ".join(
    f"unnest(list_resize(doc ->> '$.hourly.{variable}[*]', len(labels)))"
    f"::{COLUMN_TYPES[column]} AS {column}"
    for variable, column in schemas.API_VARIABLE_TO_COLUMN.items()
)

# CTEs that classify each API response (classified), join its location (answers), flatten valid responses
# (hours, answer_rows), compute each run's status (runs) and select the rows of successful runs (ingested).
RESPONSES_CTE = f"""documents AS (
    SELECT DISTINCT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS doc
    FROM api_responses
), classified AS (
    SELECT *,
        coalesce(doc ->> '$.hourly.time[*]', []) AS labels,
        coalesce(
            json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.hourly'), 'NULL') IN ('NULL', 'OBJECT')
            AND {_ARRAY_TYPE_CHECKS}, false) AS readable,
        CASE
            WHEN http_status IS NULL AND failure = 'timeout' THEN 'timeout'
            WHEN http_status IS NULL THEN 'network_error'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT readable THEN 'malformed'
            WHEN len([1 FOR x IN labels IF regexp_full_match(substr(x, 12, 2), '[0-9][0-9]')])
                < len(labels) THEN 'malformed'
            WHEN len(labels) = 0 THEN 'empty'
            ELSE 'ok'
        END AS finding
    FROM documents
), answers AS (
    SELECT *, CASE WHEN finding = 'ok' AND city IS NULL THEN 'no_city' ELSE finding END AS outcome
    FROM classified LEFT JOIN locations USING (location_id)
), hours AS (
    SELECT response_id, run_id, outcome, city, lat, lon, fetched_at,
        unnest(range(len(labels)))::INT AS pos, unnest(labels) AS timestamp_hora, {_UNNESTED_COLUMNS}
    FROM answers WHERE readable
), answer_rows AS (
    SELECT response_id, run_id, city AS ciudad, lat AS latitud, lon AS longitud, timestamp_hora,
        left(timestamp_hora, 10) AS fecha,
        try_cast(substr(timestamp_hora, 12, 2) AS BIGINT) AS hora,
        {MEASURES}, {stamp("fetched_at")} AS cargado_en_utc
    FROM hours WHERE outcome = 'ok'
), runs AS (
    SELECT run_id, count(*) AS n_requests,
        count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
        count(*) FILTER (outcome IN ('malformed', 'no_city')) AS n_malformed,
        count(*) FILTER (outcome = 'empty') AS n_empty,
        CASE WHEN n_malformed > 0 THEN 'aborted' WHEN n_failed + n_empty = n_requests THEN 'no_rows'
            ELSE 'loaded' END AS status,
        CASE WHEN status = 'loaded' THEN sum(len(labels)) ELSE 0 END::BIGINT AS rows_loaded,
        max(fetched_at) AS ended_at
    FROM answers GROUP BY run_id
), ingested AS (
    SELECT {RAW_COLUMNS} FROM answer_rows JOIN runs USING (run_id) WHERE status = 'loaded'
)"""

_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN json_type(doc, '$.{name}') NOT IN ({JSON_TYPES[dtype]}, 'NULL') THEN '{name}'"
    for name, dtype in COLUMN_TYPES.items()
)
_MISSING_KEY_CASES = " ".join(
    f"WHEN (doc ->> '$.{name}') IS NULL THEN '{name}'" for name in schemas.KEY_COLUMNS
)
_PARSED_COLUMNS = ", ".join(
    f"try_cast(doc ->> '$.{name}' AS {dtype}) AS {name}"
    for name, dtype in COLUMN_TYPES.items()
)

# Validation error columns for the JSON record in doc, followed by its raw columns.
RECORD_VALIDATION_COLUMNS = f"""
    CASE {_TYPE_MISMATCH_CASES} END AS mistyped, CASE {_MISSING_KEY_CASES} END AS missing,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN mistyped IS NOT NULL THEN 'wrong_type'
        WHEN missing IS NOT NULL THEN 'missing_required' END AS reason,
    {_PARSED_COLUMNS}"""

# Parsed non-blank lines; reason is null for valid records.
RECORDS_CTE = f"""records AS (
    SELECT *, {RECORD_VALIDATION_COLUMNS}
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM load_lines)
    WHERE trim(line_text, ' ') <> ''
)"""

VALID_RECORDS = (
    f"WITH {RECORDS_CTE} SELECT {RAW_COLUMNS} FROM records WHERE reason IS NULL"
)
VALID_RESPONSE_ROWS = f"WITH {RESPONSES_CTE} SELECT {RAW_COLUMNS} FROM answer_rows"
