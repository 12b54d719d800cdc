"""DuckDB SQL reference queries for the quality plans. Estimates have no exact expected result."""

from hourlake.plans.shared_sql import (
    COLUMN_TYPES,
    READINGS_CTE,
    label,
    to_local_time,
    parse_hour_label,
    parse_load_timestamp,
)


def _profile_column(column: str, data_type: str) -> str:
    finite_expr = f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
    number_expr, text_expr = (
        ("NULL::DOUBLE", column)
        if data_type == "string"
        else (finite_expr, "NULL::VARCHAR")
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(DISTINCT {column}) AS n_distinct, min({number_expr}) AS min_number,
        max({number_expr}) AS max_number, min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM raw_weather"""


RAW_COLUMN_PROFILE = " UNION ALL".join(
    _profile_column(column, data_type) for column, data_type in COLUMN_TYPES.items()
)

RAW_RULE_VIOLATIONS = f"""
WITH checked AS (
    SELECT ciudad, timestamp_hora, unnest([
        if({parse_hour_label()} IS NOT NULL, NULL, 'label'),
        if(fecha = left(timestamp_hora, 10), NULL, 'fecha'),
        if(hora BETWEEN 0 AND 99 AND printf('%02d', hora) = substr(timestamp_hora, 12, 2),
            NULL, 'hora'),
        if({parse_load_timestamp()} IS NOT NULL, NULL, 'stamp'),
        if(abs(latitud) <= 90 AND abs(longitud) <= 180, NULL, 'coordinates'),
        if(temperatura_c NOT BETWEEN -90 AND 60, 'temperature', NULL),
        if(humedad_pct NOT BETWEEN 0 AND 100, 'humidity', NULL),
        if(precipitacion_mm < 0 OR NOT isfinite(precipitacion_mm), 'precipitation', NULL),
        if(velocidad_viento_kmh < 0 OR NOT isfinite(velocidad_viento_kmh), 'wind_speed', NULL),
        if(dir_viento_grados NOT BETWEEN 0 AND 360, 'wind_direction', NULL),
        if(codigo_clima NOT BETWEEN 0 AND 99, 'code', NULL)
    ]) AS rule_name
    FROM raw_weather
)
SELECT ciudad, rule_name, count(*) AS n_rows, min(timestamp_hora) AS first_label,
    max(timestamp_hora) AS last_label
FROM checked WHERE rule_name IS NOT NULL GROUP BY ALL
"""

HOUR_GAPS = f"""
WITH {READINGS_CTE}, steps AS (
    SELECT ciudad, t, lead(t) OVER (PARTITION BY ciudad ORDER BY t) AS next FROM readings
)
SELECT ciudad, {label("t + INTERVAL 1 HOUR")} AS first_missing,
    {label("next - INTERVAL 1 HOUR")} AS last_missing, date_diff('hour', t, next) - 1 AS n_hours
FROM steps WHERE n_hours > 0
"""

# Check each label against every historical UTC offset for Europe/Madrid.
LABELS_TO_UTC = rf"""
WITH padded AS (
    SELECT DISTINCT ciudad, timestamp_hora,
        regexp_replace(timestamp_hora, '^(.{{10}}) ', '\1T')
            || if(length(timestamp_hora) = 16, ':00', '') AS text
    FROM raw_weather
), tried AS (
    SELECT *, [
        ahead FOR ahead IN [7200, 3600, 0, -884] IF {to_local_time("t - to_seconds(ahead)")} = t
    ] AS fitting
    FROM (SELECT *, {parse_load_timestamp("text")} AS t FROM padded)
)
SELECT ciudad, timestamp_hora,
    CASE WHEN t IS NULL THEN 'unreadable' WHEN len(fitting) = 0 THEN 'skipped'
        WHEN len(fitting) > 1 THEN 'ambiguous' ELSE 'ok' END AS status,
    timezone('UTC', t - to_seconds(fitting[1])) AS hour_utc, fitting[1] AS offset_seconds
FROM tried
"""

SUSPECT_TEMPERATURES = f"""
WITH {READINGS_CTE}, known AS (
    SELECT *, t - to_hours(row_number() OVER (PARTITION BY ciudad, temperatura_c ORDER BY t)) AS run
    FROM readings WHERE temperatura_c IS NOT NULL
), compared AS (
    SELECT k.*, round(k.temperatura_c - b.temperatura_c, 2) AS over_before,
        round(k.temperatura_c - a.temperatura_c, 2) AS over_after,
        count(*) OVER (PARTITION BY k.ciudad, k.temperatura_c, k.run) AS run_hours
    FROM known k
    LEFT JOIN known b ON b.ciudad = k.ciudad AND b.t = k.t - INTERVAL 1 HOUR
    LEFT JOIN known a ON a.ciudad = k.ciudad AND a.t = k.t + INTERVAL 1 HOUR
)
SELECT ciudad, timestamp_hora, temperatura_c,
    CASE WHEN over_before > 8 AND over_after > 8 OR over_before < -8 AND over_after < -8
        THEN 'spike' WHEN run_hours >= 6 THEN 'stuck' END AS flag
FROM compared WHERE flag IS NOT NULL
"""

APPROX_HEAVY_CITIES = """
SELECT ciudad, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_weather GROUP BY ciudad QUALIFY approx_rows * 50 >= total_rows
"""
