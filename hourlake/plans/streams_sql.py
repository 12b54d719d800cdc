"""DuckDB reference queries that compute the streaming plans' final results in a single batch."""

from hourlake.plans.shared_sql import (
    VALID_RESPONSE_ROWS,
    READINGS_CTE,
    VALID_RECORDS,
    temperature_band_sql,
    select_latest,
    parse_load_timestamp,
)

_LOAD_TIMES_CTE = f"timed AS (SELECT *, {parse_load_timestamp()} AS t FROM raw_weather WHERE t IS NOT NULL)"

STREAM_INGEST = VALID_RESPONSE_ROWS

STREAM_FILE_LOAD = VALID_RECORDS

STREAM_MERGE = f"SELECT *, {temperature_band_sql()} AS categoria_temperatura FROM {select_latest()}"

STREAM_DAILY_SUMMARY = f"""
WITH {READINGS_CTE}
SELECT ciudad, t::DATE AS local_date, count(*) AS n_hours, min(temperatura_c) AS temp_min,
    max(temperatura_c) AS temp_max, count(*) FILTER (temperatura_c < 0) AS frost_hours,
    sum(precipitacion_mm) AS precipitation_total
FROM readings GROUP BY ALL
"""

STREAM_BAND_CHANGES = f"""
WITH loads AS (
    SELECT ciudad, timestamp_hora, cargado_en_utc, max(temperatura_c) AS temperatura_c
    FROM raw_weather WHERE cargado_en_utc IS NOT NULL AND isfinite(temperatura_c) GROUP BY ALL
)
SELECT ciudad, timestamp_hora, cargado_en_utc,
    lag({temperature_band_sql()}) OVER (PARTITION BY ciudad, timestamp_hora ORDER BY cargado_en_utc) AS old_band,
    {temperature_band_sql()} AS new_band, temperatura_c
FROM loads QUALIFY old_band <> new_band
"""

STREAM_FAILURE_RECOVERY = """
WITH attempts AS (
    SELECT DISTINCT response_id, location_id, fetched_at,
        coalesce(http_status >= 400, true) AS failed
    FROM api_responses
)
SELECT f.response_id, f.location_id, f.fetched_at AS failed_at, a.response_id AS recovered_by,
    a.fetched_at AS recovered_at
FROM (FROM attempts WHERE failed) f
LEFT JOIN (FROM attempts WHERE NOT failed) a ON a.location_id = f.location_id
    AND a.fetched_at > f.fetched_at AND a.fetched_at <= f.fetched_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY f.response_id ORDER BY a.fetched_at, a.response_id) = 1
"""

STREAM_LOAD_WINDOWS = f"""
WITH {_LOAD_TIMES_CTE}
SELECT timezone('UTC', date_trunc('hour', t) - to_hours(back)) AS window_start, count(*) AS n_rows,
    count(*) - count(temperatura_c) AS n_null_temperature, max(timestamp_hora) AS newest_label
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM timed) GROUP BY window_start
"""

STREAM_LOAD_SESSIONS = f"""
WITH {_LOAD_TIMES_CTE}, marked AS (
    SELECT *, date_diff('second', lag(t) OVER (PARTITION BY ciudad ORDER BY t), t) > 1800 AS starts
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ciudad ORDER BY t) AS session_no
    FROM marked
)
SELECT ciudad, min(cargado_en_utc) AS first_loaded, max(cargado_en_utc) AS last_loaded,
    count(*) AS n_rows, min(timestamp_hora) AS first_label, max(timestamp_hora) AS last_label
FROM numbered GROUP BY ciudad, session_no
"""
