"""DuckDB SQL reference queries for the loading plans."""

from hourlake.plans.shared_sql import (
    RECORD_VALIDATION_COLUMNS,
    NEWEST_FIRST,
    RAW_COLUMNS,
    RECORDS_CTE,
    select_latest,
)

# The `era` column is the running count of table truncations.
_BATCHES_CTE = f"""{RECORDS_CTE}, classified AS (
    SELECT batch_id, submitted_at, count(line_no) AS n_records, count(reason) AS n_invalid,
        CASE WHEN n_records = 0 THEN 'empty'
            WHEN modo NOT IN ('WRITE_APPEND', 'WRITE_TRUNCATE') THEN 'bad_mode'
            WHEN n_invalid > 0 THEN 'rejected'
            WHEN modo = 'WRITE_TRUNCATE' THEN 'replaced' ELSE 'appended' END AS status,
        CASE WHEN status IN ('replaced', 'appended') THEN n_records ELSE 0 END AS rows_loaded
    FROM load_batches LEFT JOIN records USING (batch_id)
    GROUP BY batch_id, submitted_at, modo
), batches AS (
    SELECT *, count(*) FILTER (status = 'replaced') OVER (ORDER BY submitted_at, batch_id) AS era
    FROM classified
)"""

BATCH_LOAD_JOB = f"""
WITH {_BATCHES_CTE}
SELECT {RAW_COLUMNS} FROM records JOIN batches USING (batch_id)
WHERE rows_loaded > 0 AND era = (SELECT max(era) FROM batches)
"""

BATCH_LOAD_REPORT = f"""
WITH {_BATCHES_CTE}
SELECT batch_id, n_records, n_invalid, status, rows_loaded,
    sum(rows_loaded) OVER (PARTITION BY era ORDER BY submitted_at, batch_id)::BIGINT AS table_rows
FROM batches
"""

LOAD_LINE_REJECTS = f"""
WITH {RECORDS_CTE}
SELECT batch_id, line_no, reason,
    CASE WHEN reason <> 'not_object' THEN coalesce(mistyped, missing) END AS column_name, line_text
FROM records WHERE reason IS NOT NULL
"""

RAW_APPEND_LOAD = f"""
WITH {RECORDS_CTE}
SELECT left(timestamp_hora, 10) AS label_day, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (
    SELECT timestamp_hora, false AS added FROM raw_weather
    UNION ALL SELECT timestamp_hora, true FROM records WHERE reason IS NULL
)
GROUP BY label_day
"""

JSON_SNAPSHOT_EXPORT = (
    "SELECT * FROM raw_weather WHERE starts_with(cargado_en_utc, '2024-01-15')"
)

SNAPSHOT_RESTORE = f"""
WITH elements AS (
    SELECT snapshot_id,
        unnest((CASE WHEN json_valid(file_text) THEN file_text END) -> '$[*]') AS doc
    FROM snapshot_files
), records AS (SELECT snapshot_id, {RECORD_VALIDATION_COLUMNS} FROM elements)
(SELECT {RAW_COLUMNS} FROM records QUALIFY count(reason) OVER (PARTITION BY snapshot_id) = 0)
EXCEPT SELECT * FROM raw_weather
"""

RAW_COMPACTION = f"""
SELECT DISTINCT * FROM raw_weather WHERE timestamp_hora >= '2024-01-08'
UNION ALL SELECT * FROM {select_latest("timestamp_hora < '2024-01-08'")}
"""

EXISTING_TABLE_LOAD = f"""
WITH {RECORDS_CTE}, valid AS (FROM records WHERE reason IS NULL), held AS (
    SELECT unnest(['append', 'view']) AS target, ciudad, timestamp_hora, false AS added
    FROM raw_weather
    UNION ALL SELECT unnest(['truncate', 'mistyped']), ciudad, timestamp_hora, false
    FROM curated_prior
    UNION ALL SELECT unnest(['append', 'truncate']), ciudad, timestamp_hora, true FROM valid
), judged AS (
    SELECT *,
        CASE WHEN (SELECT count(*) FROM valid) = 0 THEN 'empty'
            WHEN target IN ('mistyped', 'view') THEN 'refused' ELSE 'loaded' END AS status
    FROM held
)
SELECT target, left(timestamp_hora, 10) AS label_day, status,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_loaded,
    count(*) FILTER (stays) AS rows_after, count(DISTINCT ciudad) FILTER (stays) AS n_cities
FROM (SELECT *, added OR target <> 'truncate' OR status = 'empty' AS stays FROM judged)
GROUP BY ALL
"""


def _normalize_name(column: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t-\r]+', ' ', 'g'), ' ')"


def _with_canonical_city_names(table: str) -> str:
    return f"""(
        SELECT {table}.* REPLACE (coalesce(name, ciudad) AS ciudad) FROM {table}
        LEFT JOIN towns ON folded = {_normalize_name("ciudad")} AND lat = latitud AND lon = longitud
    )"""


CITY_NAME_REPAIR = f"""
WITH towns AS (
    SELECT {_normalize_name("city")} AS folded, lat, lon, arg_min(city, location_id) AS name
    FROM locations GROUP BY ALL
), versions AS (
    SELECT ciudad, timestamp_hora, count(*) AS raw_rows FROM {_with_canonical_city_names("raw_weather")} GROUP BY ALL
)
SELECT {RAW_COLUMNS}, transformado_en, coalesce(raw_rows, 0) AS raw_rows
FROM {_with_canonical_city_names("curated_prior")} LEFT JOIN versions USING (ciudad, timestamp_hora)
QUALIFY row_number() OVER (
    PARTITION BY ciudad, timestamp_hora ORDER BY {NEWEST_FIRST}, transformado_en DESC) = 1
"""
