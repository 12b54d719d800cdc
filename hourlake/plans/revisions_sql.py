"""DuckDB reference queries for the revision plans."""

from hourlake import schemas
from hourlake.plans.shared_sql import (
    MEASURES,
    NEWEST_FIRST,
    temperature_band_sql,
    parse_date,
    floor_div,
    to_local_time,
    select_latest,
    parse_hour_label,
    parse_load_timestamp,
)

_VALUE_COLUMNS = [
    name for name in schemas.RAW_COLUMNS if name not in schemas.KEY_COLUMNS
]
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _VALUE_COLUMNS
)

VERSION_RANK = f"""
SELECT *, row_number() OVER (PARTITION BY ciudad, timestamp_hora ORDER BY {NEWEST_FIRST}) AS rn
FROM raw_weather
"""

MERGE_PREVIEW = f"""
SELECT s.ciudad, s.timestamp_hora,
    CASE WHEN t.ciudad IS NULL THEN 'insert' ELSE 'update' END AS action,
    t.cargado_en_utc AS old_loaded, s.cargado_en_utc AS new_loaded,
    CASE WHEN t.ciudad IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
    old_loaded IS NOT NULL AND coalesce(new_loaded < old_loaded, true) AS goes_back
FROM {select_latest("fecha = '2024-01-15'")} s
LEFT JOIN curated_prior t ON s.ciudad = t.ciudad AND s.timestamp_hora = t.timestamp_hora
"""

CURATED_AS_OF = f"""
SELECT *, {temperature_band_sql()} AS categoria_temperatura, (
    SELECT min(cargado_en_utc) FROM raw_weather r
    WHERE r.ciudad = k.ciudad AND r.timestamp_hora = k.timestamp_hora
        AND r.cargado_en_utc > '2024-01-14T12:00:00'
) AS superseded_at
FROM {select_latest("cargado_en_utc <= '2024-01-14T12:00:00'")} k
"""

_IS_REVISED = " OR ".join(
    f"{m} IS DISTINCT FROM lag({m}) OVER in_order" for m in schemas.MEASURE_COLUMNS
)

VERSION_HISTORY = f"""
WITH loads AS (
    SELECT * FROM raw_weather WHERE cargado_en_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, timestamp_hora, cargado_en_utc ORDER BY {NEWEST_FIRST}) = 1
), marked AS (
    SELECT *, row_number() OVER in_order = 1 OR {_IS_REVISED} AS starts FROM loads
    WINDOW in_order AS (PARTITION BY ciudad, timestamp_hora ORDER BY cargado_en_utc)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY ciudad, timestamp_hora ORDER BY cargado_en_utc) AS version_no
    FROM marked
)
SELECT ciudad, timestamp_hora, version_no, {MEASURES}, min(cargado_en_utc) AS valid_from,
    lead(min(cargado_en_utc)) OVER (
        PARTITION BY ciudad, timestamp_hora ORDER BY version_no) AS valid_to,
    count(*) AS n_loads
FROM numbered GROUP BY ciudad, timestamp_hora, version_no, {MEASURES}
"""


def _latest_valid_value(column: str, measure: str) -> str:
    return (
        f"first({column} ORDER BY cargado_en_utc DESC NULLS LAST, r.{measure} DESC) "
        f"FILTER (isfinite(r.{measure}::DOUBLE))"
    )


_LATEST_VALID_MEASURES = ", ".join(
    f"{_latest_valid_value(f'r.{m}', m)} AS {m}" for m in schemas.MEASURE_COLUMNS
)

LATEST_KNOWN_VALUES = f"""
SELECT *, {temperature_band_sql()} AS categoria_temperatura FROM (
    SELECT ciudad, timestamp_hora, {_LATEST_VALID_MEASURES},
        {_latest_valid_value("cargado_en_utc", "temperatura_c")} AS temperature_loaded
    FROM raw_weather r GROUP BY ciudad, timestamp_hora
)
"""

CURATED_RECONCILIATION = f"""
WITH classed AS (
    SELECT coalesce(s.ciudad, t.ciudad) AS ciudad,
        left(coalesce(s.timestamp_hora, t.timestamp_hora), 10) AS label_day,
        CASE WHEN t.ciudad IS NULL THEN 'missing' WHEN s.ciudad IS NULL THEN 'orphan'
            WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'same'
            WHEN t.cargado_en_utc IS NOT NULL
                AND coalesce(t.cargado_en_utc > s.cargado_en_utc, true) THEN 'ahead'
            ELSE 'stale' END AS class
    FROM {select_latest()} s
    FULL JOIN curated_prior t ON s.ciudad = t.ciudad AND s.timestamp_hora = t.timestamp_hora
)
SELECT ciudad, label_day, count(*) FILTER (class = 'missing') AS n_missing,
    count(*) FILTER (class = 'orphan') AS n_orphan, count(*) FILTER (class = 'same') AS n_same,
    count(*) FILTER (class = 'ahead') AS n_ahead, count(*) FILTER (class = 'stale') AS n_stale
FROM classed GROUP BY ALL
"""

MISSED_REVISIONS = f"""
WITH usable AS (
    SELECT *, {to_local_time(parse_load_timestamp())}::DATE <= {parse_date("fecha")} AS timely
    FROM raw_weather WHERE timely IS NOT NULL
)
SELECT ciudad, timestamp_hora, p.temperatura_c AS published_temp, f.temperatura_c AS final_temp,
    {temperature_band_sql("published_temp")} AS published_band, {temperature_band_sql("final_temp")} AS final_band,
    f.cargado_en_utc AS final_loaded
FROM {select_latest("timely", "usable")} p JOIN {select_latest("true", "usable")} f USING (ciudad, timestamp_hora)
WHERE published_temp IS DISTINCT FROM final_temp
"""

FORECAST_ERROR_BY_LEAD = f"""
WITH usable AS (
    SELECT DISTINCT *, {parse_hour_label()} AS t, {parse_load_timestamp()} AS loaded FROM raw_weather
    WHERE t IS NOT NULL AND loaded IS NOT NULL AND isfinite(temperatura_c)
), early AS (
    SELECT date_diff('second', {to_local_time("loaded")}, t) AS ahead,
        temperatura_c - first(temperatura_c) OVER final_first AS error
    FROM usable
    WINDOW final_first AS (
        PARTITION BY ciudad, timestamp_hora ORDER BY loaded DESC, temperatura_c DESC)
    QUALIFY loaded < first(loaded) OVER final_first
)
SELECT {floor_div("ahead", 3600)} AS lead_hours, count(*) AS n_versions, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM early GROUP BY lead_hours
"""

DUPLICATE_AUDIT = """
WITH versions AS (
    SELECT *, rank() OVER (
        PARTITION BY ciudad, timestamp_hora ORDER BY cargado_en_utc DESC NULLS LAST) AS place
    FROM (SELECT *, count(*) AS copies FROM raw_weather GROUP BY ALL)
), keys AS (
    SELECT timestamp_hora, sum(copies) AS n_all, count(*) AS n_different,
        count(*) FILTER (place = 1) > 1 AS tied
    FROM versions GROUP BY ciudad, timestamp_hora
)
SELECT left(timestamp_hora, 10) AS label_day, sum(n_all)::BIGINT AS n_rows,
    sum(n_different)::BIGINT AS n_distinct_rows, count(*) AS n_keys,
    max(n_all)::BIGINT AS max_versions, count(*) FILTER (tied) AS n_tied_keys
FROM keys GROUP BY label_day
"""
