"""DuckDB reference queries for the weather plans."""

from hourlake.plans.shared_sql import (
    READINGS_CTE,
    temperature_band_sql,
    label,
    select_latest,
)

_KNOWN_TEMPERATURES_CTE = (
    f"{READINGS_CTE}, known AS (SELECT * FROM readings WHERE temperatura_c IS NOT NULL)"
)

CURRENT_CONDITIONS = f"""
WITH {_KNOWN_TEMPERATURES_CTE}, latest AS (
    SELECT *, {temperature_band_sql()} AS categoria_temperatura FROM known WHERE t <= TIMESTAMP '2024-01-15 13:00'
    QUALIFY t = max(t) OVER (PARTITION BY ciudad)
)
SELECT location_id, city, timestamp_hora, temperatura_c, codigo_clima,
    date_diff('hour', t, TIMESTAMP '2024-01-15 13:00') AS age_hours, categoria_temperatura
FROM locations LEFT JOIN latest ON city = ciudad
"""

DAILY_CITY_SUMMARY = f"""
WITH {READINGS_CTE}, counted AS (
    SELECT *, count(codigo_clima) OVER (PARTITION BY ciudad, t::DATE, codigo_clima) AS n_alike
    FROM readings
)
SELECT ciudad, t::DATE AS local_date, count(*) AS n_hours, min(temperatura_c) AS temp_min,
    max(temperatura_c) AS temp_max, avg(temperatura_c) AS temp_mean,
    first(hour(t)::INT ORDER BY temperatura_c DESC, t)
        FILTER (temperatura_c IS NOT NULL) AS hottest_hour,
    avg(humedad_pct) AS humidity_mean, sum(precipitacion_mm) AS precipitation_total,
    max(velocidad_viento_kmh) AS wind_max,
    first(codigo_clima ORDER BY n_alike DESC, codigo_clima DESC) AS main_code
FROM counted GROUP BY ciudad, local_date
"""

BAND_HOURS_ROLLUP = f"""
SELECT ciudad, label_month, count(*) AS n_hours, count(*) FILTER (band = 'Helada') AS n_helada,
    count(*) FILTER (band = 'Fria') AS n_fria, count(*) FILTER (band = 'Templada') AS n_templada,
    count(*) FILTER (band = 'Calida') AS n_calida,
    count(*) FILTER (band = 'Muy calida') AS n_muy_calida,
    count(*) FILTER (temperatura_c IS NULL OR isnan(temperatura_c)) AS n_unknown
FROM (SELECT *, left(timestamp_hora, 7) AS label_month, {temperature_band_sql()} AS band FROM {select_latest()})
GROUP BY CUBE (ciudad, label_month)
"""

BAND_SPELLS = f"""
WITH {_KNOWN_TEMPERATURES_CTE}, banded AS (
    SELECT *, {temperature_band_sql()} AS categoria_temperatura,
        t - to_hours(row_number() OVER (PARTITION BY ciudad, {temperature_band_sql()} ORDER BY t)) AS spell
    FROM known
)
SELECT ciudad, min(timestamp_hora) AS first_label, max(timestamp_hora) AS last_label,
    categoria_temperatura, count(*) AS n_hours, min(temperatura_c) AS temp_min,
    max(temperatura_c) AS temp_max
FROM banded GROUP BY ciudad, categoria_temperatura, spell
"""

RAIN_EVENTS = f"""
WITH {READINGS_CTE}, wet AS (
    SELECT *, date_diff('hour', lag(t) OVER (PARTITION BY ciudad ORDER BY t), t) > 3 AS starts
    FROM readings WHERE precipitacion_mm >= 0.1
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ciudad ORDER BY t) AS event FROM wet
)
SELECT ciudad, min(timestamp_hora) AS first_label, max(timestamp_hora) AS last_label,
    count(*) AS wet_hours, sum(precipitacion_mm) AS total_mm, max(precipitacion_mm) AS peak_mm,
    first(timestamp_hora ORDER BY precipitacion_mm DESC, t) AS peak_label
FROM numbered GROUP BY ciudad, event
"""

ROLLING_DAY_STATS = f"""
WITH {READINGS_CTE}
SELECT r.ciudad, r.timestamp_hora, count(*) OVER day AS n_hours,
    avg(r.temperatura_c) OVER day AS temp_mean, min(r.temperatura_c) OVER day AS temp_min,
    max(r.temperatura_c) OVER day AS temp_max,
    sum(r.precipitacion_mm) OVER day AS precipitation_total,
    r.temperatura_c - y.temperatura_c AS temp_change
FROM readings r LEFT JOIN readings y ON y.ciudad = r.ciudad AND y.t = r.t - INTERVAL 24 HOUR
WINDOW day AS (PARTITION BY r.ciudad ORDER BY r.t RANGE INTERVAL 23 HOUR PRECEDING)
"""

TEMPERATURE_GAP_FILL = f"""
WITH {_KNOWN_TEMPERATURES_CTE}, spans AS (
    SELECT *, date_diff('hour', t, lead(t) OVER in_order) AS steps,
        lead(temperatura_c) OVER in_order AS next
    FROM known WINDOW in_order AS (PARTITION BY ciudad ORDER BY t)
)
SELECT ciudad, timestamp_hora, temperatura_c, false AS filled FROM known
UNION ALL
SELECT ciudad, {label("t + to_hours(step)")},
    (temperatura_c * (steps - step) + next * step) / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM spans WHERE steps <= 7)
"""

TEMPERATURE_ANOMALIES = f"""
WITH {_KNOWN_TEMPERATURES_CTE}
SELECT k.ciudad, k.timestamp_hora, count(*) AS n_baseline, avg(b.temperatura_c) AS baseline_mean,
    stddev_samp(b.temperatura_c) AS baseline_sd,
    CASE WHEN baseline_sd >= 0.001 THEN (k.temperatura_c - baseline_mean) / baseline_sd END
        AS z_score
FROM (SELECT *, t - to_days(unnest(range(1, 15))) AS earlier FROM known) k
JOIN known b ON b.ciudad = k.ciudad AND b.t = k.earlier
GROUP BY k.ciudad, k.timestamp_hora, k.temperatura_c HAVING count(*) >= 5
"""

WIND_ROSE = f"""
WITH {READINGS_CTE}, winds AS (
    SELECT ciudad, velocidad_viento_kmh AS speed,
        if(speed < 1, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
            floor((dir_viento_grados + 22.5) / 45)::INT + 1]) AS sector
    FROM readings WHERE speed >= 0 AND dir_viento_grados BETWEEN 0 AND 360
)
SELECT ciudad, sector, count(*) AS n_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY ciudad) AS share,
    avg(speed) AS speed_mean, max(speed) AS speed_max
FROM winds GROUP BY ciudad, sector
"""

DEGREE_DAYS = f"""
WITH {_KNOWN_TEMPERATURES_CTE}, days AS (
    SELECT ciudad, t::DATE AS local_date, count(*) AS n_hours,
        avg(greatest(18 - temperatura_c, 0)) AS heating,
        avg(greatest(temperatura_c - 18, 0)) AS cooling
    FROM known GROUP BY ALL HAVING count(*) >= 20
)
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM days WINDOW so_far AS (PARTITION BY ciudad ORDER BY local_date)
"""

DAILY_EXTREME_CITIES = f"""
WITH {READINGS_CTE}, entries AS (
    SELECT t::DATE AS local_date, ciudad, timestamp_hora,
        unnest(['hottest', 'coldest', 'windiest']) AS kind, unnest([-1, 1, -1]) AS direction,
        unnest([temperatura_c, temperatura_c, velocidad_viento_kmh]) AS value
    FROM readings
), peaks AS (
    SELECT * FROM entries WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY local_date, kind, ciudad ORDER BY direction * value, timestamp_hora) = 1
)
SELECT local_date, kind,
    (row_number() OVER (
        PARTITION BY local_date, kind ORDER BY direction * value, ciudad))::INT AS place,
    ciudad, value, timestamp_hora
FROM peaks QUALIFY place <= 10
"""
