"""DuckDB SQL reference queries for the monitoring plans."""

from hourlake import schemas
from hourlake.plans.shared_sql import (
    RESPONSES_CTE,
    JSON_TYPES,
    elapsed_parts,
    label,
    parse_hour_label,
    parse_load_timestamp,
)

RESPONSE_WINDOW_CHECK = f"""
WITH {RESPONSES_CTE}, windows AS (
    SELECT response_id, list_distinct(labels) AS labels,
        timezone('UTC', fetched_at)::DATE AS end_date,
        end_date - CASE WHEN days_back BETWEEN 0 AND 36500 THEN days_back ELSE 1 END AS start_date,
        timezone('Europe/Madrid', fetched_at)::DATE AS local_today
    FROM classified WHERE readable
), expected AS (
    SELECT *, [{label("t")} FOR t IN range(
        start_date::TIMESTAMP, (end_date + 1)::TIMESTAMP, INTERVAL 1 HOUR)] AS wanted
    FROM windows
)
SELECT response_id, start_date, end_date, local_today,
    len(wanted) - len(list_intersect(wanted, labels)) AS n_missing,
    len([x FOR x IN labels IF starts_with(x, local_today::VARCHAR)]) AS n_today
FROM expected
"""

_MEMBERS_CTE = """hourlies AS (
    SELECT DISTINCT response_id, location_id,
        (CASE WHEN json_valid(body) THEN body END) -> '$.hourly' AS hourly
    FROM api_responses WHERE http_status < 400 AND json_type(hourly, '$.time') = 'ARRAY'
), members AS (
    SELECT response_id, location_id, hourly -> '$.time[*]' AS times, e.key AS member,
        CASE WHEN e.type = 'ARRAY' THEN e.value -> '$[*]' END AS items
    FROM hourlies, json_each(hourly) e WHERE e.key <> 'time'
)"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {_MEMBERS_CTE}, lengths AS (
    SELECT member, len(items) - len(times) AS surplus FROM members
    UNION ALL SELECT unnest({list(schemas.API_VARIABLE_TO_COLUMN)}), NULL
)
SELECT member, list_contains({list(schemas.API_VARIABLE_TO_COLUMN)}, member) AS requested,
    count(*) FILTER (surplus = 0) AS n_equal, count(*) FILTER (surplus < 0) AS n_short,
    count(*) FILTER (surplus > 0) AS n_long,
    (SELECT count(*) FROM hourlies) - count(surplus) AS n_absent
FROM lengths GROUP BY member
"""

PAYLOAD_LONG_FORMAT = f"""
WITH {_MEMBERS_CTE}, cells AS (
    SELECT response_id, location_id, member, unnest(range(len(times)))::INT AS pos,
        unnest(times) AS time_item, unnest(items) AS item
    FROM members
)
SELECT response_id, pos, member AS variable, location_id, time_item ->> '$' AS timestamp_hora,
    try_cast(item AS DOUBLE) AS value
FROM cells WHERE json_type(time_item) = 'VARCHAR' AND json_type(item) IN ({JSON_TYPES["double"]})
"""

FETCH_HEALTH_HOURLY = """
WITH hours AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
        count(*) AS n_requests,
        count(*) FILTER (http_status IS NULL AND failure = 'timeout') AS n_timeouts,
        count(*) FILTER (http_status IS NULL) - n_timeouts AS n_network_errors,
        count(*) FILTER (http_status >= 400) AS n_http_errors,
        count(*) FILTER (http_status = 429) AS n_throttled,
        list(duration_ms ORDER BY duration_ms)
            FILTER (http_status IS NOT NULL AND duration_ms IS NOT NULL) AS times
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY hour_start
)
SELECT * EXCLUDE (times), times[(len(times) * 50 + 99) // 100] AS p50_ms,
    times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM hours
"""

FETCH_FAILURE_STREAKS = """
WITH attempts AS (
    SELECT *, coalesce(http_status >= 400, true) AS failed, row_number() OVER in_order AS n,
        lead(fetched_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW in_order AS (PARTITION BY location_id ORDER BY fetched_at, response_id)
), failures AS (
    SELECT *, n - row_number() OVER (PARTITION BY location_id ORDER BY n) AS streak
    FROM attempts WHERE failed
)
SELECT first(response_id ORDER BY n) AS first_response_id, location_id,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
    last(next_at ORDER BY n) AS recovered_at
FROM failures GROUP BY location_id, streak
"""

LOCATION_FRESHNESS = f"""
WITH loads AS (
    SELECT ciudad, max(cargado_en_utc) AS last_loaded,
        date_diff('second', last_loaded::TIMESTAMP, TIMESTAMP '2024-01-15 12:00:00') AS age
    FROM raw_weather WHERE {parse_load_timestamp()} IS NOT NULL GROUP BY ciudad
)
SELECT location_id, city, last_loaded, {elapsed_parts("age")},
    CASE WHEN age IS NULL THEN 'never' WHEN age > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM locations LEFT JOIN loads ON city = ciudad
"""

REFETCH_PLAN = f"""
WITH known AS (
    SELECT ciudad AS city, {parse_hour_label()}::DATE AS day, count(DISTINCT timestamp_hora) AS hours
    FROM raw_weather WHERE isfinite(temperatura_c) GROUP BY ALL
), days AS (
    SELECT location_id, city, DATE '2024-01-02' + unnest(range(14))::INT AS day FROM locations
    WHERE city IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), incomplete AS (
    SELECT location_id, day, 24 - coalesce(hours, 0) AS missing,
        day - (row_number() OVER (PARTITION BY location_id ORDER BY day))::INT AS run
    FROM days LEFT JOIN known USING (city, day) WHERE missing > 0
)
SELECT location_id, min(day) AS start_date, max(day) AS end_date,
    sum(missing)::BIGINT AS hours_missing
FROM incomplete GROUP BY location_id, run
"""

LOCATION_NAME_CONFLICTS = r"""
WITH folded AS (
    SELECT *, min(location_id) OVER (PARTITION BY folded_name) AS first_id FROM (
        SELECT *, trim(regexp_replace(lower(nfc_normalize(city)), '[\s\v]+', ' ', 'g'), ' ')
            AS folded_name
        FROM locations WHERE city IS NOT NULL
    )
)
SELECT e.location_id, folded_name, first_id,
    CASE WHEN e.lat IS NOT DISTINCT FROM l.lat AND e.lon IS NOT DISTINCT FROM l.lon
        THEN if(e.city = l.city, 'repeat', 'respelled')
        ELSE if(e.city = l.city, 'collision', 'namesake') END AS conflict
FROM folded e JOIN locations l ON l.location_id = e.first_id WHERE e.location_id <> first_id
"""
