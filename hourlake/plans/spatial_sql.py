"""DuckDB reference queries for the spatial plans, using brute-force pairwise distances."""

from hourlake.plans.shared_sql import READINGS_CTE


def _haversine_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({b}.lat - {a}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ** 2
    )))"""


_VALID_LOCATIONS_CTE = (
    "places AS MATERIALIZED (FROM locations WHERE abs(lat) <= 90 AND abs(lon) <= 180)"
)
_GEOLOCATED_READINGS_CTE = f"""{READINGS_CTE}, placed AS MATERIALIZED (
    SELECT *, latitud AS lat, longitud AS lon FROM readings
    WHERE abs(latitud) <= 90 AND abs(longitud) <= 180
), known AS (SELECT * FROM placed WHERE temperatura_c IS NOT NULL)"""

# Connected components: propagate the minimum id along the bidirectional edges (a, b) until convergence.
_COMPONENTS_CTE = """components(id, component) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT e.b, min(c.component)
    FROM components c JOIN edges e ON e.a = c.id JOIN recurring.components r ON r.id = e.b
    WHERE c.component < r.component GROUP BY e.b
)"""

NEAREST_LOCATIONS = f"""
WITH {_VALID_LOCATIONS_CTE}, pairs AS (
    SELECT a.location_id, b.location_id AS neighbour_id, {_haversine_km("a", "b")} AS km,
        round(km * 1000)::BIGINT AS distance_m
    FROM places a JOIN places b ON a.location_id <> b.location_id WHERE km <= 50
)
SELECT location_id,
    (row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id))::INT AS place,
    neighbour_id, distance_m
FROM pairs QUALIFY place <= 3
"""

LOCATION_REGIONS = f"""
WITH RECURSIVE {_VALID_LOCATIONS_CTE}, nodes AS (SELECT location_id AS id FROM places), edges AS (
    SELECT p.location_id AS a, q.location_id AS b
    FROM places p JOIN places q ON {_haversine_km("p", "q")} <= 25
), {_COMPONENTS_CTE}
SELECT location_id, component AS region_id,
    nullif(count(component) OVER (PARTITION BY component), 0) AS region_size
FROM locations LEFT JOIN components ON id = location_id
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE {_GEOLOCATED_READINGS_CTE}, nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY t, ciudad) AS id
    FROM readings WHERE precipitacion_mm >= 0.1
), sited AS MATERIALIZED (
    SELECT id, t, lat, lon FROM nodes JOIN placed USING (ciudad, t)
), edges AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b FROM sited p JOIN sited q USING (t) WHERE {_haversine_km("p", "q")} <= 25
    UNION ALL
    SELECT p.id, q.id FROM nodes p JOIN nodes q USING (ciudad)
    WHERE abs(date_diff('hour', p.t, q.t)) = 1
), {_COMPONENTS_CTE}
SELECT min(timestamp_hora) AS first_label, arg_min(ciudad, id) AS first_city,
    max(timestamp_hora) AS last_label, count(DISTINCT ciudad) AS n_cities, count(*) AS n_readings,
    sum(precipitacion_mm) AS total_mm
FROM nodes JOIN components USING (id) GROUP BY component
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH {_GEOLOCATED_READINGS_CTE}, sites AS (SELECT DISTINCT lat, lon FROM known), near AS MATERIALIZED (
    SELECT p.lat, p.lon, q.lat AS other_lat, q.lon AS other_lon
    FROM sites p JOIN sites q ON {_haversine_km("p", "q")} <= 50
), reaching AS MATERIALIZED (
    SELECT ciudad, timestamp_hora, t, temperatura_c, other_lat, other_lon
    FROM known JOIN near USING (lat, lon)
)
SELECT a.ciudad, a.timestamp_hora, a.temperatura_c, count(*) AS n_neighbours,
    median(b.temperatura_c) AS neighbour_median,
    round(abs(a.temperatura_c - neighbour_median), 2) > 8 AS suspect
FROM reaching a
JOIN known b ON b.t = a.t AND b.lat = other_lat AND b.lon = other_lon AND b.ciudad <> a.ciudad
GROUP BY a.ciudad, a.timestamp_hora, a.temperatura_c HAVING count(*) >= 2
"""

TEMPERATURE_GRID = f"""
WITH {_GEOLOCATED_READINGS_CTE}, sites AS (SELECT DISTINCT lat, lon FROM known), nodes AS (
    SELECT lat, unnest(range(-360, 360)) / 2 AS lon
    FROM (SELECT unnest(range(-179, 180)) / 2 AS lat)
), near AS MATERIALIZED (
    SELECT s.lat, s.lon, n.lat AS grid_lat, n.lon AS grid_lon, {_haversine_km("s", "n")} AS km,
        1 / greatest(km, 1) ** 2 AS weight
    FROM sites s JOIN nodes n ON n.lat BETWEEN s.lat - 0.5 AND s.lat + 0.5 WHERE km <= 50
)
SELECT timestamp_hora, grid_lat, grid_lon, count(*) AS n_readings,
    sum(weight * temperatura_c) / sum(weight) AS temperatura_c
FROM known JOIN near USING (lat, lon) GROUP BY ALL
"""

SPATIAL_GAP_FILL = f"""
WITH RECURSIVE {READINGS_CTE}, {_VALID_LOCATIONS_CTE}, edges AS MATERIALIZED (
    SELECT p.location_id AS a, q.location_id AS b
    FROM places p JOIN places q ON {_haversine_km("p", "q")} <= 25
), slots AS (
    SELECT location_id, city AS ciudad,
        printf('2024-01-15T%02d:00', unnest(range(24))) AS timestamp_hora
    FROM places
), filled(location_id, timestamp_hora, temperatura_c, fill_round)
USING KEY (location_id, timestamp_hora) AS (
    SELECT location_id, timestamp_hora, temperatura_c, 0
    FROM slots JOIN readings USING (ciudad, timestamp_hora) WHERE temperatura_c IS NOT NULL
    UNION ALL
    SELECT e.b, f.timestamp_hora, avg(f.temperatura_c), max(f.fill_round) + 1
    FROM recurring.filled f JOIN edges e ON e.a = f.location_id
    ANTI JOIN recurring.filled g ON g.location_id = e.b AND g.timestamp_hora = f.timestamp_hora
    GROUP BY e.b, f.timestamp_hora
)
SELECT location_id, timestamp_hora, temperatura_c, fill_round
FROM slots LEFT JOIN filled USING (location_id, timestamp_hora)
"""
