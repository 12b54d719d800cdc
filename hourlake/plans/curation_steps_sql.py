"""DuckDB reference queries for the individual curation steps."""

from hourlake.plans.curation_sql import REBUILD_JOB, TODAY_FILTER
from hourlake.plans.shared_sql import (
    NOW,
    temperature_band_sql,
    parse_date,
    select_latest,
)

LABEL_DATE = (
    "SELECT ciudad, timestamp_hora, left(timestamp_hora, 10) AS fecha FROM raw_weather"
)

LABEL_HOUR = r"""
SELECT ciudad, timestamp_hora,
    try_cast(regexp_extract(timestamp_hora, '(?s)^.{11}(\d\d)', 1) AS BIGINT) AS hora
FROM raw_weather
"""

DAY_FILTER_DIRECT = f"SELECT * FROM raw_weather WHERE {TODAY_FILTER}"

DAY_FILTER_CAST = (
    f"SELECT * FROM raw_weather WHERE {parse_date('fecha')} = DATE '2024-01-15'"
)

LATEST_PER_KEY = f"SELECT * FROM {select_latest()}"

TEMPERATURE_BAND = f"""
SELECT ciudad, timestamp_hora, cargado_en_utc, temperatura_c, {temperature_band_sql()} AS categoria_temperatura
FROM raw_weather
"""

TRANSFORM_STAMP = f"""
SELECT ciudad, timestamp_hora, cargado_en_utc, {NOW} AS transformado_en FROM raw_weather
"""

CURATED_PROJECTION = REBUILD_JOB

MERGE_MATCHED_UPDATE = f"""
SELECT * FROM ({REBUILD_JOB}) SEMI JOIN curated_prior USING (ciudad, timestamp_hora)
"""

MERGE_UNMATCHED_INSERT = f"""
SELECT * FROM ({REBUILD_JOB}) ANTI JOIN curated_prior USING (ciudad, timestamp_hora)
"""

MERGE_UPSERT = f"""
SELECT *, 'update' AS action FROM ({MERGE_MATCHED_UPDATE})
UNION ALL SELECT *, 'insert' FROM ({MERGE_UNMATCHED_INSERT})
UNION ALL
SELECT *, {temperature_band_sql()}, 'keep'
FROM curated_prior ANTI JOIN ({REBUILD_JOB}) USING (ciudad, timestamp_hora)
"""
