"""DuckDB reference queries for the curation plans."""

from hourlake.plans.shared_sql import (
    RESPONSES_CTE,
    NOW,
    temperature_band_sql,
    parse_date,
    select_latest,
)

TODAY_FILTER = "fecha = '2024-01-15'"


def _merge_sql(source: str) -> str:
    return f"""
    SELECT *, {temperature_band_sql()} AS categoria_temperatura FROM (
        SELECT *, {NOW} AS transformado_en FROM {source}
        UNION ALL
        SELECT * FROM curated_prior ANTI JOIN {source} USING (ciudad, timestamp_hora)
    )"""


REBUILD_JOB = f"""
SELECT *, {NOW} AS transformado_en, {temperature_band_sql()} AS categoria_temperatura FROM {select_latest(TODAY_FILTER)}
"""

MERGE_JOB = _merge_sql(select_latest(TODAY_FILTER))

CURATED_BACKFILL = _merge_sql(select_latest(f"{parse_date('fecha')} IS NOT NULL"))

INCREMENTAL_MERGE = f"""
WITH winners AS (
    SELECT s.* FROM {select_latest("cargado_en_utc > '2024-01-14T00:00:00'")} s
    LEFT JOIN curated_prior t USING (ciudad, timestamp_hora)
    WHERE t.cargado_en_utc IS NULL OR t.cargado_en_utc < s.cargado_en_utc
)
{_merge_sql("winners")}
"""

DAILY_RUN_JOB = f"""
WITH {RESPONSES_CTE}, appended AS (SELECT * FROM raw_weather UNION ALL SELECT * FROM ingested)
{_merge_sql(select_latest(TODAY_FILTER, "appended"))} WHERE {TODAY_FILTER}
"""
