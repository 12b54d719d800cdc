"""Standardize the names of cities that were loaded under multiple spellings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from hourlake.analytics.coverage import folded_name
from hourlake.operators.versions import VERSION_ORDER, latest_per_key
from hourlake.schemas import CITY, KEY_COLUMNS, LATITUDE, LONGITUDE, TRANSFORMED_AT
from hourlake.session import stored
from hourlake.sources.tables import Table

log = logging.getLogger(__name__)

_LOCATION_KEY = [CITY, LATITUDE, LONGITUDE]
_RENAMED = "renamed_cities"
_RENAMED_SCHEMA = (
    f"{CITY} string, {LATITUDE} double, {LONGITUDE} double, new_name string"
)


def repair_city_names(locations: DataFrame, raw: Table, curated: Table) -> DataFrame:
    """Standardize city names in both tables and return all old-to-new mappings applied so far.

    Locations with the same normalized name and coordinates are one city, and its first entry gives
    the canonical spelling. The raw table keeps all its rows; curated rows whose keys collide after
    the rename are deduplicated, keeping the latest. Each table is updated atomically and only for
    the affected days. The repair is idempotent, so it is safe to rerun after an interruption.
    """
    canonical_names = stored(
        locations.dropna(subset="city")
        .select("*", folded_name(col("city")).alias("folded"))
        .groupBy("folded", col("lat").alias(LATITUDE), col("lon").alias(LONGITUDE))
        .agg(min_by("city", "location_id").alias("new_name"))
    )
    _rename_cities_in_table(raw.pinned(), canonical_names, one_per_key=False)
    _rename_cities_in_table(curated.pinned(), canonical_names, one_per_key=True)
    raw_log, curated_log = (
        table.log(_RENAMED, _RENAMED_SCHEMA) for table in (raw, curated)
    )
    return raw_log.union(curated_log).distinct()


def _rename_cities_in_table(
    table: Table, canonical_names: DataFrame, one_per_key: bool
) -> None:
    locations = table.read().select(*_LOCATION_KEY).distinct()
    renames = stored(
        locations.withColumn("folded", folded_name(col(CITY)))
        .join(canonical_names, ["folded", LATITUDE, LONGITUDE])
        .where(col(CITY) != col("new_name"))
        .select(*_LOCATION_KEY, "new_name")
    )
    days = table.days_of(table.read().join(renames, _LOCATION_KEY, "left_semi"))
    if not days:
        return
    rows = table.read(days).join(renames, _LOCATION_KEY, "left")
    rows = rows.withColumn(CITY, coalesce("new_name", CITY))
    if one_per_key:
        rows = latest_per_key(rows, KEY_COLUMNS, [*VERSION_ORDER, TRANSFORMED_AT])
    table.replace_days(days, rows, logs={_RENAMED: renames})
    log.info("renamed cities on %d days of %s", len(days), table.location)
