"""Column names and schemas of the weather tables.

The stored column names are in Spanish because downstream consumers depend on them.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CITY = "ciudad"
LATITUDE = "latitud"
LONGITUDE = "longitud"
HOUR_LABEL = "timestamp_hora"
LABEL_DATE = "fecha"
LABEL_HOUR = "hora"
TEMPERATURE = "temperatura_c"
HUMIDITY = "humedad_pct"
APPARENT_TEMPERATURE = "temp_aparente_c"
PRECIPITATION = "precipitacion_mm"
WIND_SPEED = "velocidad_viento_kmh"
WIND_DIRECTION = "dir_viento_grados"
WEATHER_CODE = "codigo_clima"
LOADED_AT = "cargado_en_utc"
TRANSFORMED_AT = "transformado_en"
TEMPERATURE_BAND = "categoria_temperatura"


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TYPES = {
    CITY: StringType(),
    LATITUDE: DoubleType(),
    LONGITUDE: DoubleType(),
    HOUR_LABEL: StringType(),
    LABEL_DATE: StringType(),
    LABEL_HOUR: LongType(),
    TEMPERATURE: DoubleType(),
    HUMIDITY: DoubleType(),
    APPARENT_TEMPERATURE: DoubleType(),
    PRECIPITATION: DoubleType(),
    WIND_SPEED: DoubleType(),
    WIND_DIRECTION: DoubleType(),
    WEATHER_CODE: LongType(),
    LOADED_AT: StringType(),
}
RAW_COLUMNS = list(RAW_TYPES)

# The business key. Both columns are required.
KEY_COLUMNS = [CITY, HOUR_LABEL]

# Maps the API's hourly variables, in request order, to their target columns.
API_VARIABLE_TO_COLUMN = {
    "temperature_2m": TEMPERATURE,
    "relative_humidity_2m": HUMIDITY,
    "apparent_temperature": APPARENT_TEMPERATURE,
    "precipitation": PRECIPITATION,
    "wind_speed_10m": WIND_SPEED,
    "wind_direction_10m": WIND_DIRECTION,
    "weather_code": WEATHER_CODE,
}
MEASURE_COLUMNS = list(API_VARIABLE_TO_COLUMN.values())

RAW = build_schema(RAW_TYPES)
CURATED_WITHOUT_BAND = build_schema(RAW_TYPES | {TRANSFORMED_AT: TimestampType()})
CURATED = build_schema(
    RAW_TYPES | {TRANSFORMED_AT: TimestampType(), TEMPERATURE_BAND: StringType()}
)

LOCATIONS = build_schema(
    {
        "location_id": LongType(),
        "city": StringType(),
        "lat": DoubleType(),
        "lon": DoubleType(),
    }
)
RESPONSES = build_schema(
    {
        "response_id": LongType(),
        "run_id": LongType(),
        "location_id": LongType(),
        "fetched_at": TimestampType(),
        "days_back": IntegerType(),
        "http_status": IntegerType(),
        "failure": StringType(),
        "duration_ms": LongType(),
        "body": StringType(),
    }
)
LOAD_BATCHES = build_schema(
    {"batch_id": LongType(), "submitted_at": TimestampType(), "modo": StringType()}
)
LOAD_LINES = build_schema(
    {"batch_id": LongType(), "line_no": LongType(), "line_text": StringType()}
)
SNAPSHOT_FILES = build_schema(
    {"snapshot_id": LongType(), "saved_at": TimestampType(), "file_text": StringType()}
)
ELAPSED_RUNS = build_schema(
    {
        "task_id": LongType(),
        "started_at": TimestampType(),
        "diff_date": StringType(),
        "diff_naive": TimestampNTZType(),
        "diff_aware": TimestampType(),
    }
)

# Output schemas of the streaming queries.
DAILY_EXTREMES = build_schema(
    {
        CITY: StringType(),
        "local_date": DateType(),
        "n_hours": LongType(),
        "temp_min": DoubleType(),
        "temp_max": DoubleType(),
        "frost_hours": LongType(),
        "precipitation_total": DoubleType(),
    }
)
BAND_CHANGES = build_schema(
    dict.fromkeys([*KEY_COLUMNS, LOADED_AT, "old_band", "new_band"], StringType())
    | {TEMPERATURE: DoubleType()}
)
RECOVERIES = build_schema(
    {
        "response_id": LongType(),
        "location_id": LongType(),
        "failed_at": TimestampType(),
        "recovered_by": LongType(),
        "recovered_at": TimestampType(),
    }
)
LOAD_WINDOWS = build_schema(
    {
        "window_start": TimestampType(),
        "n_rows": LongType(),
        "n_null_temperature": LongType(),
        "newest_label": StringType(),
    }
)
LOAD_SESSIONS = build_schema(
    {
        CITY: StringType(),
        "first_loaded": StringType(),
        "last_loaded": StringType(),
        "n_rows": LongType(),
        "first_label": StringType(),
        "last_label": StringType(),
    }
)
