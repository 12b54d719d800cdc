"""Convert the API's JSON responses to raw rows.

Responses are columnar: ``hourly.time`` lists the hour labels, and each variable is a parallel
array. Parsing stays in the JVM and reads each body once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from hourlake.functions.clock import load_stamp
from hourlake.functions.documents import json_type, parse_json_strict
from hourlake.functions.labels import label_day, extract_label_hour
from hourlake.operators.columns import computed_once
from hourlake.operators.versions import latest_per_key
from hourlake.schemas import (
    CITY,
    HOUR_LABEL,
    LABEL_DATE,
    LABEL_HOUR,
    LATITUDE,
    LOADED_AT,
    LONGITUDE,
    RAW_TYPES,
    API_VARIABLE_TO_COLUMN,
    build_schema,
)

# Request outcomes, in evaluation order.
TIMEOUT = "timeout"
NETWORK_ERROR = "network_error"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
EMPTY = "empty"
NO_CITY = "no_city"
OK = "ok"

# Run statuses.
RUN_ABORTED = "aborted"
RUN_WITHOUT_ROWS = "no_rows"
RUN_LOADED = "loaded"

_ARRAY_TYPES = {
    variable: ArrayType(RAW_TYPES[column])
    for variable, column in API_VARIABLE_TO_COLUMN.items()
}
_PAYLOAD_SCHEMA = build_schema(
    {"hourly": build_schema({"time": VariantType()} | _ARRAY_TYPES)}
)


def is_successful_response() -> Column:
    """Return whether the API responded with a non-error HTTP status. Never null."""
    return col("http_status").isNotNull() & (col("http_status") < 400)


def request_failure_reason() -> Column:
    """Return the reason a request failed, or null if it succeeded."""
    return (
        when(col("http_status") >= 400, HTTP_ERROR)
        .when(col("http_status").isNull() & (col("failure") == TIMEOUT), TIMEOUT)
        .when(col("http_status").isNull(), NETWORK_ERROR)
    )


def decode(responses: DataFrame) -> DataFrame:
    """Parse each body into ``labels`` (never null), one array per variable and a ``readable`` flag.

    A body is readable if it is a JSON object whose known fields are missing, null or correctly
    typed. Bodies of failed requests are never parsed, even if they are valid.
    """
    payload = when(
        is_successful_response(), parse_json_strict(col("body"), _PAYLOAD_SCHEMA)
    )
    time = col("payload.hourly.time")
    has_valid_time_type = json_type(time).isin("VOID", "ARRAY<VOID>", "ARRAY<STRING>")
    return computed_once(responses, "payload", payload).select(
        *responses.columns,
        (col("payload").isNotNull() & has_valid_time_type).alias("readable"),
        coalesce(time.try_cast("array<string>"), array()).alias("labels"),
        *(
            col("payload.hourly")[variable].alias(variable)
            for variable in API_VARIABLE_TO_COLUMN
        ),
    )


def classify(responses: DataFrame) -> DataFrame:
    """Decode each response and add its ``outcome`` and loadable row count, ``n_rows``."""
    has_invalid_hour = exists(
        "labels", lambda label: extract_label_hour(label).isNull()
    )
    payload_outcome = (
        when(~col("readable") | has_invalid_hour, MALFORMED)
        .when(size("labels") == 0, EMPTY)
        .otherwise(OK)
    )
    classified_df = computed_once(
        decode(responses),
        "outcome",
        coalesce(request_failure_reason(), payload_outcome),
    )
    n_rows = when(col("outcome") == OK, size("labels")).otherwise(0)
    return classified_df.withColumn("n_rows", n_rows.cast("long"))


def join_locations(classified_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``city``, ``lat`` and ``lon`` to each response. Those without a city load no rows."""
    is_missing_city = (col("outcome") == OK) & col("city").isNull()
    lookup_df = locations.select("location_id", "city", "lat", "lon")
    return classified_df.join(lookup_df, "location_id", "left").withColumns(
        {
            "outcome": when(is_missing_city, NO_CITY).otherwise(col("outcome")),
            "n_rows": when(is_missing_city, 0).otherwise(col("n_rows")),
        }
    )


def answers(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Classify responses, join locations and deduplicate. Keep ``body`` only if no rows load.

    Bodies are decoded before the shuffle. Redeliveries are exact copies, so the ID identifies them.
    """
    rejected_body = when(col("outcome") != OK, col("body"))
    return deduplicate_responses(
        join_locations(classify(responses), locations).withColumn("body", rejected_body)
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per ``response_id``."""
    return latest_per_key(responses, ["response_id"], ["location_id"])


def unnest(decoded_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Explode to one row per label, with its ``pos``, variable values and ``passthrough_cols``.

    Only the labels determine the row count: short or missing arrays yield nulls, and extra
    values are ignored.
    """
    passthrough_names = decoded_df.select(*passthrough_cols).columns
    return (
        decoded_df.select(*passthrough_cols, "labels", *API_VARIABLE_TO_COLUMN)
        .select("*", posexplode("labels").alias("pos", HOUR_LABEL))
        .select(
            *passthrough_names,
            "pos",
            HOUR_LABEL,
            *(get(name, col("pos")).alias(name) for name in API_VARIABLE_TO_COLUMN),
        )
    )


def raw_rows(enriched_df: DataFrame) -> DataFrame:
    """Flatten valid responses into the 14 raw columns, using the requested coordinates."""
    valid_df = computed_once(
        enriched_df.where(col("outcome") == OK),
        LOADED_AT,
        load_stamp(col("fetched_at")),
    )
    return unnest(valid_df, "city", "lat", "lon", LOADED_AT).select(
        col("city").alias(CITY),
        col("lat").alias(LATITUDE),
        col("lon").alias(LONGITUDE),
        HOUR_LABEL,
        label_day(col(HOUR_LABEL)).alias(LABEL_DATE),
        extract_label_hour(col(HOUR_LABEL)).alias(LABEL_HOUR),
        *(
            col(variable).alias(column)
            for variable, column in API_VARIABLE_TO_COLUMN.items()
        ),
        LOADED_AT,
    )


def count_missing_values() -> Column:
    """Count the null measurements in the rows that a classified response loads."""
    n_rows = col("n_rows").cast("int")
    non_null_counts = (
        coalesce(array_size(array_compact(F.slice(name, 1, n_rows))), lit(0))
        for name in API_VARIABLE_TO_COLUMN
    )
    return col("n_rows") * len(API_VARIABLE_TO_COLUMN) - sum(non_null_counts)


def summarise_runs(enriched_df: DataFrame) -> DataFrame:
    """Aggregate to one row per run, with its counts, ``status``, ``rows_loaded`` and ``ended_at``.

    A failed request affects only its own location. A response that can't be converted to valid
    rows aborts the whole run.
    """
    outcome = col("outcome")
    run_stats = enriched_df.groupBy("run_id").agg(
        count("*").alias("n_requests"),
        count_if(outcome.isin(TIMEOUT, NETWORK_ERROR, HTTP_ERROR)).alias("n_failed"),
        count_if(outcome.isin(MALFORMED, NO_CITY)).alias("n_malformed"),
        count_if(outcome == EMPTY).alias("n_empty"),
        F.sum("n_rows").alias("rows_fetched"),
        F.max("fetched_at").alias("ended_at"),
    )
    is_aborted = col("n_malformed") > 0
    status = when(is_aborted, RUN_ABORTED).when(
        col("rows_fetched") == 0, RUN_WITHOUT_ROWS
    )
    return run_stats.withColumns(
        {
            "status": status.otherwise(RUN_LOADED),
            "rows_loaded": when(is_aborted, 0).otherwise(col("rows_fetched")),
        }
    )
