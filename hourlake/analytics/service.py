"""Reports on the weather API: failures, latency and response schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count_if,
    desc,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    pmod,
    posexplode,
    reverse,
    size,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from hourlake import defaults
from hourlake.functions import clock
from hourlake.functions.documents import json_number, json_text, parse_json_strict
from hourlake.functions.labels import hour_index
from hourlake.operators import payloads
from hourlake.operators.columns import computed_once
from hourlake.operators.joins import join_aggregate
from hourlake.operators.sequences import Sequences, running_min, total
from hourlake.schemas import HOUR_LABEL, API_VARIABLE_TO_COLUMN, build_schema
from hourlake.session import checkpoint

TOO_MANY_REQUESTS = 429

_GENERIC_HOURLY_SCHEMA = build_schema({"hourly": MapType(StringType(), VariantType())})


def check_window_coverage(responses: DataFrame, zone: str = defaults.ZONE) -> DataFrame:
    """For each parseable response, count missing requested hours and hours for the local day.

    Requests end on the UTC date, so just after local midnight they miss the local day entirely.
    """
    start_date, end_date = clock.lookback_window(col("fetched_at"), col("days_back"))
    local_today = clock.zoned_date(col("fetched_at"), zone)
    first_hour = unix_date("start_date") * 24
    last_hour = unix_date("end_date") * 24 + 23
    labels_in_window = F.filter(
        "labels", lambda label: hour_index(label).between(first_hour, last_hour)
    )
    labels_today = F.filter("labels", lambda label: label.startswith(col("today_text")))
    return (
        payloads.decode(responses)
        .where("readable")
        .withColumns(
            {"start_date": start_date, "end_date": end_date, "local_today": local_today}
        )
        .withColumn("labels", array_distinct("labels"))
        .transform(computed_once, "today_text", col("local_today").cast("string"))
        .select(
            "response_id",
            "start_date",
            "end_date",
            "local_today",
            (last_hour - first_hour + 1 - size(labels_in_window))
            .cast("long")
            .alias("n_missing"),
            size(labels_today).cast("long").alias("n_today"),
        )
        .distinct()
    )


def _with_hourly_fields(responses: DataFrame) -> DataFrame:
    """Return responses that have a ``time`` array, with the other ``hourly`` fields as ``members``.

    A field's ``values`` are null if it isn't an array. For duplicate keys, the last value is used.
    """
    hourly = col("hourly")
    parsed = parse_json_strict(col("body"), _GENERIC_HOURLY_SCHEMA)["hourly"]
    names = reverse(map_keys(hourly))
    values = reverse(map_values(hourly))

    def get_array_field(name: Column) -> Column:
        index = array_position(names, name).cast("int") - 1
        return get(values, index).try_cast("array<variant>")

    fields = transform(
        array_remove(array_distinct(names), "time"),
        lambda name: struct(
            name.alias("member"), get_array_field(name).alias("values")
        ),
    )
    decoded = computed_once(
        responses.where(payloads.is_successful_response()), "hourly", parsed
    )
    return (
        computed_once(decoded, "time", get_array_field(lit("time")))
        .where(col("time").isNotNull())
        .withColumn("members", fields)
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count how often each requested or returned variable matches or differs from ``time`` in length."""

    def make_entry(name: Column, length_diff: Column) -> Column:
        return struct(name.alias("member"), length_diff.alias("surplus"))

    length_diffs = transform(
        "members",
        lambda field: make_entry(
            field["member"], array_size(field["values"]) - size("time")
        ),
    )
    # Add an entry for each response's time array; its count is the number of responses.
    time_entry = array(make_entry(lit("time"), lit(0)))
    expected_fields = responses.sparkSession.tvf.explode(
        lit(["time", *API_VARIABLE_TO_COLUMN])
    ).toDF("member")
    length_diff = col("surplus")
    is_time = col("member") == "time"
    counts = checkpoint(
        _with_hourly_fields(responses)
        .select("response_id", length_diffs.alias("lengths"))
        .distinct()
        .select(inline(concat("lengths", time_entry)))
        .unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            count_if(length_diff == 0).alias("n_equal"),
            count_if(length_diff < 0).alias("n_short"),
            count_if(length_diff > 0).alias("n_long"),
        )
    )
    n_responses = counts.where(is_time).select("n_equal").scalar()
    return counts.where(~is_time).select(
        "member",
        col("member").isin(*API_VARIABLE_TO_COLUMN).alias("requested"),
        "n_equal",
        "n_short",
        "n_long",
        (n_responses - col("n_equal") - col("n_short") - col("n_long")).alias(
            "n_absent"
        ),
    )


def to_long_format(responses: DataFrame) -> DataFrame:
    """Return one row per response, hour and variable with a numeric value. New variables add no columns."""
    decoded = computed_once(
        _with_hourly_fields(responses), "labels", transform("time", json_text)
    )
    exploded = (
        payloads.deduplicate_responses(
            decoded.select("response_id", "location_id", "labels", "members")
        )
        .select("response_id", "location_id", "labels", inline("members"))
        .select("*", posexplode(transform("values", json_number)).alias("pos", "value"))
    )
    return exploded.select(
        "response_id",
        "pos",
        col("member").alias("variable"),
        "location_id",
        get("labels", col("pos")).alias(HOUR_LABEL),
        "value",
    ).where(col(HOUR_LABEL).isNotNull() & col("value").isNotNull())


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Compute request and failure counts and exact nearest-rank latency percentiles per UTC hour.

    Percentiles come from a histogram, so no single task holds all of a busy hour's requests.
    """
    seconds = unix_seconds("fetched_at")
    failure_reason = payloads.request_failure_reason()
    count_conditions = {
        "n_requests": lit(True),
        "n_timeouts": failure_reason == payloads.TIMEOUT,
        "n_network_errors": failure_reason == payloads.NETWORK_ERROR,
        "n_http_errors": failure_reason == payloads.HTTP_ERROR,
        "n_throttled": col("http_status") == TOO_MANY_REQUESTS,
    }
    hour_start = timestamp_seconds(seconds - pmod(seconds, lit(clock.HOUR_SECONDS)))
    histogram = checkpoint(
        responses.select(
            "response_id", "fetched_at", "http_status", "failure", "duration_ms"
        )
        .distinct()
        .withColumn("ms", when(col("http_status").isNotNull(), col("duration_ms")))
        .groupBy(hour_start.alias("hour_start"), "ms")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    timed_count = when(col("ms").isNotNull(), col("n_requests"))
    ranked = (
        Sequences.of(histogram, ["hour_start"], ["ms"])
        .scan(rank=total(timed_count))
        .rows()
    )
    sample_sizes = histogram.groupBy("hour_start").agg(
        F.sum(timed_count).alias("n_timed")
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("rank") * 100 >= col("n_timed") * percent
        return F.min(when(reaches_rank, col("ms"))).alias(f"p{percent}_ms")

    return (
        join_aggregate(ranked, sample_sizes, ["hour_start"])
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            percentile(50),
            percentile(95),
        )
    )


def get_request_attempts(responses: DataFrame) -> DataFrame:
    """Return each request attempt with a ``failed`` flag, without reading response bodies."""
    failed = (~payloads.is_successful_response()).alias("failed")
    return responses.select("response_id", "location_id", "fetched_at", failed)


def find_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Find each location's streaks of consecutive failed ``attempts``, and when each one ended."""
    failed = col("failed")
    success_flag = (~col("failed")).cast("int")
    first_failure = F.min(when(failed, struct("fetched_at", "response_id")))
    # Group by the number of prior successes, which a streak shares with the success that ends it.
    return (
        Sequences.of(
            attempts, ["location_id"], ["fetched_at", "response_id"], distinct=True
        )
        .scan(answers=total(success_flag))
        .rows()
        .groupBy("location_id", col("answers") - success_flag)
        .agg(
            first_failure["response_id"].alias("first_response_id"),
            first_failure["fetched_at"].alias("first_at"),
            F.max(when(failed, col("fetched_at"))).alias("last_at"),
            count_if(failed).alias("n_failures"),
            F.max(when(~failed, col("fetched_at"))).alias("recovered_at"),
        )
        .where(col("n_failures") > 0)
        .select(
            "first_response_id",
            "location_id",
            "first_at",
            "last_at",
            "n_failures",
            "recovered_at",
        )
    )


def find_recoveries(attempts: DataFrame) -> DataFrame:
    """Match each failed attempt to its location's next successful response within a day, if any."""
    failed = col("failed")
    next_success = col("answer")
    # Scan newest first. Failures sort first on ties, so they only match strictly later successes.
    order = [desc("fetched_at"), desc("failed"), desc("response_id")]
    elapsed_micros = unix_micros(next_success["fetched_at"]) - unix_micros("fetched_at")
    recovery = when(elapsed_micros <= clock.DAY_SECONDS * clock.MICROS, next_success)
    return (
        Sequences.of(attempts, ["location_id"], order, distinct=True)
        .scan(answer=running_min(when(~failed, struct("fetched_at", "response_id"))))
        .where(failed)
        .rows()
        .select(
            "response_id",
            "location_id",
            col("fetched_at").alias("failed_at"),
            recovery["response_id"].alias("recovered_by"),
            recovery["fetched_at"].alias("recovered_at"),
        )
    )
