"""Call the forecast service for each location and store the responses."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourlake import defaults, schemas
from hourlake.operators import payloads
from hourlake.operators.sequences import Sequences, position
from hourlake.session import checkpoint
from hourlake.sources.locations import build_requests, locations_or_default
from hourlake.sources.service import Service
from hourlake.sources.tables import Table

_REJECTS = "rejects"
_REJECT_SCHEMA = (
    "run_id bigint, location_id bigint, city string, outcome string, http_status int"
)


@dataclass(frozen=True)
class FetchResult:
    """A run's stored ``responses``, and each location's outcome and row count in ``report``."""

    run_id: int
    requests: int
    responses: DataFrame
    report: DataFrame


def fetch(
    locations: DataFrame | None,
    service: Service,
    responses: Table,
    now: datetime | None = None,
    days_back: int = defaults.DAYS_BACK,
    zone: str = defaults.ZONE,
) -> FetchResult:
    """Send one request per location and append the results to ``responses`` as a new run.

    Responses are checkpointed so that Spark doesn't resend the requests for every downstream
    action. Locations that return no rows are logged as rejects. If ``locations`` is None, the
    default locations are used; if it is empty, no requests are sent.
    """
    locations = (
        locations_or_default(responses.spark) if locations is None else locations
    )
    responses = responses.pinned()
    run_id = responses.note("last_run_id", 0) + 1
    last_response_id = responses.note("last_response_id", 0)
    requests = (
        Sequences.of(
            build_requests(locations, now, days_back, zone), [], ["location_id"]
        )
        .scan(number=position())
        .rows()
        .withColumn("response_id", col("number") + last_response_id)
    )
    fetched_responses = checkpoint(
        service(requests)
        .withColumns({"run_id": lit(run_id).cast("long"), "days_back": lit(days_back)})
        .select(*schemas.RESPONSES.names)
    )
    outcomes = (
        payloads.classify(fetched_responses)
        .join(locations.select("location_id", "city"), "location_id")
        .select("run_id", "location_id", "city", "outcome", "http_status", "n_rows")
    )
    request_count = locations.count()
    responses.append(
        fetched_responses,
        logs={_REJECTS: outcomes.where(col("outcome") != payloads.OK).drop("n_rows")},
        notes={
            "last_run_id": run_id,
            "last_response_id": last_response_id + request_count,
        },
    )
    return FetchResult(
        run_id, request_count, fetched_responses, outcomes.drop("run_id")
    )


def rejects(responses: Table) -> DataFrame:
    """Read the locations that returned no rows, with the reason, across all runs."""
    return responses.log(_REJECTS, _REJECT_SCHEMA)
