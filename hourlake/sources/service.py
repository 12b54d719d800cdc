"""Fetch API responses from the live HTTP service or replay recorded ones.

A service takes a DataFrame of requests and returns one ``SERVICE_RESPONSE_SCHEMA`` row for each.
Failures are also returned as rows, so one failing location cannot block the others.
"""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import requests
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake import defaults, schemas
from hourlake.operators.payloads import TIMEOUT
from hourlake.operators.versions import latest_per_key
from hourlake.sources.locations import REQUEST_PARAMETERS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Service = Callable[[DataFrame], DataFrame]

SERVICE_RESPONSE_SCHEMA = StructType(
    [
        column
        for column in schemas.RESPONSES
        if column.name not in ("run_id", "days_back")
    ]
)

_ARROW_RESPONSE_SCHEMA = to_arrow_schema(SERVICE_RESPONSE_SCHEMA)

# Bodies can be large, so each connection yields its responses to Spark after this many requests.
_REQUESTS_PER_CHUNK = 16


@dataclass(frozen=True)
class LiveService:
    """Sends each request once, with no retry, from ``tasks`` Spark tasks.

    Each task keeps ``connections`` HTTP sessions open, so at most ``tasks * connections`` requests
    are in flight. Use ``open_session`` to configure proxies, credentials or a custom transport.
    """

    url: str = defaults.ENDPOINT
    timeout: float = defaults.TIMEOUT_SECONDS
    tasks: int | None = None
    connections: int = 4
    open_session: Callable[[], requests.Session] = requests.Session

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        return (
            requests_df.select("response_id", "location_id", *REQUEST_PARAMETERS)
            .repartition(num_partitions, "response_id")
            .mapInArrow(self._send_all, SERVICE_RESPONSE_SCHEMA)
        )

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_size = self.connections * _REQUESTS_PER_CHUNK
        with ExitStack() as stack:
            sessions = [
                stack.enter_context(self.open_session())
                for _ in range(self.connections)
            ]
            pool = stack.enter_context(ThreadPoolExecutor(self.connections))
            for batch in batches:
                for offset in range(0, batch.num_rows, slice_size):
                    pending = batch.slice(offset, slice_size).to_pylist()
                    chunks = [
                        pending[i :: self.connections] for i in range(self.connections)
                    ]
                    for responses in pool.map(self._send_share, sessions, chunks):
                        yield pa.RecordBatch.from_pylist(
                            responses, _ARROW_RESPONSE_SCHEMA
                        )

    def _send_share(self, session: requests.Session, chunk: list[dict]) -> list[dict]:
        return [self._send(session, request) for request in chunk]

    def _send(self, session: requests.Session, request: dict) -> dict:
        params = {name: _format_parameter(request[name]) for name in REQUEST_PARAMETERS}
        start_time = time.monotonic()
        try:
            response = session.get(
                self.url,
                params=params,
                headers={"Accept": "application/json"},
                timeout=self.timeout,
            )
            result = {"http_status": response.status_code, "body": response.text}
        except requests.RequestException as error:
            timed_out = isinstance(error, requests.Timeout)
            result = {"failure": TIMEOUT if timed_out else type(error).__name__}
        return result | {
            "response_id": request["response_id"],
            "location_id": request["location_id"],
            "fetched_at": datetime.now(UTC),
            "duration_ms": round((time.monotonic() - start_time) * 1000),
        }


def _format_parameter(value: float | str | None) -> str | None:
    """Format coordinates as plain decimals, avoiding scientific notation."""
    return f"{value:.7f}".rstrip("0").rstrip(".") if isinstance(value, float) else value


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest row in ``responses`` for each request's location.

    A location with no recorded response fails as if the service were unreachable.
    """

    responses: DataFrame

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            self.responses, ["location_id"], ["fetched_at", "response_id"]
        )
        is_unmatched = col("fetched_at").isNull()
        return (
            requests_df.select("response_id", "location_id")
            .join(latest_df.drop("response_id"), "location_id", "left")
            .withColumns(
                {
                    "failure": when(is_unmatched, "NotRecorded").otherwise(
                        col("failure")
                    ),
                    "fetched_at": coalesce("fetched_at", current_timestamp()),
                }
            )
            .select(*SERVICE_RESPONSE_SCHEMA.names)
        )
