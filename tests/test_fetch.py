"""Tests for sending requests from executors, using a fake transport with no network access."""

import json
import uuid
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests

from hourlake import schemas
from hourlake.jobs.fetch import fetch, rejects
from hourlake.plans.ingestion import fetch_live_weather
from hourlake.sources import layouts
from hourlake.sources.locations import build_requests, locations_or_default
from hourlake.sources.service import LiveService
from hourlake.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.odd_dataset import write_dataset
from tests.rows import NOW, body, make_df

LOCATIONS = [(i, f"Town {i}", float(i), 0.00001) for i in range(80)]


def make_logging_service(log_dir: Path) -> LiveService:
    """Build a fake service that logs requests. Latitudes 0-4 each trigger a different failure."""
    valid_body = body()

    class FakeTransport(requests.adapters.HTTPAdapter):
        def send(self, request, timeout=None, **_):
            query = dict(parse_qsl(urlsplit(request.url).query))
            log_entry = query | {
                "timeout": timeout,
                "accept": request.headers["Accept"],
            }
            (log_dir / f"{uuid.uuid4().hex}.sent").write_text(json.dumps(log_entry))
            errors = {"0": requests.ReadTimeout, "1": requests.ConnectionError}
            if query["latitude"] in errors:
                raise errors[query["latitude"]]()
            response = requests.Response()
            response.status_code = 503 if query["latitude"] == "2" else 200
            response._content = (
                {"3": "<html>", "4": "{}"}.get(query["latitude"], valid_body).encode()
            )
            return response

    def open_session() -> requests.Session:
        session = requests.Session()
        session.mount("https://", FakeTransport())
        return session

    return LiveService("https://weather.invalid/", tasks=1, open_session=open_session)


def test_fetches_each_location_once_and_isolates_failures(spark, tmp_path):
    responses = Table(spark, str(tmp_path / "responses"), layouts.RESPONSES)
    locations_df = make_df(spark, LOCATIONS, schemas.LOCATIONS)
    result = fetch(locations_df, make_logging_service(tmp_path), responses, NOW)

    failures = list(
        enumerate(["timeout", "network_error", "http_error", "malformed", "empty"])
    )
    expected = [(*failure, 0) for failure in failures] + [
        (n, "ok", 3) for n in range(5, 80)
    ]
    assert_same_rows(result.report.select("location_id", "outcome", "n_rows"), expected)
    assert_same_rows(rejects(responses).select("location_id", "outcome"), failures)
    assert_same_rows(responses.read(), result.responses)

    sent_requests = [json.loads(path.read_text()) for path in tmp_path.glob("*.sent")]
    assert sorted(int(request.pop("latitude")) for request in sent_requests) == list(
        range(80)
    )
    assert sent_requests == 80 * [
        {
            "longitude": "0.00001",
            "hourly": ",".join(schemas.API_VARIABLE_TO_COLUMN),
            "start_date": "2024-01-14",
            "end_date": "2024-01-15",
            "timezone": "Europe/Madrid",
            "wind_speed_unit": "kmh",
            "timeout": 30,
            "accept": "application/json",
        }
    ]


def test_ids_increment_across_runs(spark, tmp_path):
    responses = Table(spark, str(tmp_path / "responses"), layouts.RESPONSES)
    for _ in range(2):
        fetch(None, make_logging_service(tmp_path), responses, NOW)
    expected = [(1 + i // 5, 1 + i) for i in range(10)]
    assert_same_rows(responses.read().select("run_id", "response_id"), expected)


def test_empty_locations_table_sends_no_requests(spark, tmp_path):
    responses = Table(spark, str(tmp_path / "responses"), layouts.RESPONSES)
    result = fetch(
        make_df(spark, [], schemas.LOCATIONS), make_logging_service(tmp_path), responses
    )
    assert result.report.isEmpty() and not list(tmp_path.glob("*.sent"))


def test_fetch_live_weather_returns_one_response_per_location(spark, tmp_path):
    dataset_dir = write_dataset(tmp_path, {"locations": LOCATIONS[:3]})
    responses_df = fetch_live_weather(
        spark, dataset_dir, make_logging_service(tmp_path)
    )
    assert_same_rows(
        responses_df.select("location_id", "http_status", "failure"),
        [(0, None, "timeout"), (1, None, "ConnectionError"), (2, 503, None)],
    )


def test_empty_locations_fall_back_to_default_cities(spark):
    locations_df = locations_or_default(spark, make_df(spark, [], schemas.LOCATIONS))
    cities = [row.city for row in locations_df.collect()]
    assert cities == ["Madrid", "Barcelona", "Sevilla", "Valencia", "Bilbao"]
    assert (
        build_requests(locations_df, NOW, days_back=20).first().start_date
        == "2023-12-26"
    )
    with pytest.raises(ValueError):
        build_requests(locations_df, NOW, days_back=-1)
