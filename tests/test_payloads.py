"""Tests for parsing API responses into rows. The malformed response bodies are synthetic."""

from hourlake import schemas
from hourlake.operators import payloads
from tests.rows import JSON_INJECTION_SUFFIXES, body, make_df, label, make_response

LOCATIONS = [(1, "Málaga", 36.7, -4.4), (2, None, 0.0, 0.0)]


def parse_test_responses(spark, responses):
    locations_df = make_df(spark, LOCATIONS, schemas.LOCATIONS)
    return payloads.answers(make_df(spark, responses, schemas.RESPONSES), locations_df)


def test_time_array_determines_row_count(spark):
    payload = body(
        temperature_2m=[1.5],
        relative_humidity_2m=[10, 20, 30, 40],
        precipitation=None,
        weather_code=[0, None, 61],
    )
    parsed_df = parse_test_responses(spark, [make_response(1, payload)] * 2)
    location = ("Málaga", 36.7, -4.4)
    loaded_at = "2024-01-15T12:00:00"
    assert [
        tuple(row) for row in payloads.raw_rows(parsed_df).orderBy("hora").collect()
    ] == [
        (
            *location,
            label(0),
            "2024-01-15",
            0,
            1.5,
            10.0,
            None,
            None,
            None,
            None,
            0,
            loaded_at,
        ),
        (
            *location,
            label(1),
            "2024-01-15",
            1,
            None,
            20.0,
            None,
            None,
            None,
            None,
            None,
            loaded_at,
        ),
        (
            *location,
            label(2),
            "2024-01-15",
            2,
            None,
            30.0,
            None,
            None,
            None,
            None,
            61,
            loaded_at,
        ),
    ]
    assert parsed_df.select(payloads.count_missing_values()).first()[0] == 15


def test_classifies_each_response_by_first_matching_outcome(spark):
    empty = [
        "{}",
        '{"hourly": null}',
        '{"hourly": {}}',
        '{"hourly": {"time": null}}',
        body(0),
    ]
    malformed = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "7",
        f"[{body()}]",
        body()[:-1],
        body() + " x",
    ]
    malformed += [
        body() + "]}",
        f"{body()},{body()}",
        body().replace('"', "'"),
        '{"hourly": 1}',
    ]
    malformed += [
        body(weather_code=[3.0]),
        body(precipitation=["1"]),
        body(precipitation=["NaN"]),
    ]
    malformed += [
        body(precipitation=[float("nan")]),
        body(time=["2024-01-15"]),
        body(time=[None]),
    ]
    malformed += [
        body(time=[20240115000800]),
        body(time=[[label(1)]]),
        body(time=label(1)),
    ]
    malformed += [body() + suffix for suffix in JSON_INJECTION_SUFFIXES]
    cases = [
        ("ok", {"body": f" \n{body()}\r\n", "http_status": 304, "failure": "timeout"}),
        ("timeout", {"http_status": None, "failure": "timeout"}),
        ("network_error", {"http_status": None, "failure": "Timeout"}),
        ("network_error", {"http_status": None}),
        ("http_error", {"http_status": 400}),
        ("no_city", {"location_id": 2}),
        ("no_city", {"location_id": 3}),
        ("empty", {"location_id": 3, "body": "{}"}),
        *(("empty", {"body": payload}) for payload in empty),
        *(("malformed", {"body": payload}) for payload in malformed),
    ]
    parsed_df = parse_test_responses(
        spark, [make_response(n) | overrides for n, (_, overrides) in enumerate(cases)]
    )
    for row in parsed_df.select("response_id", "outcome", "n_rows").collect():
        outcome, overrides = cases[row.response_id]
        assert (row.outcome, row.n_rows) == (
            outcome,
            3 if outcome == "ok" else 0,
        ), overrides
