"""A small edge-case dataset. All locations, readings and malformed strings are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hourlake import schemas
from tests.rows import NOW, make_arrow_table, body, label, make_raw_row, make_response

TABLE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "api_responses": schemas.RESPONSES,
    "raw_weather": schemas.RAW,
    "curated_prior": schemas.CURATED_WITHOUT_BAND,
    "load_batches": schemas.LOAD_BATCHES,
    "load_lines": schemas.LOAD_LINES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "elapsed_runs": schemas.ELAPSED_RUNS,
}

CITIES = [
    ("Álava", 40.0, -3.0),
    ("Álava", 40.0, -3.0),
    (" álava\t", 40.1, -3.1),
    ('Quote "q", a/b=c', 40.2, -3.2),
    ("", 40.3, -3.3),
    ("East \U0001f30d", -16.5, 179.95),
    ("East ～", -16.55, -179.95),
    ("Meridian", -16.6, 180.0),
    ("Pole", 89.9, 10.0),
    ("Far side", 89.9, -170.0),
    ("Zero", -0.0, 0.0),
    ("Nowhere", None, math.nan),
]

EDGE_CASE_LABELS = [
    "",
    "soon",
    "2024-01-15",
    "2024-01-15 08:00",
    "2024-01-15T08:00:00",
    "2024-01-15T08:30",
    "2024-01-15T24:00",
    "2024-01-15T08:00\n",
    "2024-01-15T8:00",
    "2024-02-30T01:00",
    "0000-01-01T00:00",
    "1969-12-31T23:00",
    "2023-10-29T02:00",
    "2024-03-31T02:00",
    "../../x/y=1T08:00",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-01-15 03:00:00",
    "2024-01-15T03:00:60",
    "2024-01-14T00:00:00",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 999.0, -999.0]


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    def maybe_replace(default: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def make_reading(city: str, lat: float, lon: float, hour_label: str) -> dict:
        loaded_at = NOW - timedelta(
            minutes=30 * rng.choice([0, 1, 2, 4, 25, 26, 48, 49, 200])
        )
        row = make_raw_row(
            city,
            hour_label,
            loaded=maybe_replace(
                f"{loaded_at:%Y-%m-%dT%H:%M:%S}", EDGE_CASE_TIMESTAMPS
            ),
        )
        return row | {
            "latitud": maybe_replace(lat, [None, math.nan, 95.0]),
            "longitud": lon,
            "fecha": maybe_replace(
                row["fecha"], [None, "", "2024-1-15", "2024-01-15", "2024-01-02"]
            ),
            "hora": maybe_replace(row["hora"], [None, -1]),
            "temperatura_c": maybe_replace(
                5.0 if city == "Zero" else rng.randrange(-4, 14) * 2.5,
                EDGE_CASE_NUMBERS,
            ),
            "humedad_pct": maybe_replace(
                float(rng.randrange(90, 101)), EDGE_CASE_NUMBERS
            ),
            "temp_aparente_c": maybe_replace(3.0, EDGE_CASE_NUMBERS),
            "precipitacion_mm": maybe_replace(
                rng.choice([0.0, 0.0, 0.09, 0.1, 2.5]), EDGE_CASE_NUMBERS
            ),
            "velocidad_viento_kmh": maybe_replace(
                rng.choice([0.0, 1.0, 12.5]), EDGE_CASE_NUMBERS
            ),
            "dir_viento_grados": maybe_replace(
                rng.randrange(17) * 22.5, EDGE_CASE_NUMBERS
            ),
            "codigo_clima": maybe_replace(
                rng.choice([0, 3, 61]), [None, 255, -(2**63), 2**63 - 1]
            ),
        }

    rows = []
    for i, location in enumerate(CITIES):
        hours = [*range(-12, 24), *(range(-24 * 9, -12) if i == 0 else [])]
        for hour_label in [*map(label, hours), *(EDGE_CASE_LABELS if i < 2 else [])]:
            rows += [
                make_reading(*location, hour_label)
                for _ in range(rng.choice([0, *[1, 2, 3] * 6]))
            ]
    return rows + rng.sample(rows, 150)


def _generate_responses(rng: random.Random) -> list[dict]:
    all_variables = {variable: [1, 2, 3] for variable in schemas.API_VARIABLE_TO_COLUMN}
    valid_bodies = [
        body(**all_variables),
        body(48, temperature_2m=[-0.0, None, 1e2]),
        body(1, **all_variables),
        body(
            precipitation=None,
            **{"soil.moisture 0-1cm": [0.5, "x", True, 4], "unit": "mm"},
        ),
        json.dumps(
            {"hourly": {"time": [label(0), label(0), "not a date 07", label(-24)]}}
        ),
        "{}",
        '{"hourly": null}',
        '{"hourly": {"time": []}}',
        '{"hourly": {"time": null, "weather_code": [1]}}',
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "<html>",
        f"[{body()}]",
        body()[:-1],
        body() + "}",
        body(weather_code=[1, 2.0]),
        body(temperature_2m=["1.5"]),
        body(temperature_2m=7),
        '{"hourly": []}',
        '{"hourly": {"time": ["2024-01-15"]}}',
        '{"hourly": {"time": [12345678901234], "precipitation": [1]}}',
        json.dumps({"hourly": {"time": [None, label(1)], "precipitation": [1, 2]}}),
    ]
    rows = []
    for i in range(160):
        payload = (
            malformed_bodies[i - 140]
            if 140 <= i < 140 + len(malformed_bodies)
            else rng.choice(valid_bodies)
        )
        status = 200 if i >= 140 else rng.choice([200, 200, 200, 399, 400, 429, None])
        hours_ago = rng.choice([0, 0.1, 12, 12.5, 13, 24, 24.1, 48])
        rows.append(
            make_response(
                i * 37 % 211 - 20,
                payload,
                run_id=i // 3,
                location_id=rng.choice([0] * 8 + list(range(1, 10)) * 2 + [12, 99]),
                fetched_at=NOW - timedelta(hours=hours_ago),
                days_back=rng.choice([1, 1, 0, 3, None, -1, 36_501]),
                http_status=status,
                failure=rng.choice([None, "timeout", "Timeout", "reset"]),
                duration_ms=rng.choice([None, -5, *range(20)]),
            )
        )
    return rows + rng.sample(rows, 30)


def _lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    valid_lines = [
        json.dumps(record, ensure_ascii=n % 2 == 0) for n, record in enumerate(records)
    ]
    invalid_lines = [
        "\t",
        "[]",
        "null",
        valid_lines[0][:-1],
        valid_lines[0] + valid_lines[1],
        '{"ciudad": 5, "timestamp_hora": "x"}',
        '{"ciudad": "a", "timestamp_hora": "x", "hora": 7.0, "fecha": {}}',
        '{"ciudad": null, "latitud": "NaN"}',
        '{"Ciudad": "a", "timestamp_hora": "x"}',
        '{"ciudad": "a"}',
    ]
    accepted_lines = [
        *valid_lines,
        "",
        "  ",
        '{"timestamp_hora": "", "ciudad": "", "latitud": 3, "more": [1]}',
    ]
    files = [rng.choices(accepted_lines, k=rng.randrange(5)) for _ in range(30)]
    files += [[line, valid_lines[2]] for line in invalid_lines] + [
        ["", " "],
        accepted_lines[-3:],
    ]
    rng.shuffle(files)
    return [
        (n, line_no, line)
        for n, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_elapsed_runs(rng: random.Random) -> list[tuple]:
    input_dates = [None, "", "2024-1-5 1:2:3", "2024-01-15\t 12:00:01", "0001-01-01"]
    input_dates += ["9999-12-31 23:59:59", "1582-10-10", "2024-03-10 02:30:00"]
    input_dates += ["2023-02-29", "2024-01-05 24:00:00", "2024-01-05\n"]
    naive_times = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    naive_times += [
        datetime(2024, 1, 15, 12, 0, 0, 1),
        datetime(9999, 12, 30, 1, 2, 3, 400),
    ]
    utc_times = [value and value.replace(tzinfo=UTC) for value in naive_times]
    return [
        (
            n,
            NOW + timedelta(microseconds=n % 2 * 250),
            text,
            naive_times[n % 5],
            rng.choice(utc_times),
        )
        for n, text in enumerate(input_dates * 2)
    ]


def write_dataset(output_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per table to a directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    candidate_rows = raw_rows + _generate_raw_rows(rng)
    curated_by_key = {
        (row["ciudad"], row["timestamp_hora"]): row
        for row in rng.sample(candidate_rows, 600)
    }
    records = [
        {
            name: v
            for name, v in row.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        for row in rng.sample(candidate_rows, 60)
    ]
    snapshots = [json.dumps(records[n : n + 25], indent=2) for n in (0, 0, 20)]
    snapshots += ["", "[]", json.dumps(records[50]), json.dumps(records[45:])[:-1]]
    snapshots += [
        json.dumps([records[51], None]),
        json.dumps([records[52], {"ciudad": "a"}]),
    ]
    locations = [
        *CITIES,
        (None, 40.0, -3.0),
        ("Álava", 40.0, -3.0),
        ("Álava", 1.0, 1.0),
    ]
    locations += [("Nowhere", None, math.nan), ("Off", 91.0, 0.0)]
    locations += [(f"Unfetched {n}", 40.3 + n / 6, -3.3) for n in range(1, 4)]
    write_modes = [None, *["WRITE_APPEND"] * 3, "WRITE_TRUNCATE", "write_append", ""]
    return {
        "locations": [(i, *location) for i, location in enumerate(locations)],
        "api_responses": _generate_responses(rng),
        "raw_weather": raw_rows,
        "curated_prior": [
            row
            | {"fecha": row["fecha"] or "", "transformado_en": NOW - timedelta(days=1)}
            for row in curated_by_key.values()
        ],
        "load_batches": [
            (n, NOW - timedelta(hours=rng.randrange(9)), rng.choice(write_modes))
            for n in range(2, 46)
        ],
        "load_lines": _lines(rng, records),
        "snapshot_files": [(i, NOW, text) for i, text in enumerate(snapshots)],
        "elapsed_runs": _generate_elapsed_runs(rng),
    }
