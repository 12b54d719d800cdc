"""Tests comparing JSON record parsing to Python's parser. The malformed lines are synthetic."""

import json
import random

from hourlake import schemas
from hourlake.operators import records
from tests.comparison import assert_same_rows
from tests.rows import JSON_INJECTION_SUFFIXES, make_df, make_raw_row

PYTHON_TYPES = {"string": (str,), "bigint": (int,), "double": (float, int)}
COLUMN_TYPES = {
    name: PYTHON_TYPES[data_type.simpleString()]
    for name, data_type in schemas.RAW_TYPES.items()
}


def refuse(constant: str):
    raise ValueError(constant)


def expected_validation_error(line: str) -> tuple | None:
    try:
        record = json.loads(line, parse_constant=refuse)
    except ValueError:
        return "not_object", None
    if not isinstance(record, dict):
        return "not_object", None
    for name, allowed_types in COLUMN_TYPES.items():
        if record.get(name) is not None and type(record[name]) not in allowed_types:
            return "wrong_type", name
    return next(
        (("missing_required", n) for n in schemas.KEY_COLUMNS if record.get(n) is None),
        None,
    )


def expected_row(line: str) -> tuple:
    record = json.loads(line)
    return tuple(
        None if record.get(n) is None else COLUMN_TYPES[n][0](record[n])
        for n in COLUMN_TYPES
    )


def make_malformed_lines() -> list[str]:
    rng = random.Random(5)
    values = [
        None,
        True,
        7,
        7.0,
        -0.0,
        1e30,
        "7",
        "",
        "NaN",
        [],
        [1],
        {},
        {"a": 1},
        float("inf"),
    ]
    fragments = [
        *"{}[]\",:\\ \t'0e-",
        "null",
        "]}",
        ",null",
        '],"x":[',
        "{}",
        "//",
        "\x01",
    ]
    lines = [
        json.dumps(
            make_raw_row('Ñ "x"') | {name: value}, ensure_ascii=rng.random() < 0.5
        )
        for name in [*COLUMN_TYPES, "CIUDAD", "broken", "items"]
        for value in values
    ]
    valid_json = json.dumps({"ciudad": "a", "hora": 8, "timestamp_hora": "b"})
    for pos in range(len(valid_json) + 1):
        lines += [valid_json[:pos] + "x", valid_json[:pos] + valid_json[pos + 1 :]]
        lines += [
            valid_json[:pos] + fragment + valid_json[pos:] for fragment in fragments
        ]
    lines += [valid_json + suffix for suffix in JSON_INJECTION_SUFFIXES]
    return [*lines, '{"ciudad": null, "timestamp_hora": "b", "ciudad": "twice"}']


def test_line_validation_matches_strict_parser(spark):
    lines = make_malformed_lines()
    numbered_lines = [
        (1, line_no, line) for line_no, line in enumerate([*lines, "", "   "])
    ]
    parsed_df = records.parse_lines(make_df(spark, numbered_lines, schemas.LOAD_LINES))
    expected_errors = [
        (1, n, *error, line)
        for n, line in enumerate(lines)
        if (error := expected_validation_error(line))
    ]
    assert_same_rows(records.rejected_lines(parsed_df), expected_errors)
    assert_same_rows(
        records.valid_rows(parsed_df),
        [expected_row(x) for x in lines if not expected_validation_error(x)],
    )


def test_json_array_file_parsing_is_all_or_nothing(spark):
    valid_json = json.dumps([make_raw_row(), make_raw_row(hour=9)], indent=2)
    invalid_files = [
        valid_json[:-1],
        valid_json + "]",
        "",
        json.dumps(make_raw_row()),
        json.dumps([make_raw_row(), None]),
    ]
    invalid_files += [
        json.dumps([make_raw_row(), make_raw_row(hora=1.5)]),
        json.dumps([make_raw_row(), make_raw_row(None)]),
    ]
    invalid_files += [valid_json + suffix for suffix in JSON_INJECTION_SUFFIXES]
    files_df = make_df(
        spark,
        [(text,) for text in [valid_json, "[]", *invalid_files]],
        "file_text string",
    )
    parsed_arrays = [row.records for row in records.parse_arrays(files_df).collect()]
    assert [record.asDict() for record in parsed_arrays[0]] == [
        make_raw_row(),
        make_raw_row(hour=9),
    ]
    assert parsed_arrays[1:] == [[]] + [None] * len(invalid_files)
