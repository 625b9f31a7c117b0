"""Fuzz tests that compare Spark parsing of synthetic uploads and API responses with Python's csv and json modules."""

import csv
import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from scoretape.plans.market.refresh import summarise_fetch_outcomes
from scoretape.plans.students.columns import SCORE_COLS, STUDENT_SCHEMA
from scoretape.plans.uploads import inspection, load
from scoretape.sources.prices import parse_response_bars
from scoretape.sources.uploads import UploadTable
from tests.awkward import HEADER, make_file_records
from tests.helpers import make_dataset_df, rows

HEADER_KEYS = HEADER.split(",")
INTEGER_BITS = {
    "student id": 64,
    "math score": 32,
    "reading score": 32,
    "writing score": 32,
}
CELL_FRAGMENTS = [
    *"0179+-. \t#\\';aż😀",
    "\0",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "null",
    "2147483647",
]
JSON_VALUES = [
    0,
    -7,
    2**31,
    2**63,
    72.5,
    1e300,
    True,
    None,
    "",
    "67",
    'a"}\\',
    "ż😀",
    [],
    [1, "]"],
    {"lunch": 1},
]


@pytest.fixture(params=[1, 2])
def chance(request):
    return random.Random(request.param)


def make_uploads(spark, lines, header=()):
    file_texts = ["\n".join([*header, *lines[start::7]]) for start in range(7)]
    return UploadTable(
        make_dataset_df(spark, "student_csv_files", make_file_records(file_texts))
    )


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def int_or_none(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def random_csv_line(chance):
    def random_cell():
        if chance.random() < 0.2:
            return (
                '"'
                + "".join(
                    chance.choices([*CELL_FRAGMENTS, ",", '""'], k=chance.randrange(4))
                )
                + '"'
            )
        return "".join(chance.choices(CELL_FRAGMENTS, k=chance.randrange(4)))

    return ",".join(random_cell() for _ in range(chance.randint(1, 10)))


def parse_student_csv_line(line):
    def cast_cell(key, cell):
        if key not in INTEGER_BITS:
            return cell or None
        return (
            int_or_none(int(cell), INTEGER_BITS[key])
            if re.fullmatch("[+-]?[0-9]+", cell)
            else None
        )

    return tuple(
        map(cast_cell, HEADER_KEYS, next(csv.reader([line])) + [""] * len(HEADER_KEYS))
    )


def test_both_csv_loaders_match_csv_module(spark, warehouse, chance):
    lines = [random_csv_line(chance) for _ in range(5_000)]
    expected = Counter(
        parse_student_csv_line(line) for line in lines if line.strip(" ")
    )
    uploads = make_uploads(spark, lines, [HEADER])
    assert (
        collect_row_counts(
            uploads.read_csv(STUDENT_SCHEMA).cells.select(load.typed_student_columns())
        )
        == expected
    )
    load.load_csv_by_name(uploads, warehouse)
    assert (
        collect_row_counts(warehouse.read(load.STUDENT_TABLE).drop("file_id"))
        == expected
    )


def make_fuzzed_json(chance, value):
    """Serialize the value as JSON and, half of the time, insert, replace or delete one character."""
    text = json.dumps(
        value, ensure_ascii=False, separators=chance.choice([(",", ":"), (", ", ": ")])
    )
    if chance.random() < 0.5:
        return text
    index = chance.randrange(len(text) + 1)
    return (
        text[:index]
        + chance.choice(["", *'{}[]",: 0e-.\\'])
        + text[index + chance.randrange(2) :]
    )


def parse_json_or_none(text, expected_type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


@pytest.fixture
def json_lines(chance):
    objects = [
        {key: chance.choice(JSON_VALUES) for key in chance.sample(HEADER_KEYS, 3)}
        for _ in range(5_000)
    ]
    return [make_fuzzed_json(chance, value) for value in objects]


def test_json_lines_loader_matches_json_module(spark, warehouse, json_lines):
    load.load_json(make_uploads(spark, json_lines), warehouse)
    objects = [parse_json_or_none(line, dict) for line in json_lines]
    malformed = Counter(
        (line,) for line, value in zip(json_lines, objects) if value is None
    )
    assert (
        collect_row_counts(warehouse.read(load.BAD_LINES_TABLE).select("line"))
        == malformed
    )
    assert collect_row_counts(
        warehouse.read(load.STUDENT_TABLE).select("student_id", *SCORE_COLS)
    ) == Counter(
        tuple(int_or_none(value.get(key), bits) for key, bits in INTEGER_BITS.items())
        for value in objects
        if value is not None
    )


def test_json_field_names_and_types_match_json_module(spark, json_lines):
    type_names = {
        bool: "boolean",
        int: "integer",
        float: "fraction",
        str: "string",
        list: "array",
        dict: "object",
    }
    fields = [
        field
        for line in json_lines
        for field in (parse_json_or_none(line, dict) or {}).items()
    ]
    actual = inspection.list_json_fields(make_uploads(spark, json_lines)).collect()
    expected = Counter(
        (key, type_names.get(type(value), "null")) for key, value in fields
    )
    assert {(row.field_name, row.kind): row.line_count for row in actual} == expected


def make_responses_df(spark, payloads):
    """Build one API response per payload, using the payload text as its ticker."""
    defaults = {"fetched_at": datetime(2024, 1, 1), "http_status": 200}
    records = [
        defaults | {"response_id": i, "ticker": text, "payload": text}
        for i, text in enumerate(payloads)
    ]
    return make_dataset_df(spark, "market_responses", records)


def test_payload_is_valid_if_json_module_parses_it_as_array(spark, chance):
    payloads = sorted(
        {
            make_fuzzed_json(chance, chance.choices(JSON_VALUES, k=chance.randrange(4)))
            for _ in range(5_000)
        }
    )
    responses_df = make_responses_df(spark, payloads)
    expected = [
        (
            text,
            int(parse_json_or_none(text, list) is None),
            len(parse_json_or_none(text, list) or []),
        )
        for text in payloads
    ]
    assert (
        rows(
            summarise_fetch_outcomes(responses_df, responses_df).select(
                "ticker", "failed_calls", "bars_received"
            )
        )
        == expected
    )


def test_invalid_payload_value_does_not_affect_other_values(spark, chance):
    def random_element():
        keys = chance.sample(["Date", "Close", "Volume", "Note"], 3)
        bar = {
            key: chance.choice(
                [*JSON_VALUES, "NaN", "Infinity", {"Close": 1}, [{"Close": 1}]]
            )
            for key in keys
        }
        return bar if chance.random() < 0.9 else chance.choice(JSON_VALUES)

    def float_or_none(value):
        return float(value) if type(value) in (int, float) else None

    payloads = sorted(
        {
            make_fuzzed_json(chance, [random_element() for _ in range(3)])
            for _ in range(5_000)
        }
    )
    expected = [
        (
            text,
            position,
            float_or_none(bar.get("Close")),
            int_or_none(bar.get("Volume"), 64),
        )
        for text in payloads
        for position, bar in enumerate(parse_json_or_none(text, list) or [])
        if isinstance(bar, dict)
    ]
    bars_df = parse_response_bars(make_responses_df(spark, payloads)).dropna(
        "all", subset=["Close", "Volume"]
    )
    expected_non_null = Counter(bar for bar in expected if bar[2:] != (None, None))
    assert (
        collect_row_counts(bars_df.select("ticker", "position", "Close", "Volume"))
        == expected_non_null
    )
