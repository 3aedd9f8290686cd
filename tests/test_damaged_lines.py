"""Check parsing, quarantining and profiling of corrupt lines against Python's JSON parser.

Thousands of synthetic lines are generated from valid ones by truncating them or by deleting,
duplicating or replacing each character.
"""

import json
from collections import Counter

import pytest

from daybook.operators.profiling import field_usage, problem_lines
from daybook.operators.validation import valid_events
from daybook.schemas import RAW_LINE_SCHEMA, RECORD_SCHEMA
from tests.support import NAN, day, write_raw_file, make_event, to_json_line, values

VALID_LINES = (
    to_json_line(make_event(10, user=-20, at=0.5)),
    to_json_line(make_event(2**63 - 1, user=0, event_ts=NAN))[:-1]
    + ', "more": {"user_id": [null, true]}}',
    '{"event_ts": "NaN", "event_type": "\\u0076iew", "event_date": 20260202, "event_id": null}',
)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def damaged(text):
    for index, character in enumerate(text):
        yield text[:index]
        for replacement in (
            "",
            2 * character,
            *'09 .-+"\\,:eE{}[]/\t\N{ARABIC-INDIC DIGIT ONE}',
        ):
            yield text[:index] + replacement + text[index + 1 :]


@pytest.fixture(scope="module")
def records():
    """Map each mutated line to its parsed object, or None if it is malformed.

    Exclude lines with undefined behavior: those with a float in ``event_date`` (string coercion
    is defined only for integers and booleans) or trailing text after a complete JSON value.
    """
    records_by_line = {}
    for text in sorted(
        {text for valid_line in VALID_LINES for text in damaged(valid_line) if text}
    ):
        try:
            record = json.loads(text)
        except json.JSONDecodeError as error:
            if error.msg != "Extra data":
                records_by_line[text] = None
        else:
            if not isinstance(record.get("event_date"), float):
                records_by_line[text] = record
    return records_by_line


@pytest.fixture
def lines(frame, records):
    return frame(
        ({"dt": day(0), "line_text": text} for text in records), RAW_LINE_SCHEMA
    )


def expected_parsed_value(field_name, value):
    if field_name in ("event_id", "user_id"):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if field_name == "event_ts":
        return float(value) if type(value) in (int, float) or value == "NaN" else None
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_fields_are_parsed_or_set_to_null(lake, tmp_path, records):
    truncated_records = {
        valid_line[:index]: {}
        for valid_line in VALID_LINES
        for index in range(1, len(valid_line))
    }
    input_records = truncated_records | {
        text: record for text, record in records.items() if record is not None
    }
    write_raw_file(tmp_path, 0, input_records)
    expected = [
        tuple(
            expected_parsed_value(name, record.get(name))
            for name in RECORD_SCHEMA.names
        )
        for record in input_records.values()
    ]
    actual = values(lake.raw.read(), *RECORD_SCHEMA.names)
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def test_line_malformed_outside_its_values_yields_all_null_row(lake, tmp_path, records):
    valid_line = VALID_LINES[0]
    value_fragments = [
        f": {json.dumps(value)}" for value in json.loads(valid_line).values()
    ]
    value_fragments = [
        part + valid_line[valid_line.index(part) + len(part)]
        for part in value_fragments
    ]
    malformed = [
        text
        for text in records
        if not records[text] and all(p in text for p in value_fragments)
    ]
    write_raw_file(tmp_path, 0, malformed)
    assert len(malformed) > 300
    assert values(lake.raw.read(), *RECORD_SCHEMA.names) == [(None,) * 5] * len(
        malformed
    )


def test_malformed_line_yields_one_invalid_row_even_if_partially_parsed(
    lake, tmp_path, records
):
    malformed = [text for text, record in records.items() if record is None]
    write_raw_file(tmp_path, 0, malformed)
    assert len(values(lake.raw.read())) == len(malformed)
    assert valid_events(lake.raw.read()).isEmpty()


def test_malformed_and_type_mismatched_lines_are_quarantined(lines, records):
    def classify_problem(record):
        if record is None:
            return "malformed"
        non_null_fields = [
            name for name in RECORD_SCHEMA.names if record.get(name) is not None
        ]
        return (
            "wrong_type"
            if any(
                expected_parsed_value(name, record[name]) is None
                for name in non_null_fields
            )
            else None
        )

    expected = {
        text: problem
        for text, record in records.items()
        if (problem := classify_problem(record))
    }
    assert dict(values(problem_lines(lines), "line_text", "problem")) == expected


def test_field_usage_counts_every_key_by_json_type(lines, records):
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "number"))
        for record in filter(None, records.values())
        for key, value in record.items()
    )
    actual = values(field_usage(lines), "field_name", "json_type", "records")
    assert {(key, json_type): count for key, json_type, count in actual} == expected
