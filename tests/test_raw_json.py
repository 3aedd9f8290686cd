"""Tests for permissive parsing of raw JSON lines. The corrupt lines are synthetic test data."""

import json

from daybook import run_days
from daybook.jobs.audit_import import import_audit_files
from daybook.operators.profiling import field_usage, problem_lines
from daybook.sources.dataset import TABLES
from daybook.sources.json_folders import read_audit_files
from tests.support import NAN, day, write_raw_file, make_event, to_json_line, values

# Each case is (line text, parsed row count, valid row count, expected problem).
LINE_CASES = [
    (to_json_line(make_event(1, kind="click")), 1, 1, None),
    ("not json", 1, 0, "malformed"),
    ("", 0, 0, None),
    (to_json_line(make_event("2")), 1, 0, "wrong_type"),
    (to_json_line(make_event(3.0)), 1, 0, "wrong_type"),
    (to_json_line(make_event(4, event_ts="1.5")), 1, 0, "wrong_type"),
    (to_json_line(make_event(5, kind="click", event_ts=7)), 1, 1, None),
    (to_json_line(make_event(6, kind="Click", event_ts="NaN")), 1, 0, None),
    (to_json_line(make_event(7, kind=True)), 1, 0, None),
    (
        to_json_line(make_event(8))[:-1] + ', "extra": {"a": "' + "x" * 70_000 + '"}}',
        1,
        1,
        None,
    ),
    (to_json_line(make_event(9, event_ts=NAN)), 1, 1, None),
    (to_json_line(make_event(2**63)), 1, 0, "wrong_type"),
    (to_json_line(make_event(11)).replace("event_id", "EVENT_ID"), 1, 0, None),
    (to_json_line(make_event(12, event_date=20260202)), 1, 0, None),
    (f"[{to_json_line(make_event(13))}, {to_json_line(make_event(14))}]", 2, 2, None),
    (to_json_line(make_event(15))[:-1], 1, 0, "malformed"),
    ("{}", 1, 0, None),
    ("null", 1, 0, "malformed"),
    (to_json_line(make_event(16, event_date="2026-02-02 ")), 1, 0, None),
]


def make_raw_lines_df(frame, lines):
    rows = (
        {"line_id": n, "dt": day(0), "line_text": text} for n, text in enumerate(lines)
    )
    return frame(rows, TABLES["raw_lines"])


def test_invalid_lines_are_counted_but_not_curated(lake, tmp_path):
    write_raw_file(tmp_path, 0, [case[0] for case in LINE_CASES])
    run_days(lake, [day(0)])
    ingest_runs_df = lake.ledger.read().filter("job = 'ingest'")
    raw_count = sum(case[1] for case in LINE_CASES)
    valid_count = sum(case[2] for case in LINE_CASES)
    assert values(ingest_runs_df, "raw", "valid", "dedup", "dup_rate") == [
        (raw_count, valid_count, valid_count, 0.0)
    ]
    assert values(lake.curated.read(), "event_id") == [1, 5, 8, 9, 13, 14]
    assert values(lake.events_by_type.read(), "event_type", "events") == [
        ("click", 2),
        ("view", 4),
    ]


def test_type_mismatch_nulls_only_the_affected_field(lake, tmp_path):
    write_raw_file(
        tmp_path,
        0,
        [make_event("2", user=7, kind=True, event_ts="1.5", event_date=20260202)],
    )
    assert values(lake.raw.read()) == [(day(0), None, 7, "true", None, "20260202")]


def test_partition_discovery_requires_a_data_file(lake, tmp_path):
    write_raw_file(tmp_path, 0, [])
    (tmp_path / "raw" / f"dt={day(1)}").mkdir()
    (tmp_path / "raw" / f"dt={day(1)}" / "_uploading").touch()
    (tmp_path / "raw" / "notes").mkdir()
    assert lake.raw.days() == {day(0)}


def test_problem_lines_preserve_original_text(frame):
    problems_df = problem_lines(
        make_raw_lines_df(frame, [case[0] for case in LINE_CASES])
    )
    expected = sorted((text, problem) for text, _, _, problem in LINE_CASES if problem)
    assert values(problems_df, "line_text", "problem") == expected


def test_field_usage_distinguishes_bare_from_quoted_nan_and_skips_non_objects(frame):
    lines = [
        '{"a.b": NaN}',
        '[{"a.b": "NaN"}, 3, {"a.b": 1}]',
        '{"x": {"a.b": 1}}',
        '{"cut": 1',
    ]
    actual = values(
        field_usage(make_raw_lines_df(frame, lines)),
        "field_name",
        "json_type",
        "records",
    )
    assert actual == [("a.b", "number", 2), ("a.b", "string", 1), ("x", "object", 1)]


def test_audit_import_is_idempotent_and_reloads_overwritten_files(spark, tmp_path):
    partition_dir = tmp_path / "audit" / f"dt={day(0)}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "aggregate.json").write_text('{\n  "status": "suc')
    (partition_dir / "pipeline.json").touch()

    def write_ingest_audit_and_import(status, hour):
        content = {
            "status": status,
            "written_at_utc": f"2026-02-03T0{hour}:00:00+00:00",
        }
        (partition_dir / "ingest.json").write_text(json.dumps(content, indent=2))
        audit_files_df = read_audit_files(spark, str(tmp_path / "audit"))
        table = import_audit_files(audit_files_df, str(tmp_path / "history"))
        return values(table.read(), "job", "readable", "status")

    initial_rows = [
        ("aggregate", False, None),
        ("ingest", True, "failed"),
        ("pipeline", False, None),
    ]
    assert write_ingest_audit_and_import("failed", hour=1) == initial_rows
    assert write_ingest_audit_and_import("failed", hour=1) == initial_rows
    assert write_ingest_audit_and_import("success", hour=2) == sorted(
        [*initial_rows, ("ingest", True, "success")]
    )


def test_duplicate_lines_have_unique_ids(lake, tmp_path):
    for offset in (0, 1):
        write_raw_file(tmp_path, offset, ["same"] * 3)
    assert len(set(values(lake.raw.read_lines(), "line_id"))) == 6
