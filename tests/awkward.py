"""A small edge-case dataset with many ties, boundary values and invalid values.

All data, including the corrupted text, is synthetic.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.sources.dataset import TABLES
from tests.support import (
    INF,
    NAN,
    day,
    make_event,
    epoch_to_datetime,
    to_json_line,
    day_start_epoch,
)

CURATED_DAYS = (-45, -44, -8, -3, -2, -1, 0, 1, 6, 7)
RAW_DAYS = (0, 1, 2, 3, 6)
LATE_DAYS = (-8, -5, 0, 7)
DAY_WITHOUT_VALID_ROWS = 6

USER_IDS = (1, 1, 1, 1, 1, 1, -1, 0, 2**63 - 1, -(2**63), *range(2, 12))
EVENT_TYPES = ("view", "view", "click", "click", "purchase")
# Seconds after midnight, covering ties and gaps at or near session, hour and day boundaries.
TIME_OFFSETS_SECONDS = (
    0,
    0,
    0.5,
    59,
    60,
    1800,
    3600,
    5400.5,
    7200.75,
    84600,
    86399.999,
    86400,
    -0.001,
    200000,
)
BAD_TIMESTAMPS = (NAN, INF, -INF, 0.0, -0.0, -5.0, 0.25, 4e9, 1e11, 1.77e12)
BAD_EVENT_TYPES = (
    None,
    "",
    "Click",
    " view ",
    "view\t",
    "signup",
    "SHARE",
    "clicK",
    "ｖｉｅｗ",
    "*",
)
BAD_DATES = (
    None,
    "",
    "2026-2-3",
    "2026-02-30",
    "2026-02-03 ",
    "2026-02-03\n",
    "0000-01-01",
)
OTHER_DATES = ("2026-02-03", "2026-02-04", "2026-01-01", "0001-01-01", "9999-12-31")

EDGE_CASE_LINES = (
    "",
    "  \t",
    "not json",
    "null",
    "17",
    '"text"',
    "{}",
    "[]",
    "[1, 2]",
    '[{"event_id": 1}, null]',
    '[{"event_id": 1}, {"event_id": 2}',
    '{"event_id": 1, "user_id": 2, "event_type": "vi',
    '{"event_id": "2", "user_id": 1, "event_ts": 1.5}',
    '{"event_id": 3.0, "user_id": 1e2}',
    '{"event_id": 9223372036854775807, "user_id": -9223372036854775808}',
    '{"event_id": 9223372036854775808, "user_id": 123456789012345678901234567890}',
    '{"event_id": {"a": 1}, "user_id": [1], "event_ts": true}',
    '{"event_id": null, "user_id": null, "event_ts": null}',
    '{"event_id": 4, "event_ts": "1.5"}',
    '{"event_id": 5, "event_ts": "NaN"}',
    '{"event_id": 6, "event_ts": NaN, "note": "NaN"}',
    ' {"EVENT_ID": 7, "event_type": true, "event_date": 20260202, "event_ts": 7} ',
    '{"event_type": "\\u0076iew", "a.b": null, "caf\\u00e9": [], "": {"user_id": "x"}}',
)


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file; tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table in the dataset."""
    rng = random.Random(seed)
    all_days = sorted({*CURATED_DAYS, *RAW_DAYS, -20, 9})
    return {
        "raw_events": _generate_raw_records(rng, RAW_DAYS, 600),
        "raw_lines": _generate_raw_lines(rng),
        "curated_store": _generate_curated_events(rng),
        "late_events": _generate_raw_records(
            rng, (*LATE_DAYS, DAY_WITHOUT_VALID_ROWS), 250
        ),
        "day_folders": [
            {"dt": day(day_offset), "layer": layer, "has_marker": rng.random() < 0.75}
            for day_offset in all_days
            for layer in ("curated", "daily_metrics", "events_by_type", "Curated")
            if rng.random() < 0.8
        ],
        "run_requests": [
            {
                "request_id": request_id,
                "dt": day(rng.choice(all_days)),
                "forced": rng.random() < 0.15,
            }
            for request_id in range(30)
        ],
        "run_ledger": [
            _generate_ledger_record(rng, record_id, rng.choice(all_days))
            for record_id in range(90)
        ],
        "audit_files": _generate_audit_files(),
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_id": user_id,
                "requested_at": epoch_to_datetime(day_start_epoch(0)),
            }
            for request_id, user_id in enumerate(
                (2, 2, None, -1, 100, 2**63 - 1, 2**32 + 3)
            )
        ],
    }


def _generate_valid_event(rng: random.Random, event_id: int, day_offset: int) -> dict:
    record = make_event(
        event_id,
        rng.choice(USER_IDS),
        rng.choice(EVENT_TYPES),
        on=day_offset,
        at=rng.choice(TIME_OFFSETS_SECONDS),
    )
    if rng.random() < 0.1:
        record["event_ts"] = rng.choice(BAD_TIMESTAMPS)
    return record


def _generate_curated_events(rng: random.Random) -> list[dict]:
    events = [
        _generate_valid_event(rng, event_id, day_offset)
        for day_offset in CURATED_DAYS
        for event_id in rng.sample(range(80), rng.choice((1, 5, 40, 70)))
    ]
    # 30 events crossing an hour boundary: within one minute for user 20, one second longer for 21.
    for user_id, first_offset in ((20, 3571), (21, 3570)):
        time_offsets = [first_offset, *(3590 + step % 20 for step in range(28)), 3630.9]
        events += [
            make_event(user_id * 100 + n, user_id, at=offset)
            for n, offset in enumerate(time_offsets)
        ]
    return events


def _generate_raw_records(
    rng: random.Random, days: tuple[int, ...], count: int
) -> list[dict]:
    bad_values_by_field = {
        "event_id": (None,),
        "user_id": (None, *range(30, 40)),
        "event_ts": (None,),
        "event_type": BAD_EVENT_TYPES,
        "event_date": BAD_DATES + OTHER_DATES,
    }
    records = []
    for _ in range(count):
        day_offset = rng.choice(days)
        record = _generate_valid_event(
            rng, 0 if rng.random() < 0.1 else rng.randrange(60), day_offset
        )
        record["landed_at"] = epoch_to_datetime(
            day_start_epoch(day_offset) + rng.choice((0, 10800, 10800.000001, 300000))
        )
        for field, bad_values in bad_values_by_field.items():
            if rng.random() < 0.1:
                record[field] = rng.choice(bad_values)
        if day_offset == DAY_WITHOUT_VALID_ROWS:
            record["user_id"] = None
        records += [record] * rng.choice((1, 1, 1, 2))
    return records


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    lines = [
        (record["dt"], to_json_line(record))
        for record in _generate_raw_records(rng, RAW_DAYS, 200)
    ]
    lines += [(day(rng.choice(RAW_DAYS)), text) for text in EDGE_CASE_LINES]
    lines.append(
        (
            day(0),
            f"[{to_json_line(make_event(900))}, {to_json_line(make_event(901, event_ts=NAN))}]",
        )
    )
    lines.append((day(9), ""))
    rng.shuffle(lines)
    return [
        {"line_id": n, "dt": dt, "line_text": text}
        for n, (dt, text) in enumerate(lines)
    ]


def _generate_ledger_record(
    rng: random.Random, record_id: int, day_offset: int
) -> dict:
    return {
        "record_id": record_id,
        "dt": day(day_offset),
        "job": rng.choice(
            ("ingest", "ingest", "aggregate", "aggregate", "pipeline", "Ingest")
        ),
        "status": rng.choice(
            ("success", "success", "success", "skipped", "failed", "Success")
        ),
        "elapsed_seconds": rng.choice((None, NAN, INF, -INF, 0.0, 1.5, 60.0)),
        "written_at": epoch_to_datetime(
            day_start_epoch(rng.choice((0, 7, 30000))) - rng.choice((0, 0.5))
        ),
    }


def _generate_audit_files() -> list[dict]:
    payloads = [
        {
            "status": "success",
            "raw": 9,
            "dup_rate": 0,
            "written_at_utc": "2026-02-03T02:00:00+00:00",
        },
        {
            "status": "failed",
            "error": 'a\n"b" –',
            "written_at_utc": "2026-02-03T02:00:00.5-05:30",
        },
        {
            "daily_metrics": {"total_events": 5, "dau": 2},
            "dau": 7,
            "written_at_utc": "yesterday",
        },
        {"ingest": {"status": "skipped", "raw": 4}, "aggregate": {"status": "success"}},
        {
            "Status": "success",
            "raw": "many",
            "daily_metrics": 3,
            "valid": 8,
            "reason": None,
        },
        {},
        [{"status": "success"}],
        None,
    ]
    bodies = [json.dumps(payload, indent=2) for payload in payloads]
    bodies += ["", "\n", bodies[0][:-2], bodies[3][:-2]]
    return [
        {"dt": day(day_offset), "job": "ingest", "body": body}
        for day_offset, body in enumerate(bodies)
    ]
