"""Property-based tests that compare results on generated rows with plain Python references."""

import json
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.functions.json_text import FAST_PATH_FIELDS, is_fast_path_record
from daybook.operators.changes import apply_changes, find_changes
from daybook.operators.dedup import (
    curate,
    compute_ingest_stats,
    deduplicate_with_counts,
)
from daybook.operators.metrics import daily_totals, events_by_type
from daybook.schemas import EVENT_SCHEMA, RAW_LINE_SCHEMA
from tests.support import INF, NAN, day, make_event, to_json_line, values

# Each example runs a Spark job, so generate only a few, each with many duplicate keys.
fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

RECORDS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "dt": st.sampled_from([day(0), day(1)]),
            "event_id": st.sampled_from([0, 1, 2, 2**63 - 1, None]),
            "user_id": st.sampled_from([1, 2, -(2**63), None]),
            "event_type": st.sampled_from(["click", "view", "purchase", "View", None]),
            "event_ts": st.sampled_from([1.0, 1.5, -INF, INF, NAN, None]),
            "event_date": st.sampled_from(
                ["2026-02-02", "2026-02-03", "2026-02-03", None]
            ),
        }
    ),
    min_size=120,
    max_size=200,
)


def is_valid(record):
    return (
        None not in record.values()
        and record["event_date"] == record["dt"].isoformat()
        and record["event_type"] in ("click", "view", "purchase")
    )


def expected_deduplicated_rows(records):
    def get_sort_key(record):
        event_ts = record["event_ts"]
        return (
            (1, 0) if math.isnan(event_ts) else (0, event_ts),
            record["user_id"],
            record["event_type"],
        )

    latest_first = sorted(filter(is_valid, records), key=get_sort_key, reverse=True)
    earliest_by_key = {
        (record["dt"], record["event_id"]): record for record in latest_first
    }
    return [
        tuple(earliest_by_key[key][name] for name in EVENT_SCHEMA.names)
        for key in sorted(earliest_by_key)
    ]


@fast_settings
@given(
    records=RECORDS_STRATEGY,
    rng=st.randoms(use_true_random=True),
    num_partitions=st.integers(1, 5),
)
def test_deduplication_is_invariant_to_order_duplicates_and_partitioning(
    frame, records, rng, num_partitions
):
    duplicated_records = rng.sample(records * 2, 2 * len(records))
    curated_df = curate(
        frame(duplicated_records, EVENT_SCHEMA).repartition(num_partitions)
    )
    assert repr(values(curated_df)) == repr(expected_deduplicated_rows(records))


@fast_settings
@given(records=RECORDS_STRATEGY)
def test_ingest_stats_reconcile_with_both_metric_tables(frame, records):
    raw_df = frame(records, EVENT_SCHEMA)
    raw_counts = Counter(record["dt"] for record in records)
    valid_counts = Counter(record["dt"] for record in filter(is_valid, records))
    dedup_counts = Counter(row[0] for row in expected_deduplicated_rows(records))
    stats = values(
        compute_ingest_stats(deduplicate_with_counts(raw_df)),
        "dt",
        "raw",
        "valid",
        "dedup",
    )
    assert stats == [
        (dt, raw_counts[dt], valid_counts[dt], dedup_counts[dt])
        for dt in sorted(raw_counts)
    ]

    summed_type_counts_df = events_by_type(curate(raw_df)).groupBy("dt").sum("events")
    totals_df = (
        daily_totals(curate(raw_df))
        .filter("dau BETWEEN 1 AND total_events")
        .drop("dau")
    )
    assert (
        values(totals_df)
        == values(summed_type_counts_df)
        == sorted(dedup_counts.items())
    )


@fast_settings
@given(on_time=RECORDS_STRATEGY, late=RECORDS_STRATEGY)
def test_merging_late_records_equals_ingesting_them_on_time(frame, on_time, late):
    existing_df = curate(frame(on_time, EVENT_SCHEMA))
    changes_df = find_changes(existing_df, curate(frame(late, EVENT_SCHEMA)), len(late))
    merged_df = apply_changes(existing_df, changes_df, len(late))
    assert repr(values(merged_df, *EVENT_SCHEMA.names)) == repr(
        expected_deduplicated_rows(on_time + late)
    )


def test_fast_path_accepts_only_well_formed_records(frame):
    # Synthetic mutations of a valid line, with each character deleted, duplicated or replaced.
    valid_line = to_json_line(make_event(10, user=-20, at=0.5))
    replacements = ["", *'0 .-"\\,:e}\N{ARABIC-INDIC DIGIT ONE}\t']
    lines = {
        valid_line[:i] + char + valid_line[i + 1 :]
        for i in range(len(valid_line))
        for char in replacements
    }
    lines |= {
        valid_line[:i] + valid_line[i] + valid_line[i:] for i in range(len(valid_line))
    }
    lines |= {to_json_line(make_event(event_id)) for event_id in (10**18 - 1, 2**63)}
    lines_df = frame(({"line_text": text} for text in lines), RAW_LINE_SCHEMA)
    fast_path_lines = values(
        lines_df.filter(is_fast_path_record(F.col("line_text"))), "line_text"
    )

    assert valid_line in fast_path_lines
    for record in map(json.loads, fast_path_lines):
        json_types = [
            "string" if isinstance(value, str) else "number"
            for value in record.values()
        ]
        assert list(zip(record, json_types, strict=True)) == [
            field[:2] for field in FAST_PATH_FIELDS
        ]
        ids = record["event_id"], record["user_id"]
        assert all(
            isinstance(id_value, int) and abs(id_value) < 2**63 for id_value in ids
        )
