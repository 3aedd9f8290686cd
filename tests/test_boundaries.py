"""Test report boundary conditions on small inputs with hand-computed expected results."""

import pytest

from daybook.plans import catalog
from tests.awkward import write_dataset
from tests.support import (
    NAN,
    day,
    make_event,
    epoch_to_datetime,
    day_start_epoch,
    values,
)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on one input table and returns the selected columns."""

    def run_query(name, rows, *columns, table="curated_store"):
        return values(
            catalog()[name](spark, write_dataset(tmp_path, {table: rows})), *columns
        )

    return run_query


def make_events(*event_specs) -> list[dict]:
    """Build events from (user ID, event type, offset in seconds) tuples, with IDs starting at 0."""
    return [
        make_event(
            event_id, user_id, event_type, event_ts=day_start_epoch(0) + offset_seconds
        )
        for event_id, (user_id, event_type, offset_seconds) in enumerate(event_specs)
    ]


def visits(days_by_user: dict[int, list[int]]) -> list[dict]:
    return [
        make_event(user_id, user_id, on=offset)
        for user_id, days in days_by_user.items()
        for offset in days
    ]


def test_daily_metrics_are_zero_without_valid_records(report):
    rows = [
        make_event(1, 7),
        make_event(1, 8),
        make_event(2, 7),
        make_event(3, None),
        make_event(None, on=1),
    ]
    assert report("daily_metrics", rows, table="raw_events") == [
        ("2026-02-02", 2, 1),
        ("2026-02-03", 0, 0),
    ]


def test_equal_timestamps_do_not_advance_funnel(report):
    rows = make_events(
        *[(1, "view", 1), (1, "click", 2), (1, "purchase", 3)],
        *[(2, "view", 1), (2, "click", 1), (2, "purchase", 3)],
        *[(3, "view", 1), (3, "click", 2), (3, "purchase", 2)],
        *[(4, "click", 1), (4, "view", 2), (4, "purchase", 3), (4, "click", 4)],
        (5, "view", NAN),
    )
    assert report("ordered_funnel", [*rows, make_event(1, kind="click", on=1)]) == [
        (day(0), 4, 3, 1, 0.25),
        (day(1), 0, 0, 0, None),
    ]


def test_attribution_window_bounds_are_inclusive(report):
    rows = make_events(
        *[(1, "click", 0), (1, "purchase", 86400), (1, "purchase", 86400.5)],
        *[(2, "purchase", 5), (2, "click", 5), (2, "click", 5), (2, "click", 5.5)],
        *[(3, "view", 1), (3, "purchase", 6)],
    )
    actual = report("purchase_attribution", rows, "event_id", "click_event_id")
    assert actual == [(1, 0), (2, None), (3, 5), (8, None)]


def test_session_ends_only_when_gap_exceeds_30_minutes(report):
    rows = make_events(
        *[
            (1, "view", 85000),
            (1, "purchase", 86800),
            (1, "view", 86800),
            (1, "view", 88600.5),
        ],
        *[(2, "view", 86000), (2, "view", NAN)],
    )
    actual = report(
        "user_sessions", rows, "user_id", "session_no", "events", "purchase_events"
    )
    assert actual == [(1, 1, 3, 1), (1, 2, 1, 0), (2, 1, 1, 0)]


def test_cohorts_start_on_monday_and_include_empty_weeks(report):
    assert report(
        "weekly_retention_cohorts", visits({1: [0, 14], 2: [6], 3: [7, 13]})
    ) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 2, 0, 0.0),
        (day(0), 2, 2, 1, 0.5),
        (day(7), 0, 1, 1, 1.0),
        (day(7), 1, 1, 0, 0.0),
    ]


def test_growth_accounting_includes_days_without_events(report):
    assert report(
        "daily_growth_accounting", visits({1: [0, 1, 3], 2: [0], 3: [1], 4: [3]})
    ) == [
        (day(0), 2, 2, 0, 0, 0, 2),
        (day(1), 2, 1, 1, 0, 1, 3),
        (day(2), 0, 0, 0, 0, 2, 3),
        (day(3), 2, 1, 0, 1, 0, 4),
    ]


def test_no_alert_at_exactly_half_or_double_baseline(report):
    volumes = {
        weekday + 7 * week: n
        for weekday in range(4)
        for week, n in enumerate([1, 4, 50])
    }
    volumes |= {21: 1, 22: 2, 23: 8, 24: 9, 25: 1}
    rows = [
        make_event(n, on=day_offset)
        for day_offset, volume in volumes.items()
        for n in range(volume)
    ]
    actual = report(
        "daily_metric_alerts", rows, "metric", "dt", "baseline", "ratio", "alert"
    )
    assert actual[-6:] == [
        ("total_events", day(20), None, None, "none"),
        ("total_events", day(21), 4, 0.25, "drop"),
        ("total_events", day(22), 4, 0.5, "none"),
        ("total_events", day(23), 4, 2.0, "none"),
        ("total_events", day(24), 4, 2.25, "spike"),
        ("total_events", day(25), 0, None, "spike"),
    ]


def test_ledger_orders_by_time_then_id_and_effective_status_ignores_skips(report):
    entries = [(0, "failed", 5), (0, "success", 4), (0, "skipped", 6)]
    entries += [(1, "failed", 5), (1, "success", 5), (2, "skipped", 1)]
    rows = [
        dict(
            record_id=n,
            dt=day(day_offset),
            job="ingest",
            status=status,
            written_at=epoch_to_datetime(written_ts),
        )
        for n, (day_offset, status, written_ts) in enumerate(entries)
    ]
    columns = "record_id", "status", "effective_status", "records"
    assert report("ledger_latest", rows, *columns, table="run_ledger") == [
        (2, "skipped", "failed", 3),
        (4, "success", "success", 2),
        (5, "skipped", None, 1),
    ]
