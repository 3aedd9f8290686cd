"""Scheduler entry points that derive the daily job's run date from the clock."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import lookup_by_day
from daybook.jobs.audit import Records
from daybook.jobs.run import run_days
from daybook.sources.days import DayView
from daybook.sources.lake import Lake

TODAY = "today"

_DAYS_BACK = {TODAY: 0, "yesterday": 1}
_EPOCH = datetime.fromtimestamp(0, UTC)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def resolve_day(day: date | str, now: datetime) -> date:
    """Resolve a date, an ISO date string, or ``today``/``yesterday`` relative to ``now`` in UTC."""
    if day in _DAYS_BACK:
        return now.astimezone(UTC).date() - timedelta(_DAYS_BACK[day])
    return date.fromisoformat(str(day))


def run_daily(
    lake: Lake, day: date | str = TODAY, clock: Callable[[], datetime] = utc_now
) -> dict:
    """Run the pipeline for one day and return its audit record, with ingest stats and metrics."""
    (record,) = run_days(lake, [resolve_day(day, clock())]).values()
    return record


def replay_scheduled_runs(
    lake: Lake, records_df: DataFrame, start_times: Iterable[datetime], day: str = TODAY
) -> Records:
    """Replay :func:`run_daily` as of each of the past ``start_times`` in a single scan.

    Each run sees only records with ``landed_at`` at or before its start time, and must resolve to
    a distinct day. Runs without input raise ``MissingInputError`` after the others are processed.
    """
    start_times = set(start_times)
    cutoff_micros = {
        resolve_day(day, start): (start - _EPOCH) // timedelta(microseconds=1)
        for start in start_times
    }
    if len(cutoff_micros) < len(start_times):
        raise ValueError("several starts fall on one day")
    landed_df = records_df.filter(
        F.unix_micros("landed_at") <= lookup_by_day(cutoff_micros)
    )
    return run_days(
        replace(lake, raw=DayView(landed_df, "landed_by_start")), cutoff_micros
    )
