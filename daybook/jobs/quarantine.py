"""Quarantine records rejected by ingest so that errors can be reported to upstream producers."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.frames import run_concurrently
from daybook.functions.rules import EVENT_TYPES
from daybook.operators.profiling import problem_lines
from daybook.operators.validation import rejected_events, valid_events
from daybook.schemas import DATE, EVENT_SCHEMA, LONG, STRING, schema
from daybook.sources.days import DayStore
from daybook.sources.layout import rebalance_by_day

REJECTED_RECORD = schema(EVENT_SCHEMA, reasons=STRING)
PROBLEM_LINE = schema(line_id=LONG, dt=DATE, problem=STRING, line_text=STRING)


def split_records(
    raw_df: DataFrame,
    days: Collection[date],
    accepted: DayStore,
    quarantine: DayStore,
    allowed_types: Sequence[str] = EVENT_TYPES,
) -> None:
    """Overwrite the given days in both tables, routing each raw record to exactly one of them.

    Records read from day partitions are already clustered by day, so accepted records are written
    without a shuffle. Only the few rejected records are shuffled, to reduce the file count.
    """
    run_concurrently(
        raw_df.sparkSession,
        lambda: accepted.overwrite(valid_events(raw_df, allowed_types), days),
        lambda: quarantine.overwrite(
            rebalance_by_day(rejected_events(raw_df, allowed_types)), days
        ),
    )


def quarantine_lines(
    lines_df: DataFrame, days: Collection[date], quarantine: DayStore
) -> None:
    """Overwrite the given quarantine days with the raw text of lines that violate the schema."""
    quarantine.overwrite(rebalance_by_day(problem_lines(lines_df)), days)
