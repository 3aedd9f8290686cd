"""Check read consistency by polling a lake while two ingests write the same days concurrently."""

from dataclasses import replace
from datetime import date
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import run_concurrently, create_small_df
from daybook.jobs.ingest import ingest_days
from daybook.operators.dedup import deduplicate_events
from daybook.schemas import BOOLEAN, DATE, EVENT_SCHEMA, LONG, schema
from daybook.sources.days import RawSource
from daybook.sources.lake import Lake

# Maps each non-empty day to its (row count, checksum).
type _Content = dict[date, tuple[int, int]]

_EMPTY_CHECKSUM = (0, 0)
_REPORT_SCHEMA = schema(
    dt=DATE,
    events_before=LONG,
    scheduled_events=LONG,
    backfill_events=LONG,
    always_whole=BOOLEAN,
    ends_current=BOOLEAN,
)


def simulate_concurrent_ingest(lake: Lake, scheduled_input: RawSource) -> DataFrame:
    """Run a scheduled ingest of ``scheduled_input`` concurrently with a backfill of all raw days.

    Both runs overwrite existing days; only the backfill is forced for new days. The curated table
    is polled until both finish. Returns one row per day with the event counts of the original and
    both new versions. ``always_whole`` is true if every read exactly matched one of these versions.
    ``ends_current`` is true if the final read matched a forced run's version, or the original if
    the day was not ingested.
    """
    curated_days = lake.curated.days()
    raw_days = lake.raw.days()
    initial, scheduled, backfill = run_concurrently(
        lake.spark,
        lambda: _compute_daily_checksums(lake.curated.read()),
        lambda: _compute_daily_checksums(
            deduplicate_events(lake.policy().valid(scheduled_input.read()))
        ),
        lambda: _compute_daily_checksums(
            deduplicate_events(lake.policy().valid(lake.raw.read()))
        ),
    )
    done_flags, snapshots = (Event(), Event()), []

    def ingest(source: RawSource, forced_days: set[date], done: Event) -> None:
        try:
            ingest_days(replace(lake, raw=source), raw_days, forced_days)
        finally:
            done.set()

    def poll_curated_table() -> None:
        while not all(done.is_set() for done in done_flags):
            snapshots.append(_compute_daily_checksums(lake.curated.read()))
        snapshots.append(_compute_daily_checksums(lake.curated.read()))

    run_concurrently(
        lake.spark,
        lambda: ingest(scheduled_input, curated_days, done_flags[0]),
        lambda: ingest(lake.raw, raw_days, done_flags[1]),
        poll_curated_table,
    )

    def build_report_row(day: date) -> dict:
        initial_state, scheduled_state, backfill_state = (
            version.get(day, _EMPTY_CHECKSUM)
            for version in (initial, scheduled, backfill)
        )
        observed = [snapshot.get(day, _EMPTY_CHECKSUM) for snapshot in snapshots]
        row = {"dt": day, "events_before": initial_state[0]}
        if day not in raw_days:
            return row | {
                "always_whole": set(observed) == {initial_state},
                "ends_current": observed[-1] == initial_state,
            }
        return row | {
            "scheduled_events": scheduled_state[0],
            "backfill_events": backfill_state[0],
            "always_whole": set(observed)
            <= {initial_state, scheduled_state, backfill_state},
            "ends_current": observed[-1] == backfill_state
            or (day in curated_days and observed[-1] == scheduled_state),
        }

    return create_small_df(
        lake.spark,
        [build_report_row(day) for day in curated_days | raw_days],
        _REPORT_SCHEMA,
    )


def _compute_daily_checksums(events_df: DataFrame) -> _Content:
    checksums_df = events_df.groupBy("dt").agg(
        F.count("*"), F.bit_xor(F.xxhash64(*EVENT_SCHEMA.names))
    )
    return {
        day: (row_count, checksum)
        for day, row_count, checksum in checksums_df.collect()
    }
