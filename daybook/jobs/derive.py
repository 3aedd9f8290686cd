"""Compact tables derived from curated data, so reports and models can avoid scanning events."""

from collections.abc import Collection
from datetime import date

from daybook.frames import run_concurrently
from daybook.jobs.audit import Days, JobAudit, Records, RunContext
from daybook.jobs.user_summary import UserSummary
from daybook.operators.audience import user_days
from daybook.operators.bloom import BLOOM_FILTER, build_bloom_filter
from daybook.operators.sketches import sketch_daily_users
from daybook.schemas import (
    DERIVE,
    EXPIRED,
    SUCCESS,
    USER_DAY_SCHEMA,
    USER_SKETCH_SCHEMA,
)
from daybook.sources.days import DaySource, DayStore, find_up_to_date_days
from daybook.sources.lake import Lake
from daybook.sources.layout import rebalance_by_day, one_file_per_day

ALREADY_DERIVED = "derived_exist"


class DerivedTables:
    """The tables under a lake's ``derived/`` directory."""

    def __init__(self, lake: Lake) -> None:
        self.user_days = lake.table("derived/user_days", USER_DAY_SCHEMA)
        self.user_sketches = lake.table("derived/user_sketches", USER_SKETCH_SCHEMA)
        self.key_filter = lake.table("derived/key_filter", BLOOM_FILTER)
        self.user_summary = UserSummary(lake.spark, f"{lake.root}/derived/user_summary")


def derive_days(
    lake: Lake, days: Days, force: bool | Days = False, *, run: RunContext | None = None
) -> Records:
    """Refresh the :class:`DerivedTables` from the given curated days.

    Days unchanged since they were last derived are skipped unless ``force`` is true or lists them.
    Expired days are always skipped. Returns each day's audit record. If any day has no curated
    partition, raises ``MissingInputError`` after processing the others.
    """
    tables = DerivedTables(lake)
    daily_tables = (tables.user_days, tables.user_sketches, tables.key_filter)
    with JobAudit(
        lake.ledger,
        DERIVE,
        days,
        force,
        source=lake.curated,
        targets=daily_tables,
        run=run,
    ) as audit:
        audit.skip(lake.expired(audit.open), EXPIRED)
        audit.fail_days_without_input()
        audit.skip(
            find_up_to_date_days(lake.curated, daily_tables, audit.unforced),
            ALREADY_DERIVED,
        )
        if pending_days := audit.open:
            write_user_days(lake.curated, pending_days, tables.user_days)
            # The summary has no completion markers, so write it before the tables that mark the job done.
            if pending_days & tables.user_summary.loaded_days():
                tables.user_summary.rebuild(tables.user_days)
            else:
                tables.user_summary.upsert(tables.user_days, pending_days)
            run_concurrently(
                lake.spark,
                lambda: write_user_sketches(
                    tables.user_days, pending_days, tables.user_sketches
                ),
                lambda: write_key_filter(lake.curated, pending_days, tables.key_filter),
            )
            for day in sorted(pending_days):
                audit.close(day, SUCCESS)
    return audit.records


def write_user_days(
    curated: DaySource, days: Collection[date], table: DayStore
) -> None:
    """Overwrite the given days of a ``USER_DAY_SCHEMA`` table with daily activity per user."""
    table.overwrite(rebalance_by_day(user_days(curated.read(days))), days)


def write_user_sketches(
    activity: DaySource, days: Collection[date], table: DayStore
) -> None:
    """Overwrite the given days of a ``USER_SKETCH_SCHEMA`` table from events or user-day rows."""
    table.overwrite(one_file_per_day(sketch_daily_users(activity.read(days))), days)


def write_key_filter(
    curated: DaySource, days: Collection[date], table: DayStore
) -> None:
    """Overwrite the given days of a ``BLOOM_FILTER`` table with a Bloom filter of their event ids."""
    table.overwrite(rebalance_by_day(build_bloom_filter(curated.read(days))), days)
