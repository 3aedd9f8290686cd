"""Aggregate curated partitions into the two metrics tables."""

from collections import Counter
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import count_rows_per_day, run_concurrently, create_small_df
from daybook.functions.times import is_in_days
from daybook.jobs.audit import Days, JobAudit, Records, RunContext
from daybook.operators.changes import net_event_deltas, active_user_deltas
from daybook.operators.dedup import with_event_date
from daybook.operators.ledger import stale_days
from daybook.operators.metrics import (
    unpivot_metrics_tables,
    daily_totals,
    events_by_type,
    zero_fill_days,
)
from daybook.schemas import AGGREGATE, DAILY_METRICS_SCHEMA, EXPIRED, SUCCESS
from daybook.sources.days import parse_days, find_up_to_date_days
from daybook.sources.lake import Lake
from daybook.sources.layout import one_file_per_day

ALREADY_AGGREGATED = "metrics_exist"


def aggregate_days(
    lake: Lake, days: Days, force: bool | Days = False, *, run: RunContext | None = None
) -> Records:
    """Overwrite the given days' partitions in ``daily_metrics`` and ``events_by_type``.

    A day is skipped if both outputs are complete and no older than its curated events, unless
    ``force`` is true or includes it. Expired days are always skipped. A day without events gets a
    row of zeros. Returns each day's audit record. If any day has no curated partition, raises
    ``MissingInputError`` after processing the other days.
    """
    with JobAudit(
        lake.ledger,
        AGGREGATE,
        days,
        force,
        source=lake.curated,
        targets=lake.metrics,
        run=run,
    ) as audit:
        audit.skip(lake.expired(audit.open), EXPIRED)
        audit.fail_days_without_input()
        audit.skip(
            find_up_to_date_days(lake.curated, lake.metrics, audit.unforced),
            ALREADY_AGGREGATED,
        )
        if audit.open:
            for day, totals in _write_metrics(lake, audit.open).items():
                audit.close(day, SUCCESS, **totals)
    return audit.records


def update_metrics_incrementally(
    lake: Lake, changes_df: DataFrame, row_counts: Mapping[date, int]
) -> set[date]:
    """Apply newly merged changes as deltas to metrics that were up to date before the merge.

    This avoids shuffling the days' events. A day whose adjusted event counts don't sum to its row
    count is left stale for :func:`aggregate_days` to recompute. Returns the updated days.
    """
    events_df, changes_df = lake.curated.read(row_counts), changes_df.filter(
        is_in_days(row_counts)
    )
    adjusted_df = lake.events_by_type.read(row_counts).drop("event_date")
    adjusted_df = adjusted_df.unionByName(
        net_event_deltas(changes_df, "event_type", "stored_type")
    )
    adjusted_df = adjusted_df.groupBy("dt", "event_type").agg(
        F.sum("events").alias("events")
    )
    type_counts, actual_counts, published_dau, dau_deltas = run_concurrently(
        lake.spark,
        lambda: adjusted_df.filter("events != 0").toArrow().to_pylist(),
        lambda: count_rows_per_day(events_df),
        lambda: dict(lake.daily_metrics.read(row_counts).select("dt", "dau").collect()),
        lambda: dict(
            active_user_deltas(
                events_df, changes_df, sum(row_counts.values())
            ).collect()
        ),
    )
    adjusted_counts = Counter()
    for row in type_counts:
        adjusted_counts[row["dt"]] += row["events"]
    reconciled_days = {
        day for day in published_dau if adjusted_counts[day] == actual_counts[day]
    }
    totals = {
        day: {
            "total_events": actual_counts[day],
            "dau": published_dau[day] + dau_deltas[day],
        }
        for day in reconciled_days
    }

    type_counts = with_event_date(
        create_small_df(lake.spark, type_counts, adjusted_df.schema)
    )
    with JobAudit(
        lake.ledger,
        AGGREGATE,
        reconciled_days,
        True,
        source=lake.curated,
        targets=lake.metrics,
    ) as audit:
        run_concurrently(
            lake.spark,
            lambda: _write_totals(lake, totals),
            lambda: lake.events_by_type.overwrite(
                one_file_per_day(type_counts), reconciled_days
            ),
        )
        for day in sorted(reconciled_days):
            audit.close(day, SUCCESS, **totals[day])
    return reconciled_days


def refresh_stale_days(lake: Lake) -> Records:
    """Aggregate only the days that the ledger shows as ingested since their last aggregation."""
    stale_df = stale_days(lake.ledger.read()).select("dt", F.unix_micros("ingested_at"))
    ingest_micros_by_day = dict(stale_df.collect())
    if not ingest_micros_by_day:
        return {}
    after_last_ingest = timedelta(microseconds=max(ingest_micros_by_day.values()) + 1)
    run = RunContext(not_before=datetime.fromtimestamp(0, UTC) + after_last_ingest)
    return aggregate_days(lake, ingest_micros_by_day, force=True, run=run)


def reconcile_metrics(lake: Lake, days: Days) -> DataFrame:
    """Return the metrics for these days whose ``published`` and ``actual`` values differ.

    Actual values are recomputed from the curated table. A value missing on either side is null.
    Expired days are excluded because they have no events to compare against.
    """
    days = parse_days(days)
    days -= lake.expired(days)
    events_df = lake.curated.read(days)
    totals_df = zero_fill_days(daily_totals(events_df), lake.curated.days() & days)
    published_dfs = [table.read(days) for table in lake.metrics]
    return (
        unpivot_metrics_tables(*published_dfs, "published")
        .join(
            unpivot_metrics_tables(totals_df, events_by_type(events_df), "actual"),
            ["dt", "figure"],
            "full",
        )
        .filter(~F.equal_null("published", "actual"))
    )


def _write_metrics(lake: Lake, days: set[date]) -> Records:
    """Write both tables and return the daily totals. The two scans read one column each."""
    events_df = lake.curated.read(days)

    def write_totals() -> Records:
        totals = {day: {"total_events": 0, "dau": 0} for day in sorted(days)}
        for day, total_events, dau in daily_totals(events_df).collect():
            totals[day] = {"total_events": total_events, "dau": dau}
        _write_totals(lake, totals)
        return totals

    def write_type_counts() -> None:
        lake.events_by_type.overwrite(one_file_per_day(events_by_type(events_df)), days)

    return run_concurrently(lake.spark, write_totals, write_type_counts)[0]


def _write_totals(lake: Lake, totals: Records) -> None:
    rows = [{"dt": day, "event_date": day.isoformat()} | totals[day] for day in totals]
    lake.daily_metrics.overwrite(
        create_small_df(lake.spark, rows, DAILY_METRICS_SCHEMA), totals
    )
