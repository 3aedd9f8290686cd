"""Apply late, misfiled and repaired events to curated day partitions.

Lake-level functions persist the added records as input for later ingests, publish metrics for
complete days only, and write audit records. They are built on the table-level functions. All
functions are idempotent.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import cached, count_rows_per_day, run_concurrently
from daybook.functions.times import is_in_days
from daybook.jobs.aggregate import aggregate_days, update_metrics_incrementally
from daybook.jobs.audit import Days, JobAudit, Records
from daybook.operators.changes import INSERTED, UPDATED, find_changes, misfiled_events
from daybook.operators.dedup import deduplicate_events, with_ingested_at
from daybook.operators.lookup import matching, unseen, anti_join_batch
from daybook.operators.policy import DEFAULT_POLICY, IngestPolicy
from daybook.operators.repair import KEY_ALIASES, repaired_records
from daybook.schemas import (
    EVENT_KEY,
    EXPIRED,
    MERGE,
    REFILE,
    REPAIR,
    SUCCESS,
    added_columns,
)
from daybook.sources.day_table import DayTable
from daybook.sources.days import parse_days, find_up_to_date_days
from daybook.sources.file_edits import rewrite_parquet_files, collect_file_days
from daybook.sources.lake import Lake
from daybook.sources.layout import repartition_by_row_counts
from daybook.sources.scratch import set_aside

AWAITING_INGEST = "awaiting_ingest"
NO_NEW_DATA = "nothing_new"


def merge_deliveries(lake: Lake, late_df: DataFrame) -> Records:
    """Merge late-arriving raw records and restate the metrics of the affected complete days.

    Records for a day with no curated partition are deferred until that day is ingested, so merging
    and running a day give the same result in either order. Up-to-date metrics are updated
    incrementally. If an interrupted run leaves them stale, the next merge recomputes those days.
    """
    incremental_days: set[date] = set()

    def merge(df: DataFrame, days: set[date]) -> dict[date, int]:
        up_to_date_days = find_up_to_date_days(
            lake.curated, lake.metrics, lake.curated.complete_days(days)
        )

        def update_metrics(changes_df: DataFrame, counts: Mapping[date, int]) -> None:
            if pending_counts := {
                day: counts[day] for day in up_to_date_days.intersection(counts)
            }:
                incremental_days.update(
                    update_metrics_incrementally(lake, changes_df, pending_counts)
                )

        return upsert_late_records(
            lake.plain_curated, df, lake.policy(), update_metrics
        )

    records = _apply_correction(lake, MERGE, late_df, merge)
    restate_metrics(
        lake,
        {day: record for day, record in records.items() if day not in incremental_days},
    )
    return records


def recover_misfiled_days(lake: Lake, days: Days) -> Records:
    """Add misfiled events found only in these raw days to their correct days and restate metrics."""
    misfiled_df = misfiled_events(
        lake.raw.read(parse_days(days)), lake.policy(), *lake.extra_columns
    )
    records = _apply_correction(
        lake,
        REFILE,
        misfiled_df,
        lambda df, _: append_new_events(lake.plain_curated, df),
    )
    restate_metrics(lake, records)
    return records


def replay_repaired(
    lake: Lake, days: Days, key_aliases: Mapping[str, Collection[str]] = KEY_ALIASES
) -> Records:
    """Recover events dropped from complete days because of quoted numbers or misspelled keys.

    Raw files and existing rows are unchanged. Pass the result to :func:`restate_metrics` to update
    the metrics.
    """
    curated = lake.plain_curated
    days = curated.complete_days(parse_days(days))
    repaired_df = repaired_records(
        lake.raw.read_lines(days), key_aliases, lake.extra_fields
    )
    events_df = deduplicate_events(
        lake.policy().valid(repaired_df), *lake.extra_columns
    )
    with set_aside(events_df, "repaired") as events_df:
        missing_df = unseen(events_df, curated.read(days), EVENT_KEY, events_df.count())
        return _apply_correction(
            lake, REPAIR, missing_df, lambda df, _: append_new_events(curated, df)
        )


def restate_metrics(
    lake: Lake, records: Records, also: Collection[date] = ()
) -> Records:
    """Recompute metrics for the complete days changed by a correction.

    Other days in ``records`` or ``also`` are recomputed if an interrupted job left them stale.
    """
    days = records.keys() | also
    complete_days = lake.curated.complete_days(days) - lake.expired(days)
    changed_days = {
        day for day, record in records.items() if record["status"] == SUCCESS
    }
    stale_days = complete_days - find_up_to_date_days(
        lake.curated, lake.metrics, complete_days - changed_days
    )
    return aggregate_days(lake, stale_days, force=True)


def upsert_late_records(
    curated: DayTable,
    late_df: DataFrame,
    policy: IngestPolicy = DEFAULT_POLICY,
    follow: Callable[[DataFrame, Mapping[date, int]], None] | None = None,
) -> dict[date, int]:
    """Upsert late raw records, giving the same result as if they had been ingested on time.

    Inserts go to new files. Only files containing an updated event are rewritten, and their other
    rows keep ``ingested_at``. Returns the number of inserted or updated rows per day. The optional
    ``follow`` callback receives those rows and counts after the write.
    """
    curated.recover()
    extra_columns = added_columns(curated.schema)
    with cached(
        deduplicate_events(policy.valid(late_df), *extra_columns)
    ) as incoming_df:
        if not (incoming_counts := count_rows_per_day(incoming_df)):
            return {}
        diff_df = find_changes(
            curated.read(incoming_counts),
            incoming_df,
            sum(incoming_counts.values()),
            *extra_columns,
        )
        with set_aside(diff_df, "changes") as changes_df:
            counts = _write_changes(curated, changes_df)
            if follow:
                follow(changes_df, counts)
    return counts


def append_new_events(curated: DayTable, events_df: DataFrame) -> dict[date, int]:
    """Append already deduplicated events whose key is new, and return the insert count per day."""
    curated.recover()
    daily_counts = count_rows_per_day(events_df)
    with cached(
        unseen(
            events_df, curated.read(daily_counts), EVENT_KEY, sum(daily_counts.values())
        )
    ) as new_df:
        if insert_counts := count_rows_per_day(new_df):
            curated.append(
                repartition_by_row_counts(with_ingested_at(new_df), insert_counts),
                insert_counts,
            )
    return insert_counts


def insert_if_absent(
    table: DayTable, df: DataFrame, key_columns: list[str]
) -> set[date]:
    """Append rows whose key is not in the table, and return all days present in ``df``.

    Keys must be unique in ``df`` and include ``dt``, so only the matching partitions are read. No
    separate checkpoint is needed: a retry appends only the rows that an interrupted run missed.
    """
    table.recover()
    with cached(df):
        daily_counts = count_rows_per_day(df)
        if daily_counts:
            new_df = unseen(
                df, table.read(daily_counts), key_columns, sum(daily_counts.values())
            )
            table.append(repartition_by_row_counts(new_df, daily_counts), daily_counts)
    return set(daily_counts)


def append_misfiled_events(table: DayTable, raw_df: DataFrame) -> set[date]:
    """Append events that ingest drops only because they are in the wrong day partition.

    Writes them to their correct days and returns those days. If the table has a ``found_in``
    column, it is set to the day of the source partition.
    """
    return insert_if_absent(table, with_ingested_at(misfiled_events(raw_df)), EVENT_KEY)


def _apply_correction(
    lake: Lake,
    job: str,
    records_df: DataFrame,
    apply_fn: Callable[[DataFrame, set[date]], Mapping[date, int]],
) -> Records:
    """Persist records to the late table and call ``apply_fn`` on those for already curated days."""
    curated = lake.plain_curated
    curated.recover()
    with set_aside(lake.as_records(records_df), "records") as records_df:
        daily_counts = count_rows_per_day(records_df)
        with JobAudit(
            lake.ledger, job, daily_counts, False, source=lake.late, targets=[curated]
        ) as audit:
            audit.skip(lake.expired(audit.open), EXPIRED)
            new_df = records_df.filter(is_in_days(audit.open)).subtract(
                lake.late.read(audit.open)
            )
            curated_days = audit.open & curated.days()
            _, change_counts = run_concurrently(
                lake.spark,
                lambda: lake.late.append(
                    repartition_by_row_counts(new_df, daily_counts)
                ),
                lambda: apply_fn(
                    records_df.filter(is_in_days(curated_days)), curated_days
                ),
            )
            audit.skip(audit.open - curated_days, AWAITING_INGEST)
            for day, row_count in sorted(change_counts.items()):
                audit.close(day, SUCCESS, changed_rows=row_count)
            audit.skip(audit.open, NO_NEW_DATA)
    return audit.records


def _write_changes(curated: DayTable, changes_df: DataFrame) -> dict[date, int]:
    outcome = F.col("outcome")
    daily_counts = (
        changes_df.groupBy("dt")
        .agg(F.count("*"), F.count_if(outcome == UPDATED))
        .collect()
    )
    update_counts = {day: updates for day, _, updates in daily_counts if updates}
    insert_counts = {
        day: total - updates for day, total, updates in daily_counts if total > updates
    }

    def update() -> None:
        num_updates = sum(update_counts.values())
        updates_df = changes_df.filter(outcome == UPDATED)
        matched_df = matching(
            curated.read_with_file(update_counts), updates_df, EVENT_KEY, num_updates
        )
        with set_aside(
            updates_df.join(matched_df.select(*EVENT_KEY, "file"), EVENT_KEY), "new"
        ) as new_df:

            def apply_updates(old_df: DataFrame) -> DataFrame:
                return anti_join_batch(old_df, new_df, EVENT_KEY, num_updates).union(
                    new_df.select(old_df.columns)
                )

            rewrite_parquet_files(
                curated.spark,
                curated.path,
                curated.schema,
                collect_file_days(new_df),
                apply_updates,
            )

    def insert() -> None:
        curated.append(
            repartition_by_row_counts(
                changes_df.filter(outcome == INSERTED), insert_counts
            )
        )

    if writes := [
        write
        for write, counts in ((update, update_counts), (insert, insert_counts))
        if counts
    ]:
        with curated.changing(update_counts | insert_counts):
            run_concurrently(curated.spark, *writes)
    return {day: total for day, total, _ in daily_counts}
