"""Ingest raw records into the curated table."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame

from daybook.frames import cached
from daybook.functions.times import is_in_days
from daybook.jobs.audit import Days, JobAudit, Records, RunContext
from daybook.operators.dedup import (
    compute_ingest_stats,
    select_deduplicated_events,
    with_ingested_at,
    deduplicate_with_counts,
    with_event_date,
)
from daybook.operators.policy import IngestPolicy
from daybook.operators.validation import PASSED, QualityGate
from daybook.schemas import EXPIRED, HELD, INGEST, SUCCESS
from daybook.sources.lake import Lake
from daybook.sources.layout import plan_file_counts, repartition_by_file_counts

ALREADY_CURATED = "curated_exists"

# Raw bytes per core: the size at which one day saturates the cluster, and the multi-day batch target.
BUSY_BYTES = 128 * 2**20
PASS_BYTES = 2**30


def ingest_days(
    lake: Lake,
    days: Days,
    force: bool | Days = False,
    *,
    policy: IngestPolicy | None = None,
    run: RunContext | None = None,
) -> Records:
    """Overwrite curated days with the earliest valid copy of each event, including late arrivals.

    Complete days are skipped unless ``force`` is true or lists them. Expired days are always
    skipped. The event types allowed by ``policy`` are persisted in the lake for later jobs. Raw
    data is read once regardless of the number of days. Returns each day's audit record. If a day
    has no raw input or fails to ingest, the error is raised after all other days are processed.
    """
    with JobAudit(
        lake.ledger,
        INGEST,
        days,
        force,
        source=lake.raw,
        targets=[lake.curated],
        run=run,
    ) as audit:
        policy = lake.policy(policy)
        audit.skip(lake.expired(audit.open), EXPIRED)
        audit.fail_days_without_input()
        audit.skip(lake.curated.complete_days(audit.unforced), ALREADY_CURATED)

        def ingest_batch(batch_days: list[date]) -> None:
            records_df = policy.tidied(lake.delivered(batch_days))
            with cached(
                deduplicate_with_counts(
                    records_df, policy.allowed_types, *lake.extra_columns
                )
            ) as counted_df:
                _publish(
                    lake,
                    counted_df,
                    _compute_daily_stats(counted_df, batch_days, policy.gate),
                    audit,
                )

        cores = lake.spark.sparkContext.defaultParallelism
        if errors := _ingest_with_bisection(
            ingest_batch,
            plan_backfill_batches(audit.open, lake.raw.sizes(audit.open), cores),
            audit,
        ):
            raise errors[0]
    return audit.records


def plan_backfill_batches(
    days: Collection[date], bytes_by_day: Mapping[date, int], cores: int
) -> Iterator[list[date]]:
    """Split a backfill into batches of days to limit how much data is cached at once.

    A large day gets its own batch and needs one shuffle. Small days are batched together and need
    a second shuffle to repartition them by day.
    """
    batch, batch_bytes = [], 0
    for day in sorted(days):
        day_bytes = bytes_by_day.get(day, 0)
        if day_bytes >= cores * BUSY_BYTES:
            yield [day]
            continue
        batch.append(day)
        batch_bytes += day_bytes
        if batch_bytes >= cores * PASS_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _ingest_with_bisection(
    ingest: Callable[[list[date]], None], batches: Iterable[list[date]], audit: JobAudit
) -> list[Exception]:
    """Ingest batches of days, recursively bisecting failed batches to isolate the failing days."""
    errors = []
    for days in batches:
        try:
            ingest(days)
        except Exception as error:
            if mid := len(days) // 2:
                errors += _ingest_with_bisection(
                    ingest, [days[:mid], days[mid:]], audit
                )
            else:
                audit.fail(days, error)
                errors.append(error)
        audit.end_pass()
    return errors


def _compute_daily_stats(
    counted_df: DataFrame, days: Collection[date], gate: QualityGate | None
) -> Records:
    # Days with only empty files have no rows in counted_df, so default their stats to zero.
    empty_stats = {"raw": 0, "valid": 0, "dedup": 0, "dup_removed": 0, "dup_rate": 0.0}
    stats_df = compute_ingest_stats(counted_df)
    if gate:
        stats_df = stats_df.withColumn("verdict", gate.verdict())
        empty_stats["verdict"] = PASSED
    return dict.fromkeys(days, empty_stats) | {
        row.dt: row.asDict() for row in stats_df.collect()
    }


def _publish(
    lake: Lake, counted_df: DataFrame, stats: Records, audit: JobAudit
) -> None:
    passed_days = {day for day in stats if stats[day].get("verdict", PASSED) == PASSED}
    deduped_df = select_deduplicated_events(counted_df).filter(is_in_days(passed_days))
    file_counts = plan_file_counts(
        lake.spark, {day: stats[day]["dedup"] for day in passed_days}
    )
    # A single day is already evenly distributed, so coalesce it to avoid a shuffle.
    deduped_df = (
        deduped_df.coalesce(*file_counts.values())
        if len(file_counts) == 1
        else repartition_by_file_counts(deduped_df, file_counts)
    )
    events_df = with_ingested_at(with_event_date(deduped_df))
    written_days = lake.curated.overwrite(
        events_df, passed_days, unless_complete=passed_days - audit.forced
    )

    for day in sorted(stats.keys() - passed_days):
        audit.close(day, HELD, **stats[day])
    for day in sorted(written_days):
        audit.close(day, SUCCESS, **stats[day])
    audit.skip(passed_days - written_days, ALREADY_CURATED)
