"""CLI command implementations. Each command's docstring is used as its help text."""

import logging
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import create_dates_df
from daybook.jobs.aggregate import aggregate_days, reconcile_metrics, refresh_stale_days
from daybook.jobs.audit import Records
from daybook.jobs.audit_import import import_audit_files
from daybook.jobs.compact import compact_days
from daybook.jobs.corrections import (
    merge_deliveries,
    recover_misfiled_days,
    replay_repaired,
    restate_metrics,
)
from daybook.jobs.derive import DerivedTables, derive_days
from daybook.jobs.erasure import erase_from_layers, find_orphaned_folders
from daybook.jobs.expiry import expire_days, find_expired_folders
from daybook.jobs.ingest import ingest_days
from daybook.jobs.quarantine import (
    PROBLEM_LINE,
    REJECTED_RECORD,
    quarantine_lines,
    split_records,
)
from daybook.jobs.run import run_days
from daybook.jobs.score import SCORE, score_days
from daybook.models.propensity import PURCHASE, RETURN
from daybook.operators.ledger import pending_steps, steps_without_input
from daybook.operators.metrics import rank_types
from daybook.operators.policy import IngestPolicy
from daybook.operators.repair import KEY_ALIASES
from daybook.operators.validation import QualityGate
from daybook.plans import catalog
from daybook.schemas import EVENT_SCHEMA, HELD, schema
from daybook.sources.json_folders import PartitionedJsonSource, read_audit_files
from daybook.sources.lake import Lake
from daybook.sources.versioned_table import VersionedDayTable
from daybook.streaming.curated import DailyMetricsStream, IngestStream, LateMergeStream
from daybook.streaming.hourly import QualityStream, TypeCountsStream
from daybook.streaming.job import StreamJob, StreamOptions
from daybook.streaming.open_days import OpenDaysStream
from daybook.streaming.sessions import SessionStream
from daybook.streaming.users import ActiveUsersStream, NewUsersStream

log = logging.getLogger(__name__)

# Stream job factories. Each takes the lake, the stream's folder and its options.
STREAMS: dict[str, Callable[[Lake, str, StreamOptions], StreamJob]] = {
    "ingest": lambda lake, *args: IngestStream(lake.plain_curated, *args),
    "open-days": lambda lake, *args: OpenDaysStream(lake.spark, *args),
    "merge": lambda lake, folder, *_: LateMergeStream(lake, folder),
    "daily-metrics": lambda lake, *args: DailyMetricsStream(lake.spark, *args),
    "quality": lambda lake, *args: QualityStream(lake.spark, *args),
    "type-counts": lambda lake, *args: TypeCountsStream(lake.spark, *args),
    "active-users": lambda lake, *args: ActiveUsersStream(lake.spark, *args),
    "sessions": lambda lake, *args: SessionStream(lake.spark, *args),
    "new-users": lambda lake, *args: NewUsersStream(lake.curated.read(), *args),
}

QUARANTINE_SCHEMAS = {
    "quarantine/accepted": EVENT_SCHEMA,
    "quarantine/rejected": REJECTED_RECORD,
    "quarantine/lines": PROBLEM_LINE,
}

OUTCOMES = {"return": RETURN, "purchase": PURCHASE}


class CommandError(Exception):
    """Raised when a command's outcome needs operator attention."""


def run(lake: Lake, options: Namespace) -> None:
    """Ingest days, then aggregate them."""
    records = run_days(
        lake, options.days, options.force, policy=_resolve_ingest_policy(lake, options)
    )
    _show_metrics(lake, records)
    _raise_if_quality_gate_failed(records)


def ingest(lake: Lake, options: Namespace) -> None:
    """Validate and deduplicate raw partitions into the curated table."""
    _raise_if_quality_gate_failed(
        ingest_days(
            lake,
            options.days,
            options.force,
            policy=_resolve_ingest_policy(lake, options),
        )
    )


def aggregate(lake: Lake, options: Namespace) -> None:
    """Compute metrics from curated partitions."""
    _show_metrics(lake, aggregate_days(lake, options.days, options.force))


def refresh(lake: Lake, options: Namespace) -> None:
    """Aggregate the days that were ingested after their metrics were built."""
    _show_metrics(lake, refresh_stale_days(lake))


def status(lake: Lake, options: Namespace) -> None:
    """List each day's pending steps according to the ledger, and whether their input exists."""
    requested_days_df, raw_days_df, curated_days_df = (
        create_dates_df(lake.spark, days)
        for days in (options.days, lake.raw.days(), lake.curated.days())
    )
    blocked_df = steps_without_input(requested_days_df, raw_days_df, curated_days_df)
    steps_df = pending_steps(lake.ledger.read(), requested_days_df).join(
        blocked_df, ["dt", "job"], "left"
    )
    pending_df = steps_df.withColumn("has_input", F.isnull("requests")).drop("requests")
    if count := _show_report(pending_df.orderBy("dt", F.desc("job"))):
        raise CommandError(f"{count} steps are not done")


def check(lake: Lake, options: Namespace) -> None:
    """Reconcile published metrics against the curated events."""
    if count := _show_report(
        reconcile_metrics(lake, options.days).orderBy("dt", "figure")
    ):
        raise CommandError(f"{count} published figures differ from the curated table")


def derive(lake: Lake, options: Namespace) -> None:
    """Update the user tables, sketches and key filter under derived/ from curated partitions."""
    derive_days(lake, options.days, options.force)


def score(lake: Lake, options: Namespace) -> None:
    """Write user propensity scores for the week after each derived day to scores/."""
    score_days(
        lake, OUTCOMES[options.outcome], options.days, options.retrain, options.weeks
    )


def quarantine(lake: Lake, options: Namespace) -> None:
    """Write the raw records that ingest accepts and rejects to tables under quarantine/."""
    accepted_table, rejected_table, lines_table = (
        lake.table(name, table_schema)
        for name, table_schema in QUARANTINE_SCHEMAS.items()
    )
    days = lake.raw.days() & options.days
    policy = lake.policy()
    records_df = policy.tidied(lake.raw.read(days))
    split_records(
        records_df, days, accepted_table, rejected_table, policy.allowed_types
    )
    quarantine_lines(lake.raw.read_lines(days), days, lines_table)


def merge(lake: Lake, options: Namespace) -> None:
    """Upsert late-arriving JSON-lines partitions into the curated table and restate metrics."""
    late_source = PartitionedJsonSource(lake.spark, options.input, lake.extra_fields)
    _show_metrics(lake, merge_deliveries(lake, late_source.read()))


def refile(lake: Lake, options: Namespace) -> None:
    """Add misfiled events from these raw partitions to their correct days and restate metrics."""
    _show_metrics(lake, recover_misfiled_days(lake, options.days))


def repair(lake: Lake, options: Namespace) -> None:
    """Recover events rejected for quoted numbers or misspelled keys and restate metrics."""
    key_aliases: dict[str, list[str]] = {}
    for name, key in options.keys or ():
        key_aliases.setdefault(name, []).append(key)
    records = replay_repaired(lake, options.days, key_aliases or KEY_ALIASES)
    _show_metrics(lake, restate_metrics(lake, records))


def add_fields(lake: Lake, options: Namespace) -> None:
    """Include additional raw fields in all future ingests."""
    lake.add_fields(dict(options.fields))


def erase(lake: Lake, options: Namespace) -> None:
    """Erase a Parquet table's user_id values from all non-streaming tables and restate metrics."""
    derived = DerivedTables(lake)
    score_schemas = {f"scores/{outcome.name}": SCORE for outcome in OUTCOMES.values()}
    layers = {"raw": lake.raw, "late": lake.late, "curated": lake.curated}
    layers |= {
        name: lake.table(name, table_schema)
        for name, table_schema in (QUARANTINE_SCHEMAS | score_schemas).items()
    }
    layers["user_days"] = derived.user_days
    erased = erase_from_layers(
        layers, lake.spark.read.parquet(options.input), lake.ledger
    )
    if derived.user_summary.loaded_days():
        derived.user_summary.purge(derived.user_days)
    _show_metrics(
        lake, restate_metrics(lake, erased["curated"], also=lake.daily_metrics.days())
    )
    if orphaned_folders := [
        folder for layer in layers.values() for folder in find_orphaned_folders(layer)
    ]:
        raise CommandError(
            f"stopped jobs left folders that may hold erased users: {orphaned_folders}"
        )


def expire(lake: Lake, options: Namespace) -> None:
    """Roll up old partitions into derived/user_days and print their paths for manual deletion."""
    expire_days(lake, options.keep_days)
    for folder in sorted(find_expired_folders(lake)):
        print(folder)


def compact(lake: Lake, options: Namespace) -> None:
    """Compact small files in curated partitions."""
    log.info("compacted %d days", len(compact_days(lake.plain_curated, options.days)))


def unused(lake: Lake, options: Namespace) -> None:
    """Print the superseded folders of a versioned table for manual cleanup."""
    path = f"{lake.root}/{options.table}"
    if not VersionedDayTable.exists(lake.spark, path):
        raise CommandError(f"{path} is not a versioned table")
    for folder in VersionedDayTable(lake.spark, path, schema()).unused_folders():
        print(folder)


def import_audit(lake: Lake, options: Namespace) -> None:
    """Load audit files named dt=DAY/JOB.json into the table audit_history/."""
    import_audit_files(
        read_audit_files(lake.spark, options.input), f"{lake.root}/audit_history"
    )


def stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job under streams/ on the raw files that arrived since its last run."""
    folder = f"{lake.root}/streams/{options.name}"
    input_path = options.input or lake.raw.path
    job = STREAMS[options.name](lake, folder, StreamOptions(lake.policy()))
    source = PartitionedJsonSource(
        job.session(lake.spark), input_path, lake.extra_fields
    )
    read_options = (
        {"maxBytesPerTrigger": options.batch_bytes} if options.batch_bytes else {}
    )
    stream_df = source.read_stream(**read_options)
    if options.every:
        job.writer(stream_df).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        job.catch_up(stream_df)


def query(lake: Lake, options: Namespace) -> None:
    """Show or save the result of a predefined query without modifying the lake."""
    result_df = catalog()[options.name](lake.spark, lake.root)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _resolve_ingest_policy(lake: Lake, options: Namespace) -> IngestPolicy:
    stored_policy = lake.policy()
    return IngestPolicy(
        options.types or stored_policy.allowed_types,
        stored_policy.tidy_types if options.tidy_types is None else options.tidy_types,
        QualityGate(*options.gate) if options.gate else None,
    )


def _show_report(report_df: DataFrame) -> int:
    """Print a small report (a few rows per day) if it is non-empty, and return its row count."""
    arrow_table = report_df.toArrow()
    if len(arrow_table):
        report_df.sparkSession.createDataFrame(arrow_table).show(
            len(arrow_table), truncate=False
        )
    return len(arrow_table)


def _show_metrics(lake: Lake, records: Records) -> None:
    if records:
        _show_report(lake.daily_metrics.read(records).orderBy("dt").drop("dt"))
        ranked_df = rank_types(lake.events_by_type.read(records))
        _show_report(ranked_df.orderBy("dt", "type_rank", "event_type").drop("dt"))


def _raise_if_quality_gate_failed(records: Records) -> None:
    if held_days := [
        str(day) for day in sorted(records) if records[day]["status"] == HELD
    ]:
        raise CommandError(f"the quality gate held back {', '.join(held_days)}")
