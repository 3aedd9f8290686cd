"""The end-to-end daily pipeline: ingest followed by aggregation."""

from datetime import date

from daybook.jobs.aggregate import aggregate_days
from daybook.jobs.audit import Days, JobAudit, Records, RunContext
from daybook.jobs.ingest import ingest_days
from daybook.operators.policy import IngestPolicy
from daybook.schemas import EXPIRED, HELD, SUCCESS, PIPELINE
from daybook.sources.lake import Lake

_METRIC_NAMES = (
    "raw",
    "valid",
    "dedup",
    "dup_removed",
    "dup_rate",
    "verdict",
    "total_events",
    "dau",
)


def run_days(
    lake: Lake,
    days: Days,
    force: bool | Days = False,
    *,
    policy: IngestPolicy | None = None,
    run: RunContext | None = None,
) -> Records:
    """Ingest and aggregate the given days, running only forced or incomplete steps.

    To keep metrics in sync with the curated table, every ingested day is also aggregated, on the
    next run if this one is interrupted between steps. Audit records of ingested days are marked
    ``forced``, and every record includes the metrics of the steps that ran. Days without raw input
    are left unchanged and raise ``MissingInputError`` after the others are processed.
    """
    with JobAudit(
        lake.ledger,
        PIPELINE,
        days,
        force,
        source=lake.raw,
        targets=lake.metrics,
        run=run,
    ) as audit:
        audit.skip(lake.expired(audit.open), EXPIRED)
        audit.fail_days_without_input()
        ingest_records = ingest_days(
            lake, audit.open, audit.forced, policy=policy, run=audit.run
        )
        for day in sorted(_get_days_with_status(ingest_records, HELD)):
            audit.close(
                day, HELD, ingest_status=HELD, **_extract_metrics(ingest_records[day])
            )

        audit.forced |= _get_days_with_status(ingest_records, SUCCESS)
        aggregate_records = aggregate_days(
            lake, audit.open, audit.forced, run=audit.run
        )
        for day in sorted(audit.open):
            audit.close(
                day,
                SUCCESS,
                ingest_status=ingest_records[day]["status"],
                aggregate_status=aggregate_records[day]["status"],
                **_extract_metrics(ingest_records[day] | aggregate_records[day]),
            )
    return audit.records


def _extract_metrics(record: dict) -> dict:
    return {name: record[name] for name in _METRIC_NAMES if name in record}


def _get_days_with_status(records: Records, status: str) -> set[date]:
    return {day for day, record in records.items() if record["status"] == status}
