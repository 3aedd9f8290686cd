"""Daybook: a day-partitioned event store on Spark, from raw JSON lines to audited metrics."""

from daybook.jobs.aggregate import aggregate_days
from daybook.jobs.audit import MissingInputError
from daybook.jobs.corrections import merge_deliveries
from daybook.jobs.derive import DerivedTables, derive_days
from daybook.jobs.expiry import expire_days
from daybook.jobs.ingest import ingest_days
from daybook.jobs.run import run_days
from daybook.jobs.schedule import run_daily
from daybook.operators.policy import IngestPolicy
from daybook.operators.validation import QualityGate
from daybook.sources.lake import Lake

__all__ = [
    "DerivedTables",
    "IngestPolicy",
    "Lake",
    "MissingInputError",
    "QualityGate",
    "aggregate_days",
    "derive_days",
    "expire_days",
    "ingest_days",
    "merge_deliveries",
    "run_daily",
    "run_days",
]
