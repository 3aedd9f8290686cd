"""Schemas of the lake's tables.

Every read uses an explicit schema, which avoids inference and keeps empty partitions readable.
``dt`` is always the partition date, taken from the row's ``dt=YYYY-MM-DD`` directory.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, optionally extending base schemas."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def added_columns(columns: StructType) -> list[str]:
    """Return the names of columns that are not in the standard curated schema."""
    return [name for name in columns.names if name not in CURATED_EVENT_SCHEMA.names]


# The five fields of a raw record; event_ts is in epoch seconds from the producer's clock.
RECORD_SCHEMA = schema(
    event_id=LONG, user_id=LONG, event_type=STRING, event_ts=DOUBLE, event_date=STRING
)

RAW_LINE_SCHEMA = schema(line_id=LONG, dt=DATE, line_text=STRING)
EVENT_SCHEMA = schema(schema(dt=DATE), RECORD_SCHEMA)
LANDED_EVENT_SCHEMA = schema(EVENT_SCHEMA, landed_at=TIMESTAMP)
CURATED_EVENT_SCHEMA = schema(EVENT_SCHEMA, ingested_at=TIMESTAMP)
CHANGED_EVENT_SCHEMA = schema(CURATED_EVENT_SCHEMA, outcome=STRING, stored_user_id=LONG)

# event_id is unique only within a date partition.
EVENT_KEY = ["dt", "event_id"]

DAILY_METRICS_SCHEMA = schema(dt=DATE, event_date=STRING, total_events=LONG, dau=LONG)
EVENTS_BY_TYPE_SCHEMA = schema(
    dt=DATE, event_date=STRING, event_type=STRING, events=LONG
)

USER_DAY_SCHEMA = schema(
    dt=DATE,
    user_id=LONG,
    total_events=LONG,
    view_events=LONG,
    click_events=LONG,
    purchase_events=LONG,
    first_ts=DOUBLE,
    last_ts=DOUBLE,
)
USER_SKETCH_SCHEMA = schema(dt=DATE, users=BINARY)

DAY_PARTITION_SCHEMA = schema(dt=DATE, layer=STRING, has_marker=BOOLEAN)

LEDGER_SCHEMA = schema(
    record_id=LONG,
    run_id=STRING,
    dt=DATE,
    job=STRING,
    status=STRING,
    reason=STRING,
    forced=BOOLEAN,
    raw=LONG,
    valid=LONG,
    dedup=LONG,
    dup_removed=LONG,
    dup_rate=DOUBLE,
    verdict=STRING,
    total_events=LONG,
    dau=LONG,
    changed_rows=LONG,
    ingest_status=STRING,
    aggregate_status=STRING,
    elapsed_seconds=DOUBLE,
    pass_seconds=DOUBLE,
    pass_days=LONG,
    error=STRING,
    input_path=STRING,
    output_path=STRING,
    written_at=TIMESTAMP,
)

# Values of the ledger's job column; PIPELINE covers both ingest and aggregation.
INGEST = "ingest"
AGGREGATE = "aggregate"
PIPELINE = "pipeline"
DERIVE = "derive"
MERGE = "merge"
REFILE = "refile"
REPAIR = "repair"
ERASE = "erase"
EXPIRE = "expire"

# Values of the ledger's status column; HELD marks a partition blocked by the quality gate.
SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"
HELD = "held"

# Skip reason for a partition outside the lake's retention period.
EXPIRED = "expired"
