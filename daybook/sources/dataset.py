"""Load the input tables for the built-in queries from a lake or a lake export.

An export stores each table as ``<table>.parquet`` in a single directory. If that path is missing,
the directory is treated as a lake root and the table is read directly from the lake.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.frames import clone_session
from daybook.schemas import (
    BOOLEAN,
    CURATED_EVENT_SCHEMA,
    DATE,
    DAY_PARTITION_SCHEMA,
    LANDED_EVENT_SCHEMA,
    LEDGER_SCHEMA,
    LONG,
    RAW_LINE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from daybook.sources.files import HadoopFileSystem
from daybook.sources.lake import Lake

TABLES = {
    "raw_events": LANDED_EVENT_SCHEMA,
    "raw_lines": RAW_LINE_SCHEMA,
    "curated_store": CURATED_EVENT_SCHEMA,
    "late_events": LANDED_EVENT_SCHEMA,
    "erasure_requests": schema(request_id=LONG, user_id=LONG, requested_at=TIMESTAMP),
    "day_folders": DAY_PARTITION_SCHEMA,
    "run_requests": schema(request_id=LONG, dt=DATE, forced=BOOLEAN),
    "run_ledger": LEDGER_SCHEMA,
    "audit_files": schema(dt=DATE, job=STRING, body=STRING),
}

_IN_LAKE: dict[str, Callable[[Lake], DataFrame]] = {
    "raw_events": lambda lake: lake.raw.read_landed().select(LANDED_EVENT_SCHEMA.names),
    "raw_lines": lambda lake: lake.raw.read_lines(),
    "curated_store": lambda lake: lake.curated.read().select(
        CURATED_EVENT_SCHEMA.names
    ),
    "day_folders": Lake.folders,
    "run_ledger": lambda lake: lake.ledger.read(),
}

_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its predefined schema."""
    path = table_path(data_dir, table_name)
    if (
        table_name in _IN_LAKE
        and not HadoopFileSystem(spark, path).exists(path)
        and Lake.exists(spark, data_dir)
    ):
        return _IN_LAKE[table_name](Lake.at(spark, data_dir))
    return spark.read.schema(TABLES[table_name]).parquet(path)


def load_in_small_tasks(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`load`, but with small partitions for memory-intensive queries.

    Larger tables get more tasks rather than larger ones, in both the scan and downstream shuffles.
    """
    session = clone_session(spark, _SMALL_TASK_CONF)
    df = load(session, data_dir, table_name)
    num_partitions = max(
        df.rdd.getNumPartitions(), int(session.conf.get(_SHUFFLE_PARTITIONS))
    )
    session.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return df
