"""Pipeline monitoring and maintenance based on the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import count_rows_per_day
from daybook.jobs.aggregate import refresh_stale_days
from daybook.jobs.audit_import import import_audit_files
from daybook.operators import ledger
from daybook.plans import sql, staging
from daybook.schemas import INGEST, SUCCESS
from daybook.sources.dataset import load
from daybook.sources.scratch import create_scratch_dir

LEDGER_LATEST_SQL = """
SELECT dt, job, last(record_id ORDER BY written_at, record_id) AS record_id,
       last(status ORDER BY written_at, record_id) AS status, max(written_at) AS written_at,
       last(status ORDER BY written_at, record_id) FILTER (WHERE status <> 'skipped')
           AS effective_status,
       count(*) AS records
FROM run_ledger GROUP BY dt, job
"""


def ledger_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest audit record for each day and job."""
    return ledger.latest_records(load(spark, data_dir, "run_ledger"))


PENDING_DAYS_SQL = f"""
SELECT dt, job, if(effective_status IS NULL, 'never_run', 'failed') AS reason
FROM (SELECT DISTINCT dt, unnest(['ingest', 'aggregate']) AS job FROM run_requests)
LEFT JOIN ({LEDGER_LATEST_SQL}) USING (dt, job)
WHERE effective_status IS DISTINCT FROM 'success'
"""


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested days whose ingest or aggregate job failed or never ran, per the ledger."""
    requests_df = load(spark, data_dir, "run_requests")
    return ledger.pending_steps(load(spark, data_dir, "run_ledger"), requests_df)


MISSING_DAYS_SQL = f"""
SELECT dt, 'ingest' AS job, count(*) AS requests FROM run_requests
WHERE dt NOT IN {sql.RAW_DAYS} GROUP BY dt
UNION ALL
SELECT dt, 'aggregate', count(*) FROM run_requests
WHERE dt NOT IN (SELECT dt FROM curated_store)
  AND dt NOT IN (SELECT dt FROM day_folders WHERE layer = 'curated') GROUP BY dt
"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested days and jobs with a missing input partition, as a pre-run check."""
    partitions_df = load(spark, data_dir, "day_folders").filter(
        F.col("layer") == "curated"
    )
    curated_days_df = (
        load(spark, data_dir, "curated_store")
        .select("dt")
        .union(partitions_df.select("dt"))
    )
    requests_df = load(spark, data_dir, "run_requests")
    return ledger.steps_without_input(
        requests_df, load(spark, data_dir, "raw_events"), curated_days_df
    )


RUN_HEALTH_WEEKLY_SQL = """
SELECT job, date_trunc('week', written_at AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS records, count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT *, if(status = 'success' AND isfinite(elapsed_seconds), elapsed_seconds, NULL)
                    AS seconds
      FROM run_ledger)
GROUP BY job, week_start
"""


def run_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly status counts, failure rate and run duration for each job."""
    return ledger.weekly_health(load(spark, data_dir, "run_ledger"))


REFRESH_STALE_METRICS_SQL = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY written_at, record_id) AS place
    FROM run_ledger WHERE status <> 'skipped'
), last_ingests AS (
    FROM attempts WHERE job = 'ingest' QUALIFY place = max(place) OVER (PARTITION BY dt)
), stale AS (
    SELECT dt FROM last_ingests i WHERE status = 'success' AND NOT EXISTS (
        FROM attempts a
        WHERE a.dt = i.dt AND a.job = 'aggregate' AND a.status = 'success' AND a.place > i.place)
)
SELECT dt::VARCHAR AS event_date, total_events, dau FROM {sql.totals("curated_store", "stale")}
"""


def refresh_stale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh metrics for days not aggregated since their last ingest, using a ledger copy."""
    ledger_df = load(spark, data_dir, "run_ledger")
    # A successful ingest creates a curated partition even when it writes no rows.
    ingested_df = ledger_df.filter(
        (F.col("job") == INGEST) & (F.col("status") == SUCCESS)
    )
    lake = staging.metrics_lake(
        spark, data_dir, also_curated=count_rows_per_day(ingested_df)
    )
    lake.ledger.append(ledger_df)
    refresh_stale_days(lake)
    return lake.daily_metrics.read().drop("dt")


AUDIT_FILES_TO_LEDGER_SQL = """
SELECT dt, job, doc IS NOT NULL AS readable, doc ->> 'status' AS status,
       doc ->> 'reason' AS reason, doc ->> 'error' AS error,
       TRY_CAST(doc ->> 'raw' AS BIGINT) AS raw, TRY_CAST(doc ->> 'valid' AS BIGINT) AS valid,
       TRY_CAST(doc ->> 'dedup' AS BIGINT) AS dedup,
       TRY_CAST(doc ->> 'dup_removed' AS BIGINT) AS dup_removed,
       TRY_CAST(doc ->> 'dup_rate' AS DOUBLE) AS dup_rate,
       TRY_CAST(doc ->> 'elapsed_seconds' AS DOUBLE) AS elapsed_seconds,
       TRY_CAST(doc ->> '$.daily_metrics.total_events' AS BIGINT) AS total_events,
       TRY_CAST(doc ->> '$.daily_metrics.dau' AS BIGINT) AS dau,
       doc ->> '$.ingest.status' AS ingest_status, doc ->> '$.aggregate.status' AS aggregate_status,
       TRY_CAST(doc ->> 'written_at_utc' AS TIMESTAMPTZ) AS written_at
FROM (SELECT dt, job, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
      FROM (SELECT *, TRY_CAST(body AS JSON) AS parsed FROM audit_files))
"""


def audit_files_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audit JSON files into one typed table, flagging those that can't be parsed."""
    ledger_path = f"{create_scratch_dir(spark, 'audit')}/ledger"
    return import_audit_files(load(spark, data_dir, "audit_files"), ledger_path).read()
