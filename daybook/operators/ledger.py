"""Queries over the append-only ledger. Records are ordered by ``written_at``, then ``record_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import is_json_object
from daybook.functions.times import to_utc_date, week_start
from daybook.schemas import (
    AGGREGATE,
    DOUBLE,
    FAILED,
    INGEST,
    LONG,
    SKIPPED,
    STRING,
    SUCCESS,
    schema,
)

_AUDIT_VALUES_SCHEMA = schema(
    status=STRING,
    reason=STRING,
    error=STRING,
    raw=LONG,
    valid=LONG,
    dedup=LONG,
    dup_removed=LONG,
    dup_rate=DOUBLE,
    elapsed_seconds=DOUBLE,
)
_AUDIT_FILE_SCHEMA = schema(
    _AUDIT_VALUES_SCHEMA,
    daily_metrics=schema(total_events=LONG, dau=LONG),
    ingest=schema(status=STRING),
    aggregate=schema(status=STRING),
    written_at_utc=STRING,
)
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def latest_records(ledger: DataFrame) -> DataFrame:
    """Return the latest record and the latest non-skipped status for each day and job."""
    return (
        ledger.groupBy("dt", "job")
        .agg(
            _latest_record_where(F.lit(True)).alias("last"),
            _latest_record_where(F.col("status") != SKIPPED)["status"].alias(
                "effective_status"
            ),
            F.count("*").alias("records"),
        )
        .select(
            "dt",
            "job",
            "last.record_id",
            "last.status",
            "last.written_at",
            "effective_status",
            "records",
        )
    )


def pending_steps(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the steps for requested days that have never run or whose last attempt failed."""
    jobs = F.explode(F.lit([INGEST, AGGREGATE])).alias("job")
    steps = requests.select("dt").distinct().select("dt", jobs)
    reason = F.when(F.isnull("effective_status"), "never_run").otherwise(FAILED)
    return (
        steps.join(latest_records(ledger), ["dt", "job"], "left")
        .filter(~F.col("effective_status").eqNullSafe(SUCCESS))
        .select("dt", "job", reason.alias("reason"))
    )


def steps_without_input(
    requests: DataFrame, raw_days: DataFrame, curated_days: DataFrame
) -> DataFrame:
    """Return the requested steps whose input is missing, with each day's request count."""
    request_counts = requests.groupBy("dt").agg(F.count("*").alias("requests"))

    def find_missing(job: str, available_days: DataFrame) -> DataFrame:
        missing = request_counts.join(
            available_days.select("dt").distinct(), "dt", "left_anti"
        )
        return missing.select("dt", F.lit(job).alias("job"), "requests")

    return find_missing(INGEST, raw_days).unionByName(
        find_missing(AGGREGATE, curated_days)
    )


def stale_days(ledger: DataFrame) -> DataFrame:
    """Return days whose latest ingest succeeded (at ``ingested_at``) but is not yet aggregated."""
    job, status = F.col("job"), F.col("status")
    latest_runs = ledger.groupBy("dt").agg(
        _latest_record_where((job == INGEST) & (status != SKIPPED)).alias("ingest"),
        _latest_record_where((job == AGGREGATE) & (status == SUCCESS)).alias(
            "aggregate"
        ),
    )
    is_outdated = F.isnull("aggregate") | (F.col("aggregate") < F.col("ingest"))
    stale = latest_runs.filter((F.col("ingest.status") == SUCCESS) & is_outdated)
    return stale.select("dt", F.col("ingest.written_at").alias("ingested_at"))


def weekly_health(ledger: DataFrame) -> DataFrame:
    """Summarize outcomes, failure rate and run time per job and UTC week of ``written_at``.

    Run time statistics cover successful runs only.
    """
    status = F.col("status")
    elapsed = F.col("elapsed_seconds")
    success_seconds = F.when(
        (status == SUCCESS) & (F.abs(elapsed) < float("inf")), elapsed
    )
    failure_count = F.count_if(status == FAILED)
    success_count = F.count_if(status == SUCCESS)
    week = week_start(to_utc_date(F.unix_seconds("written_at")))
    return ledger.groupBy("job", week.alias("week_start")).agg(
        F.count("*").alias("records"),
        success_count.alias("succeeded"),
        F.count_if(status == SKIPPED).alias("skipped"),
        failure_count.alias("failed"),
        F.try_divide(failure_count, success_count + failure_count).alias(
            "failure_rate"
        ),
        F.avg(success_seconds).alias("mean_seconds"),
        F.max(success_seconds).alias("max_seconds"),
    )


def parse_audit_files(files: DataFrame) -> DataFrame:
    """Parse each audit file's JSON ``body`` into typed columns, all null if not ``readable``."""
    flagged = files.withColumn("readable", is_json_object(F.col("body")))
    content = F.when(F.col("readable"), F.from_json("body", _AUDIT_FILE_SCHEMA))
    written_at = F.col("content.written_at_utc")
    return flagged.withColumn("content", content).select(
        "dt",
        "job",
        "readable",
        *(f"content.{name}" for name in _AUDIT_VALUES_SCHEMA.names),
        "content.daily_metrics.*",
        F.col("content.ingest.status").alias("ingest_status"),
        F.col("content.aggregate.status").alias("aggregate_status"),
        F.when(written_at.rlike(_ISO_INSTANT), written_at.try_cast("timestamp")).alias(
            "written_at"
        ),
    )


def _latest_record_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct("written_at", "record_id", "status")))
