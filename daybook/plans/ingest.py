"""Ingestion of raw records into the curated table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.ingest import ingest_days
from daybook.operators import validation
from daybook.operators.dedup import (
    curate,
    compute_ingest_stats,
    deduplicate_with_counts,
)
from daybook.operators.metrics import daily_totals, zero_fill_days
from daybook.operators.policy import IngestPolicy
from daybook.plans import sql, staging
from daybook.schemas import EVENT_SCHEMA
from daybook.sources.dataset import load

# Columns added to the curated schema, mapped to their raw JSON paths, and their effective date.
ADDED_FIELDS = {"app_version": "app_version", "screen": "props.screen"}
ADDED_FROM = date(2026, 2, 27)

PARSE_RAW_JSON_SQL = f"FROM {sql.PARSED_LINES}"


def parse_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON Lines partitions permissively: malformed lines and fields become nulls."""
    return staging.json_lake(spark, data_dir).raw.read()


VALID_EVENTS_SQL = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.VALID_RAW}"


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass all five validation rules, including duplicates."""
    return validation.valid_events(load(spark, data_dir, "raw_events")).select(
        *EVENT_SCHEMA.names
    )


CURATED_EVENTS_SQL = f"FROM {sql.kept('raw_events')}"


def curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate raw events without writing output."""
    return curate(load(spark, data_dir, "raw_events"))


INGEST_QUALITY_SQL = f"""
SELECT dt, count(*) AS raw, count(*) FILTER (WHERE {sql.IS_VALID}) AS valid,
       count(DISTINCT event_id) FILTER (WHERE {sql.IS_VALID}) AS dedup,
       valid - dedup AS dup_removed, if(valid = 0, 0, dup_removed / valid)::DOUBLE AS dup_rate
FROM raw_events GROUP BY dt
"""


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingest audit statistics without writing output."""
    return compute_ingest_stats(
        deduplicate_with_counts(load(spark, data_dir, "raw_events"))
    )


INGEST_JSON_DAYS_SQL = f"FROM {sql.kept(sql.PARSED_LINES)}"


def ingest_json_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw JSON Lines partitions and return the curated table."""
    lake = staging.json_lake(spark, data_dir)
    ingest_days(lake, lake.raw.days())
    return lake.curated.read().select(*EVENT_SCHEMA.names)


EVOLVE_CURATED_SCHEMA_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, if(dt >= '{ADDED_FROM}', r ->> 'app_version', NULL) AS app_version,
       if(dt >= '{ADDED_FROM}', r ->> '$.props.screen', NULL) AS screen
FROM {sql.PARSED_RECORDS} WHERE {sql.IS_VALID}
QUALIFY row_number() OVER (
    PARTITION BY dt, event_id ORDER BY event_ts, user_id, event_type, app_version, screen) = 1
"""


def evolve_curated_schema(
    spark: SparkSession,
    data_dir: str,
    added_fields: Mapping[str, str] = ADDED_FIELDS,
    effective_date: date = ADDED_FROM,
) -> DataFrame:
    """Ingest added fields from `effective_date` on, and read all partitions with the new schema."""
    lake = staging.json_lake(spark, data_dir)
    days = lake.raw.days()
    ingest_days(lake, [day for day in days if day < effective_date])
    lake = lake.add_fields(added_fields)
    ingest_days(lake, [day for day in days if day >= effective_date])
    return lake.curated.read().drop("ingested_at")


INGEST_AUDIT_COUNTS_SQL = f"""
SELECT dt, 'success' AS status, * EXCLUDE (dt) FROM ({INGEST_QUALITY_SQL})
"""


def ingest_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw partitions and return their audit statistics from the ledger."""
    lake = staging.new_lake(spark, data_dir)
    ingest_days(lake, lake.raw.days())
    audit_cols = ["raw", "valid", "dedup", "dup_removed", "dup_rate"]
    return lake.ledger.read().select("dt", "status", *audit_cols)


INGEST_SKIP_COMPLETE_DAYS_SQL = f"""
WITH afterwards AS (
    SELECT {sql.EVENT_COLUMNS} FROM curated_store WHERE {sql.is_complete("curated")}
    UNION ALL FROM {sql.kept("raw_events")} WHERE NOT {sql.is_complete("curated")}
)
SELECT dt, if(skip, 'skipped', 'success') AS status, if(skip, 'curated_exists', NULL) AS reason,
       total_events AS curated_rows, dau AS curated_users
FROM (SELECT *, {sql.is_complete("curated")} AS skip FROM {sql.totals("afterwards", sql.RAW_DAYS)})
"""


def ingest_skip_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without force, skipping complete partitions and building missing or partial ones."""
    lake = staging.restored_lake(spark, data_dir)
    days = lake.raw.days()
    ingest_days(lake, days)
    totals_df = zero_fill_days(daily_totals(lake.curated.read(days)), days)
    status_df = lake.ledger.read().select("dt", "status", "reason")
    return status_df.join(totals_df.toDF("dt", "curated_rows", "curated_users"), "dt")


INGEST_FORCE_OVERWRITE_SQL = f"""
SELECT {sql.EVENT_COLUMNS} FROM curated_store WHERE dt NOT IN {sql.RAW_DAYS}
UNION ALL FROM {sql.kept("raw_events")}
"""


def ingest_force_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all raw partitions into the existing curated table and return the full table."""
    lake = staging.new_lake(spark, data_dir)
    staging.store_curated(spark, data_dir, lake.curated)
    ingest_days(lake, lake.raw.days(), force=True)
    return lake.curated.read().select(*EVENT_SCHEMA.names)


QUALITY_GATE_DAYS_SQL = f"""
SELECT dt, raw, valid, dedup,
       CASE WHEN 5 * (raw - valid) > raw THEN 'too_many_invalid'
            WHEN 5 * (valid - dedup) > valid THEN 'too_many_duplicates'
            ELSE 'passed' END AS verdict,
       if(verdict = 'passed', dedup, 0) AS published_rows
FROM ({INGEST_QUALITY_SQL})
"""


def quality_gate_days(
    spark: SparkSession,
    data_dir: str,
    max_invalid_rate: float = 0.2,
    max_duplicate_rate: float = 0.2,
) -> DataFrame:
    """Ingest with a quality gate and return each day's verdict and published row count."""
    lake = staging.new_lake(spark, data_dir)
    quality_gate = validation.QualityGate(max_invalid_rate, max_duplicate_rate)
    ingest_days(lake, lake.raw.days(), policy=IngestPolicy(gate=quality_gate))
    row_counts_df = (
        lake.curated.read().groupBy("dt").agg(F.count("*").alias("published_rows"))
    )
    verdicts_df = lake.ledger.read().select("dt", "raw", "valid", "dedup", "verdict")
    return verdicts_df.join(row_counts_df, "dt", "left").fillna({"published_rows": 0})
