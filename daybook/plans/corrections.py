"""Corrections and replays for late-arriving, mispartitioned and malformed records."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import create_dates_df, count_rows_per_day
from daybook.functions.rules import EVENT_TYPES
from daybook.functions.times import is_in_days
from daybook.jobs.aggregate import aggregate_days
from daybook.jobs.corrections import (
    merge_deliveries,
    upsert_late_records,
    append_misfiled_events,
    replay_repaired,
)
from daybook.jobs.ingest import ingest_days
from daybook.jobs.run import run_days
from daybook.operators import changes
from daybook.operators.dedup import curate, deduplicate_across_days
from daybook.operators.lookup import matching
from daybook.operators.policy import IngestPolicy
from daybook.operators.repair import KEY_ALIASES
from daybook.plans import sql, staging
from daybook.schemas import (
    CURATED_EVENT_SCHEMA,
    DATE,
    EVENT_SCHEMA,
    EVENT_KEY,
    LONG,
    STRING,
    schema,
)
from daybook.sources.append_log import AppendLog
from daybook.sources.dataset import load
from daybook.sources.days import DayView
from daybook.sources.scratch import materialize, create_scratch_dir

EXTENDED_EVENT_TYPES = (*EVENT_TYPES, "signup", "add_to_cart", "share")

MERGE_LATE_EVENTS_SQL = f"""
SELECT merged.*,
       CASE WHEN old.event_id IS NULL THEN 'inserted'
            WHEN old.event_ts = merged.event_ts AND old.user_id = merged.user_id
                 AND old.event_type = merged.event_type THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {sql.MERGED_EVENTS} merged
LEFT JOIN curated_store old ON old.dt = merged.dt AND old.event_id = merged.event_id
"""


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the late records into the curated table, and return it with each row's outcome."""
    curated_table = staging.new_table(spark, "curated", CURATED_EVENT_SCHEMA)
    staging.store_curated(spark, data_dir, curated_table)
    outcome_schema = schema(dt=DATE, event_id=LONG, outcome=STRING)
    change_log = AppendLog(spark, create_scratch_dir(spark, "changes"), outcome_schema)
    late_df = load(spark, data_dir, "late_events")
    changed_days = upsert_late_records(
        curated_table, late_df, follow=lambda df, _: change_log.append(df)
    )
    labelled_df = curated_table.read(changed_days).join(
        change_log.read(), EVENT_KEY, "left"
    )
    unchanged_df = curated_table.read(curated_table.days() - changed_days.keys())
    merged_df = labelled_df.unionByName(unchanged_df, allowMissingColumns=True)
    return merged_df.drop("ingested_at").fillna({"outcome": changes.UNCHANGED})


CATCH_UP_WITH_LATE_DELIVERIES_SQL = f"""
WITH days AS (
    SELECT dt, CASE WHEN {sql.is_complete("curated")} THEN 'complete'
                    WHEN dt IN {sql.RAW_DAYS} THEN 'ingested' ELSE 'unfinished' END AS day_state
    FROM (SELECT dt FROM curated_store UNION SELECT dt FROM late_events UNION FROM {sql.RAW_DAYS})
), candidates AS (
    SELECT {sql.EVENT_COLUMNS} FROM late_events
    UNION ALL SELECT {sql.EVENT_COLUMNS} FROM curated_store WHERE {sql.is_complete("curated")}
    UNION ALL SELECT {sql.EVENT_COLUMNS} FROM raw_events WHERE NOT {sql.is_complete("curated")}
), finished AS (SELECT dt FROM days WHERE day_state <> 'unfinished')
FROM days LEFT JOIN {sql.totals(sql.kept("candidates"), "finished")} USING (dt)
"""


def catch_up_with_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late records, process all raw partitions without force, and return daily metrics.

    The run preserves the merged records. Partitions that remain incomplete have null metrics.
    """
    lake = staging.restored_lake(spark, data_dir, layers=["curated"])
    late_df = load(spark, data_dir, "late_events")
    complete_days = lake.curated.complete_days(lake.curated.days())
    aggregate_days(lake, complete_days)
    days = {
        *count_rows_per_day(load(spark, data_dir, "curated_store")),
        *merge_deliveries(lake, late_df),
    }
    run_results = run_days(lake, lake.raw.days())

    state_col = F.when(is_in_days(complete_days), "complete").when(
        is_in_days(run_results), "ingested"
    )
    return (
        create_dates_df(spark, days | run_results.keys())
        .withColumn("day_state", state_col.otherwise("unfinished"))
        .join(lake.daily_metrics.read().drop("event_date"), "dt", "left")
    )


RESTATE_METRICS_FOR_LATE_EVENTS_SQL = f"""
WITH affected AS (SELECT DISTINCT dt FROM late_events WHERE {sql.IS_VALID})
SELECT dt::VARCHAR AS event_date, earlier.total_events AS total_events_before,
       earlier.dau AS dau_before, later.total_events, later.dau
FROM {sql.totals("curated_store", "affected")} earlier
JOIN {sql.totals(sql.MERGED_EVENTS, "affected")} later USING (dt)
"""


def restate_metrics_for_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily metrics, restate days with late events, and return the old and new values."""
    lake = staging.metrics_lake(spark, data_dir)
    aggregate_days(lake, lake.curated.days())

    late_df = materialize(curate(load(spark, data_dir, "late_events")), "late-events")
    late_counts_by_day = count_rows_per_day(late_df)
    before_df = lake.daily_metrics.read(late_counts_by_day).select(
        "dt", "total_events", "dau"
    )
    before_df = materialize(
        before_df.toDF("dt", "total_events_before", "dau_before"), "old-metrics"
    )
    curated_df = lake.curated.read(late_counts_by_day)
    late_count = sum(late_counts_by_day.values())
    changes_df = materialize(
        changes.find_changes(curated_df, late_df, late_count), "changes"
    )
    merged_view = DayView(
        changes.apply_changes(curated_df, changes_df, late_count),
        "curated_with_late",
        late_counts_by_day,
    )
    aggregate_days(replace(lake, curated=merged_view), late_counts_by_day, force=True)

    return (
        lake.daily_metrics.read(late_counts_by_day)
        .join(before_df, "dt", "left")
        .select(
            "event_date", "total_events_before", "dau_before", "total_events", "dau"
        )
        .fillna(0)
    )


REFILE_MISFILED_EVENTS_SQL = rf"""
WITH strays AS (
    SELECT TRY_CAST(event_date AS DATE) AS dt, event_id, user_id, event_type, event_ts, event_date,
           raw_events.dt AS found_in
    FROM raw_events
    WHERE {sql.HAS_FIELDS} AND {sql.HAS_KNOWN_TYPE} AND event_date <> raw_events.dt::VARCHAR
      AND regexp_full_match(event_date, '\d\d\d\d-\d\d-\d\d') AND event_date >= '0001'
)
SELECT * FROM strays ANTI JOIN {sql.VALID_RAW} USING (dt, event_id) WHERE dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dt, event_id ORDER BY event_ts, user_id, event_type, found_in) = 1
"""


def refile_misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events found only in the wrong partition to the partition for their event date."""
    refiled_table = staging.new_table(
        spark, "refiled", schema(CURATED_EVENT_SCHEMA, found_in=DATE)
    )
    append_misfiled_events(refiled_table, load(spark, data_dir, "raw_events"))
    return refiled_table.read().drop("ingested_at")


REINGEST_WITH_WIDER_TYPES_SQL = f"""
WITH tidied AS (
    SELECT * REPLACE (translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz') AS event_type),
           {sql.HAS_KNOWN_TYPE} AS was_known
    FROM raw_events WHERE {sql.HAS_FIELDS} AND {sql.DATE_MATCHES_PARTITION}
), survivors AS (
    SELECT dt, event_type, bool_or(was_known) OVER (PARTITION BY dt, event_id) AS was_kept
    FROM tidied WHERE event_type IN {EXTENDED_EVENT_TYPES}
    QUALIFY row_number() OVER (PARTITION BY dt, event_id ORDER BY event_ts, user_id, event_type) = 1
)
SELECT dt, event_type, count(*) AS events, count(*) FILTER (WHERE NOT was_kept) AS recovered
FROM survivors GROUP BY ALL
"""


def reingest_with_wider_types(
    spark: SparkSession,
    data_dir: str,
    allowed_types: Sequence[str] = EXTENDED_EVENT_TYPES,
) -> DataFrame:
    """Reingest with normalized event types and an extended allowlist; count recovered events."""
    lake = staging.new_lake(spark, data_dir)
    policy = IngestPolicy(allowed_types, tidy_types=True)
    ingest_days(lake, lake.raw.days(), force=True, policy=policy)
    return changes.count_recovered(lake.curated.read(), lake.raw.read(), allowed_types)


REINGEST_DIFF_SQL = f"""
SELECT dt, event_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.user_id AS old_user_id, n.user_id AS new_user_id,
       o.event_type AS old_event_type, n.event_type AS new_event_type,
       o.event_ts AS old_event_ts, n.event_ts AS new_event_ts
FROM curated_store o FULL JOIN {sql.kept("raw_events")} n USING (dt, event_id)
WHERE dt IN (SELECT dt FROM raw_events INTERSECT SELECT dt FROM curated_store)
  AND (o.user_id, o.event_type, o.event_ts) IS DISTINCT FROM (n.user_id, n.event_type, n.event_ts)
"""


def reingest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events a forced reingest of existing partitions would add, remove or change."""
    raw_view = staging.day_view(spark, data_dir, "raw_events")
    curated_view = staging.day_view(spark, data_dir, "curated_store")
    days = raw_view.days() & curated_view.days()
    return changes.diff_events(
        old=curated_view.read(days), new=curate(raw_view.read(days))
    )


def _repaired_id(key: str, key_alias: str) -> str:
    value_expr = f"if(json_exists(r, '{key}'), r -> '{key}', r -> '{key_alias}')"
    integral_float_pattern = rf"""'"({key}|{key_alias})": ?(-?\d+)\.0[,}}]'"""
    return rf"""TRY_CAST(if(json_type({value_expr}) = 'DOUBLE',
        regexp_extract(line_text, {integral_float_pattern}, 2),
        regexp_extract({value_expr} ->> '$', '^-?(0|[1-9]\d*)$')) AS BIGINT) AS {key}"""


REPLAY_REPAIRED_RECORDS_SQL = rf"""
WITH repaired AS (
    SELECT dt, {_repaired_id("event_id", "EVENT_ID")}, {_repaired_id("user_id", "userId")},
           coalesce(event_ts, TRY_CAST(regexp_extract(
               r ->> 'event_ts', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE)) AS event_ts,
           event_type, event_date
    FROM {sql.PARSED_RECORDS}
)
FROM {sql.kept("repaired")} ANTI JOIN {sql.kept(sql.PARSED_LINES)} USING (dt, event_id)
"""


def replay_repaired_records(
    spark: SparkSession,
    data_dir: str,
    key_aliases: Mapping[str, Sequence[str]] = KEY_ALIASES,
) -> DataFrame:
    """Ingest, then replay and return events rejected for quoted numbers or misspelled keys."""
    lake = staging.json_lake(spark, data_dir)
    ingest_days(lake, lake.raw.days())
    audit_records = replay_repaired(lake, lake.raw.days(), key_aliases)
    changed_row_count = sum(
        record.get("changed_rows", 0) for record in audit_records.values()
    )
    curated_df = lake.curated.read(audit_records).select(*EVENT_SCHEMA.names)
    return matching(curated_df, lake.late.read(), EVENT_KEY, changed_row_count)


DEDUP_ACROSS_DAYS_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, count(*) OVER event AS copies, max(dt) OVER event AS last_dt
FROM curated_store WINDOW event AS (PARTITION BY event_id, user_id) QUALIFY dt = min(dt) OVER event
"""


def dedup_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate curated events by event ID and user ID, keeping the earliest day's record."""
    return deduplicate_across_days(load(spark, data_dir, "curated_store"))
