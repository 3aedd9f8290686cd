"""Data quality checks and profiling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.quarantine import (
    PROBLEM_LINE,
    REJECTED_RECORD,
    quarantine_lines,
    split_records,
)
from daybook.operators import arrivals, profiling
from daybook.operators.changes import reconcile
from daybook.operators.dedup import bound_active_users, describe_duplicates
from daybook.operators.validation import count_rule_failures
from daybook.plans import sql, staging
from daybook.schemas import EVENT_SCHEMA
from daybook.sources.dataset import load, load_in_small_tasks
from daybook.sources.layout import rebalance_by_day, collect_partition_stats

_CHECKED_RECORDS = f"""(
    SELECT *, event_id IS NULL AS null_event_id, user_id IS NULL AS null_user_id,
           event_ts IS NULL AS null_event_ts, ({sql.DATE_MATCHES_PARTITION}) IS NOT TRUE AS wrong_date,
           ({sql.HAS_KNOWN_TYPE}) IS NOT TRUE AS bad_type, {sql.IS_VALID} IS NOT TRUE AS rejected
    FROM raw_events
)"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT {sql.EVENT_COLUMNS},
       concat_ws(',', if(null_event_id, 'null_event_id', NULL),
                 if(null_user_id, 'null_user_id', NULL), if(null_event_ts, 'null_event_ts', NULL),
                 if(wrong_date, 'wrong_date', NULL), if(bad_type, 'bad_type', NULL)) AS reasons
FROM {_CHECKED_RECORDS} WHERE rejected
"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into valid and quarantine tables; return rejected rows with reasons."""
    raw_df = load(spark, data_dir, "raw_events")
    days, is_clustered_by_day = collect_partition_stats(raw_df)
    valid_table = staging.new_table(spark, "valid", EVENT_SCHEMA)
    quarantine = staging.new_table(spark, "quarantine", REJECTED_RECORD)
    split_records(
        raw_df if is_clustered_by_day else rebalance_by_day(raw_df),
        days,
        valid_table,
        quarantine,
    )
    return quarantine.read()


RULE_FAILURE_COUNTS_SQL = f"""
SELECT dt, count(*) AS raw,
       count(nullif(COLUMNS('^(null_.*|wrong_date|bad_type|rejected)$'), false))
FROM {_CHECKED_RECORDS} GROUP BY dt
"""


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that fail each validation rule, per day."""
    return count_rule_failures(load(spark, data_dir, "raw_events"))


QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH fields AS (
    SELECT line_id, name, json_type(r, name) AS kind, r ->> name AS text
    FROM (SELECT line_id, r, unnest(['event_id', 'user_id', 'event_ts']) AS name
          FROM (SELECT line_id, unnest(items) AS r FROM {sql.LINE_ITEMS}))
), wrongly_typed AS (
    SELECT line_id FROM fields
    WHERE kind <> 'NULL' AND NOT if(
        name = 'event_ts', kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR text = 'NaN',
        kind LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL)
)
SELECT line_id, dt, if({sql.HOLDS_ONLY_OBJECTS}, 'wrong_type', 'malformed') AS problem, line_text
FROM {sql.LINE_ITEMS} WHERE problem = 'malformed' OR line_id IN (FROM wrongly_typed)
"""


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the original text of raw lines that permissive parsing would turn into nulls."""
    lines = staging.day_view(spark, data_dir, "raw_lines")
    quarantine = staging.new_table(spark, "quarantine", PROBLEM_LINE)
    quarantine_lines(lines.read(), lines.days(), quarantine)
    return quarantine.read()


JSON_SCHEMA_DRIFT_SQL = f"""
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS records, min(dt) AS first_day, max(dt) AS last_day,
       field.key IN ('event_id', 'user_id', 'event_type', 'event_ts', 'event_date') AS in_schema
FROM (FROM (SELECT dt, unnest(items) AS r FROM {sql.LINE_ITEMS}) WHERE json_type(r) = 'OBJECT'),
     LATERAL json_each(r) AS field
GROUP BY ALL
"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed JSON fields, types and date ranges, including fields outside the schema."""
    return profiling.field_usage(load(spark, data_dir, "raw_lines"))


UNKNOWN_EVENT_TYPES_SQL = f"""
SELECT event_type, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(dt) AS first_day, max(dt) AS last_day,
       if(regexp_full_match(event_type, ' *[A-Za-z]+ *')
          AND lower(trim(event_type)) IN ('click', 'view', 'purchase'),
          lower(trim(event_type)), NULL) AS looks_like
FROM raw_events WHERE NOT {sql.HAS_KNOWN_TYPE} GROUP BY event_type
"""


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected event types to distinguish misspellings from new types."""
    return profiling.unknown_types(load(spark, data_dir, "raw_events"))


RAW_COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT dt, unnest(['event_id', 'user_id', 'event_type', 'event_ts', 'event_date']) AS name,
           unnest([event_id::VARCHAR, user_id::VARCHAR, event_type,
                   if(event_ts = 0 OR isnan(event_ts), abs(event_ts), event_ts)::VARCHAR,
                   event_date]) AS value
    FROM raw_events
)
SELECT dt, name AS column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_values,
       max(if(value IS NULL, 0, n)) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL) GROUP BY ALL
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, cardinality and top value frequency, per day."""
    return profiling.profile_columns(load_in_small_tasks(spark, data_dir, "raw_events"))


DUPLICATE_CONFLICTS_SQL = f"""
SELECT dt, event_id, count(*) AS copies,
       count(DISTINCT (user_id, event_type, event_ts)) AS variants,
       count(DISTINCT user_id) AS users, count(DISTINCT event_type) AS event_types,
       users > 1 OR event_types > 1 AS conflicting
FROM {sql.VALID_RAW} GROUP BY dt, event_id HAVING copies > 1
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate events and flag user or type conflicts, which affect the metrics."""
    return describe_duplicates(load(spark, data_dir, "raw_events"))


DAU_BOUNDS_BY_SURVIVOR_SQL = f"""
SELECT dt, count(DISTINCT event_id) FILTER (WHERE users > 1) AS disputed_events,
       count(DISTINCT user_id) FILTER (WHERE users = 1) AS certain_users,
       count(DISTINCT user_id) FILTER (WHERE place = 1) AS dau,
       count(DISTINCT user_id) AS possible_users
FROM (SELECT *, count(DISTINCT user_id) OVER copies AS users,
             row_number() OVER (copies ORDER BY event_ts, user_id) AS place
      FROM {sql.VALID_RAW} WINDOW copies AS (PARTITION BY dt, event_id))
GROUP BY dt
"""


def dau_bounds_by_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper DAU bounds when deduplication keeps an arbitrary row per event."""
    return bound_active_users(load(spark, data_dir, "raw_events"))


DAY_COMPLETENESS_SQL = f"""
SELECT dt, hours_waited,
       count(DISTINCT event_id)
           FILTER (WHERE epoch(landed_at) <= epoch(dt + 1) + 3600 * hours_waited) AS landed_events,
       count(DISTINCT event_id) AS final_events, landed_events / final_events AS completeness
FROM (SELECT *, unnest([0, 1, 3, 6, 24, 72]) AS hours_waited FROM {sql.VALID_RAW})
GROUP BY dt, hours_waited
"""


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day's events that arrived by each cutoff after midnight."""
    return arrivals.completeness_by_wait(load(spark, data_dir, "raw_events"))


HOURLY_RETRIES_SQL = f"""
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS landed_hour, count(*) AS records,
       count(*) FILTER (WHERE place = 1) AS new_events, records - new_events AS retries,
       retries / records AS retry_share
FROM (SELECT *, row_number() OVER (PARTITION BY dt, event_id ORDER BY landed_at) AS place
      FROM {sql.VALID_RAW})
GROUP BY landed_hour
"""


def hourly_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry rate per arrival hour to identify retry storms."""
    return arrivals.retries_by_hour(load(spark, data_dir, "raw_events"))


USERS_WITH_WRONG_CLOCKS_SQL = f"""
SELECT user_id,
       CASE WHEN avg((lag < -300)::INTEGER) > 0.5 THEN 'ahead'
            WHEN bool_and(lag > 3600) AND count(DISTINCT dt) > 1 THEN 'behind' END AS clock,
       count(*) AS records, min(lag) AS least_lag
FROM (SELECT *, (floor(epoch(landed_at)) - floor(event_ts))::BIGINT AS lag
      FROM {sql.VALID_RAW} WHERE {sql.HAS_USABLE_TIME})
GROUP BY user_id HAVING clock IS NOT NULL AND records >= 5
"""


def users_with_wrong_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with consistent clock skew and their minimum event-to-arrival lag."""
    return arrivals.detect_clock_skew(load(spark, data_dir, "raw_events"))


EVENT_CLOCK_CHECK_SQL = """
SELECT dt,
       CASE WHEN NOT isfinite(event_ts) THEN 'not_finite'
            WHEN event_ts <= 0 THEN 'not_positive'
            WHEN event_ts >= epoch(dt) AND event_ts < epoch(dt) + 86400 THEN 'in_day'
            WHEN event_ts >= 1e11 THEN 'milliseconds'
            WHEN event_ts < epoch(dt) THEN 'before_day' ELSE 'after_day' END AS verdict,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM curated_store GROUP BY ALL
"""


def event_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check curated timestamps against their partition date, which validation does not cover."""
    return profiling.check_clocks(load(spark, data_dir, "curated_store"))


LAYER_RECONCILIATION_SQL = f"""
WITH expected AS (SELECT DISTINCT dt, event_id FROM {sql.VALID_RAW}),
stored AS (SELECT dt, event_id FROM curated_store),
days AS (
    SELECT dt AS day, dt IN {sql.RAW_DAYS} AS has_raw, {sql.is_complete("curated")} AS complete
    FROM (SELECT dt FROM raw_events UNION SELECT dt FROM stored UNION SELECT dt FROM day_folders)
)
SELECT day AS dt,
       if(has_raw, (SELECT count(*) FROM expected WHERE dt = day), NULL) AS expected_rows,
       (SELECT count(*) FROM stored WHERE dt = day) AS stored_rows,
       if(has_raw, (SELECT count(*) FROM (FROM expected EXCEPT FROM stored) WHERE dt = day), NULL)
           AS missing_ids,
       if(has_raw, (SELECT count(*) FROM (FROM stored EXCEPT FROM expected) WHERE dt = day), NULL)
           AS surplus_ids,
       complete AS curated_complete
FROM days
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and curated data per day: missing or extra events, incomplete partitions."""
    raw = staging.day_view(spark, data_dir, "raw_events")
    diff_df = reconcile(raw.read(), load(spark, data_dir, "curated_store"), raw.days())
    is_complete = F.bool_or((F.col("layer") == "curated") & F.col("has_marker"))
    partitions_by_day = load(spark, data_dir, "day_folders").groupBy("dt")
    report_df = diff_df.join(
        partitions_by_day.agg(is_complete.alias("curated_complete")), "dt", "full"
    )
    return report_df.fillna({"stored_rows": 0, "curated_complete": False})
