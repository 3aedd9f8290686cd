"""Streaming job replays that feed the input in batches and stop the query after each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import count_rows_per_day
from daybook.jobs.aggregate import aggregate_days
from daybook.plans import sql, staging
from daybook.schemas import CURATED_EVENT_SCHEMA, EVENT_SCHEMA
from daybook.sources.dataset import load
from daybook.sources.scratch import create_scratch_dir
from daybook.streaming.curated import DailyMetricsStream, IngestStream, LateMergeStream
from daybook.streaming.hourly import QualityStream, TypeCountsStream
from daybook.streaming.job import StreamOptions
from daybook.streaming.open_days import IN_TIME, OpenDaysStream
from daybook.streaming.replay import replay_lines, replay_records
from daybook.streaming.sessions import SessionStream
from daybook.streaming.users import ActiveUsersStream, NewUsersStream

_KEYS_PER_PARTITION = 20_000_000

_COUNTED_RECORDS = f"(FROM {sql.VALID_RAW} WHERE {sql.HAS_USABLE_TIME})"


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON-lines files as they land, and return the curated table."""
    curated = staging.new_table(spark, "curated", CURATED_EVENT_SCHEMA)
    job = IngestStream(curated, create_scratch_dir(spark, "stream"))
    replay_lines(job, load(spark, data_dir, "raw_lines"))
    return curated.read().select(*EVENT_SCHEMA.names)


STREAM_INGEST_OPEN_DAYS_SQL = f"""
SELECT dt, count(DISTINCT event_id) FILTER (WHERE is_open) AS events,
       count(*) FILTER (WHERE NOT is_open) AS out_of_time_rows
FROM (SELECT *, landed_at BETWEEN (dt - 1)::TIMESTAMP AT TIME ZONE 'UTC'
                              AND (dt + 3)::TIMESTAMP AT TIME ZONE 'UTC' AS is_open
      FROM {sql.VALID_RAW})
GROUP BY dt
"""


def stream_ingest_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with state expiring two days after each day; count on-time and out-of-window rows."""
    raw_df = load(spark, data_dir, "raw_events")
    job = OpenDaysStream(
        spark, create_scratch_dir(spark, "stream"), _stream_options_for(raw_df)
    )
    replay_records(job, raw_df)
    is_on_time = F.col("arrival") == IN_TIME
    rows_by_day = job.table.read().groupBy("dt")
    return rows_by_day.agg(
        F.count_if(is_on_time).alias("events"),
        F.count_if(~is_on_time).alias("out_of_time_rows"),
    )


STREAM_DAILY_METRICS_SQL = f"""
SELECT dt::VARCHAR AS event_date, total_events, dau
FROM {sql.totals(sql.kept("raw_events"), sql.RAW_DAYS)}
"""


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event totals and exact DAU from the raw stream; final results match the batch job."""
    job = DailyMetricsStream(spark, create_scratch_dir(spark, "stream"))
    replay_records(job, load(spark, data_dir, "raw_events"))
    return job.table.read().drop("dt")


STREAM_MERGE_LATE_EVENTS_SQL = f"""
SELECT event_date, event_type, count(*) AS events FROM {sql.MERGED_EVENTS} GROUP BY ALL
"""


def stream_merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events into the curated table as they arrive; return the counts per type."""
    lake = staging.new_lake(spark, data_dir)
    late_df = load(spark, data_dir, "late_events")
    # No ingest runs afterwards, so partitions with only late records are also marked complete.
    days = (
        staging.store_curated(spark, data_dir, lake.curated)
        | count_rows_per_day(late_df).keys()
    )
    lake.plain_curated.declare(days, complete=days)
    aggregate_days(lake, days)
    replay_records(LateMergeStream(lake, create_scratch_dir(spark, "stream")), late_df)
    return lake.events_by_type.read().drop("dt")


STREAM_QUALITY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS landed_hour, count(*) AS raw,
       count(*) FILTER (WHERE {sql.IS_VALID} IS NOT TRUE) AS rejected, rejected / raw AS reject_rate
FROM raw_events GROUP BY landed_hour
"""


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts and the rejection rate on the raw stream, per arrival hour."""
    job = QualityStream(spark, create_scratch_dir(spark, "stream"))
    replay_records(job, load(spark, data_dir, "raw_events"))
    return job.table.read().drop("dt")


STREAM_HOURLY_TYPE_COUNTS_SQL = f"""
SELECT hour_start, event_type, count(DISTINCT (dt, event_id)) FILTER (WHERE NOT late) AS events,
       count(*) FILTER (WHERE late) AS late_rows
FROM (SELECT *, to_timestamp(floor(event_ts / 3600) * 3600) AS hour_start,
             landed_at > hour_start + INTERVAL 3 HOUR AS late
      FROM {_COUNTED_RECORDS})
GROUP BY ALL
"""


def stream_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type and hour, allowing two hours of lateness; count the rest as late."""
    job = TypeCountsStream(spark, create_scratch_dir(spark, "stream"))
    replay_records(job, load(spark, data_dir, "raw_events"))
    return job.table.read().drop("dt")


STREAM_SLIDING_ACTIVE_USERS_SQL = f"""
SELECT to_timestamp((floor(event_ts / 900) - back) * 900) AS window_start,
       count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, event_ts, unnest([0, 1, 2, 3]) AS back FROM {_COUNTED_RECORDS}) GROUP BY ALL
"""


def stream_sliding_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts in one-hour event-time windows sliding every 15 minutes."""
    job = ActiveUsersStream(spark, create_scratch_dir(spark, "stream"))
    replay_records(job, load(spark, data_dir, "raw_events"))
    return job.table.read().drop("dt")


STREAM_USER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(second - lag(second) OVER timeline > 1800, true) AS opens
    FROM (SELECT DISTINCT dt, event_id, user_id, floor(event_ts)::BIGINT AS second
          FROM {_COUNTED_RECORDS})
    WINDOW timeline AS (PARTITION BY user_id ORDER BY second)
)
SELECT user_id, min(second) AS start_second, max(second) AS end_second, count(*) AS events
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY second) AS session
      FROM marked)
GROUP BY user_id, session
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw stream by user, extending and merging sessions as late events arrive."""
    job = SessionStream(spark, create_scratch_dir(spark, "stream"))
    replay_records(job, load(spark, data_dir, "raw_events"))
    return job.table.read().drop("dt")


STREAM_NEW_USERS_SQL = f"""
SELECT user_id, min(landed_at) AS first_landed_at
FROM {sql.VALID_RAW} ANTI JOIN curated_store USING (user_id) GROUP BY user_id
"""


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one row for each user in the raw stream who is absent from the curated history."""
    history_df = load(spark, data_dir, "curated_store")
    raw_df = load(spark, data_dir, "raw_events")
    job = NewUsersStream(
        history_df, create_scratch_dir(spark, "stream"), _stream_options_for(raw_df)
    )
    replay_records(job, raw_df)
    return job.table.read().drop("dt")


def _stream_options_for(records: DataFrame) -> StreamOptions:
    """Return options with enough state partitions for ``records``, and at least one per core."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    return StreamOptions(
        state_partitions=max(cores, records.count() // _KEYS_PER_PARTITION)
    )
