"""Reading and maintaining the curated table and the tables derived from it."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import count_rows_per_day
from daybook.functions.times import lookup_by_day
from daybook.jobs.compact import compact_days
from daybook.jobs.derive import write_user_days
from daybook.jobs.user_summary import UserSummary
from daybook.operators.audience import user_days
from daybook.plans import sql, staging
from daybook.schemas import CURATED_EVENT_SCHEMA, USER_DAY_SCHEMA
from daybook.sources.dataset import load
from daybook.sources.days import DayView
from daybook.sources.layout import plan_file_counts, repartition_by_file_counts
from daybook.sources.scratch import create_scratch_dir

CURATED_DAY_SLICE_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, ingested_at FROM curated_store WHERE dt IN (SELECT dt FROM run_requests)
"""


def curated_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read just the requested days from the day-partitioned curated table."""
    curated = staging.new_table(spark, "curated", CURATED_EVENT_SCHEMA)
    staging.store_curated(spark, data_dir, curated)
    return curated.read(count_rows_per_day(load(spark, data_dir, "run_requests")))


COMPACT_CURATED_DAYS_FIGURES_SQL = """
SELECT dt, count(*) AS total_events, count(DISTINCT user_id) AS dau,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM curated_store GROUP BY dt
"""


def compact_curated_days(
    spark: SparkSession, data_dir: str, split_factor: int = 3
) -> DataFrame:
    """Write ``split_factor`` times the usual number of files, compact them and return stats."""
    curated = staging.new_table(spark, "curated", CURATED_EVENT_SCHEMA)
    events_df = load(spark, data_dir, "curated_store")
    target_file_counts = plan_file_counts(spark, count_rows_per_day(events_df))
    small_file_counts = {
        day: split_factor * count for day, count in target_file_counts.items()
    }
    days = curated.overwrite(
        repartition_by_file_counts(events_df, small_file_counts), small_file_counts
    )

    files_before = curated.file_counts(days)
    compact_days(curated, days)
    compacted_by_day = curated.read().groupBy("dt")
    return compacted_by_day.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("user_id").alias("dau"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
        lookup_by_day(files_before).alias("files_before"),
        lookup_by_day(curated.file_counts(days)).alias("files_after"),
    )


USER_DAILY_ACTIVITY_SQL = f"""
SELECT dt, user_id, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'view') AS view_events,
       count(*) FILTER (WHERE event_type = 'click') AS click_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
       min(event_ts) FILTER (WHERE {sql.HAS_USABLE_TIME}) AS first_ts,
       max(event_ts) FILTER (WHERE {sql.HAS_USABLE_TIME}) AS last_ts
FROM curated_store GROUP BY dt, user_id
"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily user activity table so audience reports can run without scanning events."""
    curated = staging.day_view(spark, data_dir, "curated_store")
    activity = staging.new_table(spark, "user-days", USER_DAY_SCHEMA)
    write_user_days(curated, curated.days(), activity)
    return activity.read()


USER_SUMMARY_UPSERT_SQL = """
SELECT user_id, min(dt) AS first_day, max(dt) AS last_day, count(DISTINCT dt) AS active_days,
       count(*) AS total_events, count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events
FROM curated_store GROUP BY user_id
"""


def user_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lifetime user summary by month, repeating the last batch to show idempotency."""
    events_df = load(spark, data_dir, "curated_store")
    activity = DayView(user_days(events_df), "user_days", count_rows_per_day(events_df))
    days_by_month = groupby(sorted(activity.days()), key=lambda day: day.replace(day=1))
    monthly_batches = [list(days) for _, days in days_by_month]
    summary = UserSummary(spark, create_scratch_dir(spark, "users"))
    for days in monthly_batches + monthly_batches[-1:]:
        summary.upsert(activity, days)
    return summary.read()
