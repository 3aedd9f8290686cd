"""Daily metric aggregation and reporting over curated events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.jobs.aggregate import aggregate_days
from daybook.operators import metrics
from daybook.operators.dedup import (
    curate,
    daily_totals_from_counts,
    deduplicate_with_counts,
)
from daybook.operators.outliers import trim_outlier_users
from daybook.plans import sql, staging
from daybook.schemas import SUCCESS
from daybook.sources.dataset import load
from daybook.sources.lake import Lake

DAILY_METRICS_SQL = f"""
SELECT dt::VARCHAR AS event_date, total_events, dau
FROM {sql.totals(sql.kept("raw_events"), sql.RAW_DAYS)}
"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and DAU per raw partition (0 if no valid records) without writing."""
    totals_df = daily_totals_from_counts(
        deduplicate_with_counts(load(spark, data_dir, "raw_events"))
    )
    return metrics.as_daily_metrics(totals_df).drop("dt")


EVENTS_BY_TYPE_SQL = f"""
SELECT event_date, event_type, count(*) AS events FROM {sql.kept("raw_events")} GROUP BY ALL
"""


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, deduplicated raw events by day and type without writing output."""
    return metrics.events_by_type(curate(load(spark, data_dir, "raw_events"))).drop(
        "dt"
    )


AGGREGATE_DAILY_METRICS_SQL = """
SELECT dt::VARCHAR AS event_date, count(*) AS total_events, count(DISTINCT user_id) AS dau
FROM curated_store GROUP BY dt
"""


def aggregate_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all curated partitions and return daily event counts and DAU."""
    return _aggregated_lake(spark, data_dir).daily_metrics.read().drop("dt")


AGGREGATE_EVENTS_BY_TYPE_SQL = """
SELECT dt::VARCHAR AS event_date, event_type, count(*) AS events
FROM curated_store GROUP BY dt, event_type
"""


def aggregate_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all curated partitions and return daily event counts by type."""
    return _aggregated_lake(spark, data_dir).events_by_type.read().drop("dt")


def _aggregated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = staging.new_lake(spark, data_dir)
    aggregate_days(lake, staging.store_curated(spark, data_dir, lake.curated))
    return lake


AGGREGATE_SKIP_COMPLETE_DAYS_SQL = f"""
WITH days AS (
    SELECT dt, {sql.is_complete("daily_metrics")} AND {sql.is_complete("events_by_type")} AS skip
    FROM (SELECT dt FROM curated_store UNION SELECT dt FROM day_folders WHERE layer = 'curated')
)
SELECT dt, if(skip, 'skipped', 'success') AS status, if(skip, 'metrics_exist', NULL) AS reason,
       if(skip, NULL, count(event_id)) AS total_events,
       if(skip, NULL, count(DISTINCT user_id)) AS dau,
       if(skip, NULL, count(DISTINCT event_type)) AS type_rows
FROM days LEFT JOIN curated_store USING (dt) GROUP BY dt, skip
"""


def aggregate_skip_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate without force, skipping a day only if both output partitions are complete."""
    partitions_by_layer = staging.folder_listing(spark, data_dir)
    lake = staging.metrics_lake(
        spark, data_dir, also_curated=partitions_by_layer.pop("curated")
    )
    staging.restore_folders(lake, partitions_by_layer)
    audit_records = aggregate_days(lake, lake.curated.days())

    written_days = [
        day for day, record in audit_records.items() if record["status"] == SUCCESS
    ]
    type_counts_df = (
        lake.events_by_type.read(written_days)
        .groupBy("dt")
        .agg(F.count("*").alias("type_rows"))
    )
    status_df = lake.ledger.read().select(
        "dt", "status", "reason", "total_events", "dau"
    )
    return status_df.join(
        metrics.zero_fill_days(type_counts_df, written_days), "dt", "left"
    )


DAILY_METRICS_ALL_DAYS_SQL = f"""
SELECT dt::VARCHAR AS event_date, total_events, dau FROM {sql.totals("curated_store", sql.CALENDAR)}
"""


def daily_metrics_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics as a continuous time series, zero-filling days without events."""
    totals_df = metrics.zero_filled_daily_totals(load(spark, data_dir, "curated_store"))
    return metrics.as_daily_metrics(totals_df).drop("dt")


EVENT_TYPES_RANKED_SQL = f"""
SELECT *, rank() OVER (PARTITION BY event_date ORDER BY events DESC)::INTEGER AS type_rank
FROM ({AGGREGATE_EVENTS_BY_TYPE_SQL})
"""


def event_types_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's event types by event count."""
    counts_df = metrics.events_by_type(load(spark, data_dir, "curated_store"))
    return metrics.rank_types(counts_df).drop("dt")


HOURLY_TRAFFIC_SQL = f"""
SELECT to_timestamp(floor(event_ts / 3600) * 3600) AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events
FROM {sql.TIMED_EVENTS} GROUP BY ALL
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, active users and purchases per UTC hour of event time."""
    return metrics.traffic_by_hour(load(spark, data_dir, "curated_store"))


PERIOD_METRICS_ROLLUP_SQL = """
WITH periods AS (
    SELECT 'week' AS grain, date_trunc('week', dt)::DATE AS period_start, * FROM curated_store
    UNION ALL SELECT 'month', date_trunc('month', dt)::DATE, * FROM curated_store
    UNION ALL SELECT 'all', min(dt) OVER (), * FROM curated_store
)
SELECT grain, period_start, coalesce(event_type, '*') AS event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM periods GROUP BY grain, period_start, ROLLUP (periods.event_type)
"""


def period_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly, monthly and all-time events and exact user counts, by type and overall."""
    return metrics.roll_up_periods(load(spark, data_dir, "curated_store"))


DAILY_METRIC_ALERTS_SQL = f"""
WITH series AS (
    UNPIVOT {sql.totals("curated_store", sql.CALENDAR)} ON total_events, dau
    INTO NAME metric VALUE metric_value
), compared AS (
    SELECT *, (SELECT if(count(*) = 3, median(metric_value)::BIGINT, NULL) FROM series earlier
               WHERE earlier.metric = s.metric AND s.dt - earlier.dt IN (7, 14, 21)) AS baseline
    FROM series s
)
SELECT *, metric_value / nullif(baseline, 0) AS ratio,
       CASE WHEN 2 * metric_value < baseline THEN 'drop'
            WHEN metric_value > 2 * baseline THEN 'spike' ELSE 'none' END AS alert
FROM compared
"""


def daily_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with events or DAU below half or above twice the recent same-weekday median."""
    return metrics.flag_anomalous_days(
        metrics.zero_filled_daily_totals(load(spark, data_dir, "curated_store"))
    )


METRICS_WITHOUT_OUTLIER_USERS_SQL = """
WITH RECURSIVE pairs AS (SELECT dt, count(*) AS n FROM curated_store GROUP BY dt, user_id),
limits (most) AS (
    SELECT max(n) FROM pairs
    UNION
    SELECT (SELECT least(most, floor(avg(n) + 6 * stddev_pop(n) + 1e-9)::BIGINT)
            FROM pairs WHERE n <= most)
    FROM limits
)
SELECT dt, count(*) FILTER (WHERE stays) AS dau, sum(if(stays, n, 0))::BIGINT AS total_events,
       count(*) FILTER (WHERE NOT stays) AS removed_users,
       sum(if(stays, 0, n))::BIGINT AS removed_events
FROM (SELECT *, n <= (SELECT min(most) FROM limits) AS stays FROM pairs) GROUP BY dt
"""


def metrics_without_outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics excluding users with abnormally high event counts.

    Outliers are trimmed iteratively because extreme values can mask smaller outliers.
    """
    return trim_outlier_users(load(spark, data_dir, "curated_store"))
