"""Active user, growth, retention and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audience, identity
from daybook.operators.validation import valid_events
from daybook.plans import sql
from daybook.sources.dataset import load

ROLLING_ACTIVE_USERS_SQL = f"""
SELECT day.dt, count(DISTINCT user_id) FILTER (WHERE seen.dt = day.dt) AS dau,
       count(DISTINCT user_id) FILTER (WHERE seen.dt > day.dt - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM {sql.CALENDAR} AS day LEFT JOIN (SELECT DISTINCT dt, user_id FROM curated_store) seen
    ON seen.dt BETWEEN day.dt - 29 AND day.dt
GROUP BY day.dt
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, rolling WAU and MAU, and stickiness (DAU/MAU) for each day."""
    return audience.rolling_users(load(spark, data_dir, "curated_store"))


DAILY_GROWTH_ACCOUNTING_SQL = f"""
WITH active AS (SELECT DISTINCT dt, user_id FROM curated_store),
firsts AS (SELECT user_id, min(dt) AS dt FROM active GROUP BY user_id),
yesterday AS (SELECT dt + 1 AS dt, user_id FROM active),
counts AS (
    SELECT dt, (SELECT count(*) FROM active WHERE dt = day.dt) AS dau,
        (SELECT count(*) FROM firsts WHERE dt = day.dt) AS new_users,
        (SELECT count(*) FROM (FROM active INTERSECT FROM yesterday) WHERE dt = day.dt) AS retained,
        (SELECT count(*) FROM (FROM yesterday EXCEPT FROM active) WHERE dt = day.dt) AS lost_users,
        (SELECT count(*) FROM firsts WHERE dt <= day.dt) AS users_to_date
    FROM {sql.CALENDAR} AS day
)
SELECT dt, dau, new_users, retained AS retained_users,
       dau - new_users - retained AS returning_users, lost_users, users_to_date
FROM counts
"""


def daily_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in DAU into new, retained, returning and lost users."""
    return audience.growth_accounting(load(spark, data_dir, "curated_store"))


WEEKLY_RETENTION_COHORTS_SQL = """
WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week, max(week) OVER () AS last_week,
           (week - cohort_week) // 7 AS week_offset
    FROM (SELECT DISTINCT user_id, date_trunc('week', dt)::DATE AS week FROM curated_store)
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, (last_week - cohort_week) // 7)) AS week_offset
    FROM active GROUP BY cohort_week, last_week
)
SELECT cohort_week, week_offset::INTEGER AS week_offset, cohort_size,
       count(user_id) AS active_users, active_users / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_week, week_offset)
GROUP BY cohort_week, week_offset, cohort_size
"""


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly user cohort by week offset."""
    return audience.weekly_retention(load(spark, data_dir, "curated_store"))


_EVENTS_PER_USER = (
    "(SELECT dt, user_id, count(*) AS events FROM curated_store GROUP BY ALL)"
)

TOP_USERS_PER_DAY_SQL = f"""
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY events DESC, user_id)::INTEGER AS user_rank,
       user_id, events, events / sum(events) OVER (PARTITION BY dt) AS event_share
FROM {_EVENTS_PER_USER} QUALIFY user_rank <= 10
"""


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 users by event count, with their share of that day's events."""
    return audience.top_users(load(spark, data_dir, "curated_store"))


EVENTS_PER_USER_PERCENTILES_SQL = f"""
SELECT dt, len(counts) AS dau, list_avg(counts) AS mean_events,
       counts[(50 * dau + 99) // 100] AS p50, counts[(90 * dau + 99) // 100] AS p90,
       counts[(99 * dau + 99) // 100] AS p99, counts[dau] AS max_events
FROM (SELECT dt, list(events ORDER BY events) AS counts FROM {_EVENTS_PER_USER} GROUP BY dt)
"""


def events_per_user_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of events per active user."""
    return audience.activity_percentiles(load(spark, data_dir, "curated_store"))


ACTIVE_DAYS_HISTOGRAM_SQL = """
SELECT month_start, active_days, count(*) AS users, count(*) FILTER (WHERE bought) AS buyers
FROM (SELECT date_trunc('month', dt)::DATE AS month_start, user_id,
             count(DISTINCT dt)::INTEGER AS active_days, bool_or(event_type = 'purchase') AS bought
      FROM curated_store GROUP BY ALL)
GROUP BY ALL
"""


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and buyers by month and number of active days."""
    return audience.monthly_frequency(load(spark, data_dir, "curated_store"))


LINKED_USER_IDS_SQL = f"""
WITH RECURSIVE senders AS (
    SELECT DISTINCT dt, event_id, event_ts, user_id FROM {sql.VALID_RAW} WHERE {sql.HAS_USABLE_TIME}
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM senders a JOIN senders b USING (dt, event_id, event_ts) WHERE a.user_id <> b.user_id
), reach (user_id, reached) AS (
    SELECT user_id, user_id FROM {sql.VALID_RAW}
    UNION SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS identity_id, count(*) AS identity_size FROM reach GROUP BY user_id
"""


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user ID to a resolved identity by linking IDs that sent the same event."""
    valid_df = valid_events(load(spark, data_dir, "raw_events"))
    return identity.label_users(valid_df, identity.find_aliases(valid_df))


DAU_BY_LINKED_IDENTITY_SQL = f"""
SELECT dt, count(DISTINCT user_id) AS user_ids, count(DISTINCT identity_id) AS identities,
       count(DISTINCT identity_id) FILTER (WHERE dt = first_day) AS new_identities
FROM (SELECT *, min(dt) OVER (PARTITION BY identity_id) AS first_day
      FROM {sql.VALID_RAW} JOIN ({LINKED_USER_IDS_SQL}) USING (user_id))
GROUP BY dt
"""


def dau_by_linked_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active and new identities to show how much ID changes inflate user counts."""
    valid_df = valid_events(load(spark, data_dir, "raw_events"))
    return identity.daily_identities(valid_df, identity.find_aliases(valid_df))
