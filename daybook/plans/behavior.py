"""Session, funnel and other event sequence queries."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import behavior
from daybook.operators.sessions import sessionize, sessions_by_day
from daybook.plans import sql
from daybook.sources.dataset import load

_EVENTS_IN_SESSIONS = f"""(
    SELECT *, count(*) FILTER (WHERE opens)
                  OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM (SELECT *, coalesce(event_ts - lag(event_ts) OVER timeline > 1800, true) AS opens
          FROM {sql.TIMED_EVENTS} WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts))
)"""

USER_SESSIONS_SQL = f"""
SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events
FROM {_EVENTS_IN_SESSIONS} GROUP BY ALL
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return sessionize(load(spark, data_dir, "curated_store"))


DAILY_SESSION_METRICS_SQL = f"""
SELECT DATE '1970-01-01' + floor(start_ts / 86400)::INTEGER AS session_day, count(*) AS sessions,
       count(*) FILTER (WHERE events = 1) AS single_event_sessions,
       count(*) FILTER (WHERE purchase_events > 0) AS buying_sessions,
       avg(events) AS mean_events, avg(end_ts - start_ts) AS mean_seconds
FROM ({USER_SESSIONS_SQL}) GROUP BY ALL
"""


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session counts, mean duration and depth, bounces and conversions."""
    return sessions_by_day(user_sessions(spark, data_dir))


ORDERED_FUNNEL_SQL = f"""
WITH timed AS {sql.TIMED_EVENTS},
views AS (FROM timed WHERE event_type = 'view'),
clicks AS (
    FROM timed e WHERE event_type = 'click' AND EXISTS (
        FROM views WHERE dt = e.dt AND user_id = e.user_id AND event_ts < e.event_ts)
), purchases AS (
    FROM timed e WHERE event_type = 'purchase' AND EXISTS (
        FROM clicks WHERE dt = e.dt AND user_id = e.user_id AND event_ts < e.event_ts)
)
SELECT *, buyers / nullif(viewers, 0) AS conversion
FROM (SELECT dt, (SELECT count(DISTINCT user_id) FROM views WHERE dt = day.dt) AS viewers,
             (SELECT count(DISTINCT user_id) FROM clicks WHERE dt = day.dt) AS clickers,
             (SELECT count(DISTINCT user_id) FROM purchases WHERE dt = day.dt) AS buyers
      FROM (SELECT DISTINCT dt FROM timed) AS day)
"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered view -> click -> purchase funnel."""
    return behavior.daily_funnel(load(spark, data_dir, "curated_store"))


PURCHASE_ATTRIBUTION_SQL = f"""
SELECT p.dt, p.event_id, p.user_id, p.event_ts,
       c.dt AS click_dt, c.event_id AS click_event_id, c.event_ts AS click_ts
FROM (FROM {sql.TIMED_EVENTS} WHERE event_type = 'purchase') p
LEFT JOIN (FROM {sql.TIMED_EVENTS} WHERE event_type = 'click') c
    ON c.user_id = p.user_id AND c.event_ts BETWEEN p.event_ts - 86400 AND p.event_ts
QUALIFY row_number() OVER (
    PARTITION BY p.dt, p.event_id ORDER BY c.event_ts DESC, c.dt DESC, c.event_id DESC) = 1
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last click within a 24-hour lookback window."""
    return behavior.attribute_purchases(load(spark, data_dir, "curated_store"))


EVENT_TYPE_TRANSITIONS_SQL = f"""
WITH paths AS (
    SELECT list(event_type ORDER BY event_ts, dt, event_id) AS types
    FROM {_EVENTS_IN_SESSIONS} GROUP BY user_id, session_no
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM (SELECT unnest(['start'] || types) AS from_type, unnest(types || ['end']) AS to_type
      FROM paths)
GROUP BY from_type, to_type
"""


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event type transition probabilities within sessions, including entries and exits."""
    return behavior.type_transitions(load(spark, data_dir, "curated_store"))


BURST_USERS_SQL = f"""
WITH counted AS (
    SELECT user_id, floor(event_ts)::BIGINT AS second,
           count(*) OVER (PARTITION BY user_id ORDER BY floor(event_ts)::BIGINT
                          RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS recent
    FROM {sql.TIMED_EVENTS}
)
SELECT user_id, max(recent) AS peak_events,
       first(second ORDER BY recent DESC, second) AS peak_second
FROM counted GROUP BY user_id HAVING peak_events >= 30
"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots: users with at least 30 events in a 60-second sliding window."""
    return behavior.find_bursts(load(spark, data_dir, "curated_store"))
