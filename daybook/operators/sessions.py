"""Sessionize each user's events by inactivity gap.

Events are pre-aggregated into fragments, one per user and gap-sized time bucket. Only fragments
are sorted per user, and a 30-minute gap yields at most 48 of them per user per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_event_type
from daybook.functions.times import has_valid_timestamp, to_period_index, to_utc_date

# A session ends after more than this many seconds of inactivity.
SESSION_GAP = 1800

_SPAN_COLUMNS = ("user_id", "start_ts", "end_ts")


def build_session_fragments(
    events: DataFrame, *extra_counts: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate events into one span per user and time bucket, with ``events`` and ``extra_counts``.

    Buckets are ``gap`` seconds long, so a span never crosses a session boundary.
    """
    time_bucket = to_period_index(F.col("event_ts"), gap).alias("stretch")
    spans = events.groupBy("user_id", time_bucket).agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count("*").alias("events"),
        *extra_counts,
    )
    return spans.drop("stretch")


def merge_spans(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each user's spans that overlap or lie within ``gap``, summing their other columns."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    max_prior_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("start_ts") - max_prior_end > gap, F.lit(True))
    sums = [
        F.sum(name).alias(name) for name in spans.columns if name not in _SPAN_COLUMNS
    ]
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *sums
        )
    )


def sessionize(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, numbered from 1 for each user. Sessions may cross days."""
    purchases = F.count_if(is_event_type("purchase")).alias("purchase_events")
    return merge_spans(
        build_session_fragments(
            events.filter(has_valid_timestamp()), purchases, gap=gap
        ),
        gap,
    )


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Summarize session count, depth, duration, bounces and conversions by UTC start date."""
    return sessions.groupBy(to_utc_date(F.col("start_ts")).alias("session_day")).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("events") == 1).alias("single_event_sessions"),
        F.count_if(F.col("purchase_events") > 0).alias("buying_sessions"),
        F.avg("events").alias("mean_events"),
        F.avg(F.col("end_ts") - F.col("start_ts")).alias("mean_seconds"),
    )
