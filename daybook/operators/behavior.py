"""User event sequence analysis. Events without a valid timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_event_type
from daybook.functions.times import (
    DAY,
    SECONDS_PER_HOUR,
    has_valid_timestamp,
    to_period_index,
)
from daybook.operators.sessions import SESSION_GAP
from daybook.operators.timeline import with_previous

# Sort key that uniquely orders a user's curated events.
EVENT_ORDER = ("event_ts", "dt", "event_id")


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count users per day who viewed, clicked and purchased, in strict order within that day."""
    steps = events.filter(has_valid_timestamp()).select(
        "dt", "user_id", "event_type", "event_ts"
    )
    # 'click' sorts before 'view', so a click never matches a view with the same timestamp.
    view_day = F.when(is_event_type("view"), F.col("dt"))
    steps = with_previous(steps, "view_day", view_day, ["dt", "event_ts", "event_type"])
    is_click_after_view = is_event_type("click") & (F.col("view_day") == F.col("dt"))
    user_funnels = steps.groupBy("dt", "user_id").agg(
        F.bool_or(is_event_type("view")).alias("viewed"),
        F.min(F.when(is_click_after_view, F.col("event_ts"))).alias("first_click"),
        F.max(F.when(is_event_type("purchase"), F.col("event_ts"))).alias(
            "last_purchase"
        ),
    )
    counts = user_funnels.groupBy("dt").agg(
        F.count_if("viewed").alias("viewers"),
        F.count("first_click").alias("clickers"),
        F.count_if(F.col("last_purchase") > F.col("first_click")).alias("buyers"),
    )
    return counts.withColumn("conversion", F.try_divide("buyers", "viewers"))


def attribute_purchases(events: DataFrame, lookback: int = DAY) -> DataFrame:
    """Attribute each purchase to the user's last click within ``lookback`` seconds, if any."""
    steps = events.filter(
        has_valid_timestamp() & (is_event_type("click") | is_event_type("purchase"))
    ).select(
        "dt",
        "event_id",
        "user_id",
        "event_ts",
        is_event_type("purchase").alias("is_purchase"),
    )
    click = F.when(~F.col("is_purchase"), F.struct(*EVENT_ORDER))
    steps = with_previous(
        steps, "click", click, ["event_ts", "is_purchase", "dt", "event_id"]
    )
    last_click = F.when(
        F.col("click.event_ts") >= F.col("event_ts") - lookback, F.col("click")
    )
    return steps.filter("is_purchase").select(
        "dt",
        "event_id",
        "user_id",
        "event_ts",
        last_click["dt"].alias("click_dt"),
        last_click["event_id"].alias("click_event_id"),
        last_click["event_ts"].alias("click_ts"),
    )


def type_transitions(events: DataFrame, session_gap: int = SESSION_GAP) -> DataFrame:
    """Count event type transitions within sessions, including 'start' and 'end' states."""
    steps = events.filter(has_valid_timestamp()).select(
        "user_id", "event_type", *EVENT_ORDER
    )
    steps = with_previous(
        steps, "before", F.struct("event_ts", "event_type"), EVENT_ORDER
    )
    in_session = F.col("event_ts") - F.col("before.event_ts") <= session_gap
    previous_type = F.when(in_session, F.col("before.event_type")).alias(
        "previous_type"
    )
    pair_counts = steps.groupBy(previous_type, "event_type").count()
    # Count every event as a session end, then subtract those followed by another in the session.
    deltas = pair_counts.selectExpr("""stack(3,
            coalesce(previous_type, 'start'), event_type, count,
            event_type, 'end', count,
            previous_type, 'end', -count
        ) AS (from_type, to_type, change)""")
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        deltas.groupBy("from_type", "to_type")
        .agg(F.sum("change").alias("transitions"))
        .filter(F.col("transitions") > 0)
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def find_bursts(
    events: DataFrame, min_events: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Find users with at least ``min_events`` within ``window_seconds``, and their earliest peak.

    Events are counted per user and second, and the sliding sum is partitioned by time bucket.
    The end of each bucket is replicated into the next to cover windows that cross the boundary.
    """
    bucket_size = max(SECONDS_PER_HOUR, window_seconds)
    second = F.col("second")
    timestamped = events.filter(has_valid_timestamp())
    per_second = timestamped.groupBy(
        "user_id", F.floor("event_ts").alias("second")
    ).count()
    source_bucket = to_period_index(second, bucket_size)
    buckets = F.explode(
        F.sequence(
            source_bucket, to_period_index(second + window_seconds - 1, bucket_size)
        )
    )
    window = (
        Window.partitionBy("user_id", "stretch")
        .orderBy(second)
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        per_second.withColumn("stretch", buckets)
        .withColumn("recent", F.sum("count").over(window))
        .filter((F.col("stretch") == source_bucket) & (F.col("recent") >= min_events))
        .groupBy("user_id")
        .agg(
            F.max("recent").alias("peak_events"),
            F.min_by(second, F.struct(-F.col("recent"), second)).alias("peak_second"),
        )
    )
