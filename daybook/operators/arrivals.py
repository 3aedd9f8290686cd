"""Arrival reports for valid records: late data, retries and clock skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import (
    DAY,
    SECONDS_PER_HOUR,
    day_start_epoch,
    has_valid_timestamp,
    to_utc_hour,
)
from daybook.operators.validation import valid_events
from daybook.schemas import EVENT_KEY


def completeness_by_wait(
    landed: DataFrame, wait_hours: Sequence[int] = (0, 1, 3, 6, 24, 72)
) -> DataFrame:
    """Return the share of each day's events that arrived by ``wait_hours`` after the day ended.

    An event's arrival time is that of its first valid record, so retries don't count as late data.
    """

    def count_landed_within(hours: int) -> Column:
        deadline = F.timestamp_seconds(
            day_start_epoch() + DAY + hours * SECONDS_PER_HOUR
        )
        landed_count = F.count_if(F.col("landed_at") <= deadline)
        return F.struct(
            F.lit(hours).alias("hours_waited"), landed_count.alias("landed_events")
        )

    return (
        _get_first_arrivals(landed)
        .groupBy("dt")
        .agg(
            F.array(*map(count_landed_within, wait_hours)).alias("waits"),
            F.count("*").alias("final_events"),
        )
        .select("dt", F.inline("waits"), "final_events")
        .withColumn("completeness", F.col("landed_events") / F.col("final_events"))
    )


def retries_by_hour(landed: DataFrame) -> DataFrame:
    """Count valid records per UTC arrival hour, and the share that duplicate an earlier record.

    Unlike the daily duplicate rate, this shows when the retries happened.
    """
    hour = to_utc_hour(F.unix_seconds("landed_at")).alias("landed_hour")
    record_counts = (
        valid_events(landed).groupBy(hour).agg(F.count("*").alias("records"))
    )
    event_counts = (
        _get_first_arrivals(landed).groupBy(hour).agg(F.count("*").alias("new_events"))
    )
    retries = F.col("records") - F.col("new_events")
    return (
        record_counts.join(event_counts, "landed_hour", "left")
        .fillna(0)
        .withColumns({"retries": retries, "retry_share": retries / F.col("records")})
    )


def detect_clock_skew(
    landed: DataFrame, tolerance: int = 300, min_records: int = 5
) -> DataFrame:
    """Find users whose clock is 'ahead' or 'behind', which distorts event-time ordering.

    A clock is ahead if most records arrive more than ``tolerance`` seconds before their event time.
    Late data alone doesn't imply skew, so a clock is behind only if every record is over an hour
    late and the records span multiple days. ``least_lag`` is the best offset estimate, in seconds.
    """
    lag = F.unix_seconds("landed_at") - F.floor("event_ts")
    timestamped = valid_events(landed).filter(has_valid_timestamp())
    is_ahead = 2 * F.count_if(lag < -tolerance) > F.count("*")
    is_behind = (F.min(lag) > SECONDS_PER_HOUR) & (F.min("dt") < F.max("dt"))
    per_user = timestamped.groupBy("user_id").agg(
        F.when(is_ahead, "ahead").when(is_behind, "behind").alias("clock"),
        F.count("*").alias("records"),
        F.min(lag).alias("least_lag"),
    )
    return per_user.filter(F.isnotnull("clock") & (F.col("records") >= min_records))


def _get_first_arrivals(landed: DataFrame) -> DataFrame:
    return (
        valid_events(landed)
        .groupBy(*EVENT_KEY)
        .agg(F.min("landed_at").alias("landed_at"))
    )
