"""Approximate metrics from mergeable sketches. Tasks shuffle bounded-size sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import has_valid_timestamp, week_start
from daybook.operators.audience import MONTH_DAYS, WEEK_DAYS
from daybook.operators.calendar import fill_calendar, date_ordered_window
from daybook.operators.metrics import ALL_TYPES
from daybook.sources.scratch import materialize

# Distinct-count sketches have 2 ** 14 slots, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Frequency sketches are large, so partially merge them in this many tasks before the final merge.
_MERGE_TASKS = 256


def estimate_daily_users(events: DataFrame) -> DataFrame:
    """Return exact event counts and estimated distinct users per day, by type and for all types."""
    by_type = events.groupBy("dt", "event_type").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    return (
        by_type.withColumn(
            "event_type", F.explode(F.array("event_type", F.lit(ALL_TYPES)))
        )
        .groupBy("dt", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def sketch_daily_users(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``users`` per day, each at most about 16 kB."""
    return events.groupBy("dt").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def estimate_rolling_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate rolling WAU, MAU and cumulative users for each day, using only the daily sketches."""

    def estimate_users_since(frame_start: int) -> Column:
        merged = F.hll_union_agg("users").over(
            date_ordered_window().rowsBetween(frame_start, 0)
        )
        return F.hll_sketch_estimate(merged)

    return fill_calendar(daily_sketches).select(
        "dt",
        estimate_users_since(1 - WEEK_DAYS).alias("approx_wau"),
        estimate_users_since(1 - MONTH_DAYS).alias("approx_mau"),
        estimate_users_since(Window.unboundedPreceding).alias("approx_users_to_date"),
    )


def estimate_weekly_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of weeks.

    Theta sketches support intersection directly, and the join uses only one sketch per week.
    """
    sketch = F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users")
    weeks = materialize(
        events.groupBy(week_start("dt").alias("week")).agg(sketch), "week-sketches"
    )
    later_weeks_window = Window.orderBy("week").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = (
        weeks.withColumn("later", F.collect_list("week").over(later_weeks_window))
        .select(F.col("week").alias("week_a"), F.explode("later").alias("week_b"))
        .join(weeks.toDF("week_a", "users_a"), "week_a")
        .join(weeks.toDF("week_b", "users_b"), "week_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_BITS)
    )
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")), union_size
    )
    return pairs.select(
        "week_a",
        "week_b",
        union_size.alias("approx_either"),
        overlap_size.alias("approx_both"),
    )


def estimate_arrival_lag(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily percentiles of seconds from event time to arrival, within ``rank_error``."""
    lag = F.unix_micros("landed_at") / 1e6 - F.col("event_ts")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    columns = [
        F.col("lags")[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)
    ]
    return (
        events.filter(has_valid_timestamp())
        .groupBy("dt")
        .agg(F.count("*").alias("row_count"), quantiles.alias("lags"))
        .select("dt", "row_count", *columns)
    )


def estimate_heavy_users(df: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: all users with at least ``1 / k`` of the rows, none with under half that.

    A frequent-items sketch never undercounts. With 16 counters per possible heavy hitter, it
    overcounts by less than a quarter of the threshold.
    """
    num_counters = F.lit(16 * k)
    user_ids = df.select("user_id").dropna()
    # Spark fails when there are no sketches to combine.
    if user_ids.isEmpty():
        return user_ids.withColumn("approx_rows", F.lit(0).cast("long"))
    partial_sketches = user_ids.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("user_id"), num_counters
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), num_counters)
    top_users = F.call_function("approx_top_k_estimate", merged, F.lit(2 * k))
    return (
        partial_sketches.agg(top_users.alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top"), "total")
        .filter(F.col("count") * k >= F.col("total"))
        .select(F.col("item").alias("user_id"), F.col("count").alias("approx_rows"))
    )
