"""User activity metrics. A user is active on the ``dt`` of each of their events.

Every report first aggregates events to one row per user and day, week or month. This bounds each
per-user window partition by the number of periods, regardless of the user's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_event_type
from daybook.functions.times import has_valid_timestamp, week_start
from daybook.operators.calendar import fill_calendar, date_ordered_window

WEEK_DAYS = 7
MONTH_DAYS = 30


def user_days(events: DataFrame) -> DataFrame:
    """Return total and per-type event counts and first/last valid timestamps per user and day."""
    valid_ts = F.when(has_valid_timestamp(), F.col("event_ts"))
    return events.groupBy("dt", "user_id").agg(
        F.count("*").alias("total_events"),
        F.count_if(is_event_type("view")).alias("view_events"),
        F.count_if(is_event_type("click")).alias("click_events"),
        F.count_if(is_event_type("purchase")).alias("purchase_events"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )


def user_totals(events: DataFrame) -> DataFrame:
    """Return each user's first and last active dates, active day count and event counts."""
    return events.groupBy("user_id").agg(
        F.min("dt").alias("first_day"),
        F.max("dt").alias("last_day"),
        F.count_distinct("dt").alias("active_days"),
        F.count("*").alias("total_events"),
        F.count_if(is_event_type("click")).alias("click_events"),
        F.count_if(is_event_type("purchase")).alias("purchase_events"),
    )


def visits(events: DataFrame) -> DataFrame:
    """Return each user's active days with the gaps to the previous and next one (null if none)."""
    user_window = Window.partitionBy("user_id").orderBy("dt")
    return (
        events.select("dt", "user_id")
        .distinct()
        .withColumn("days_since", F.datediff("dt", F.lag("dt").over(user_window)))
        .withColumn("days_until", F.datediff(F.lead("dt").over(user_window), "dt"))
    )


def rolling_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active users and ``stickiness`` (DAU / MAU).

    A visit counts only until the user's next visit, so each user is counted once per date.
    Aggregated counts are exploded over the window instead of per-user rows.
    """
    duration = F.least("days_until", F.lit(MONTH_DAYS)).alias("lasts")
    visit_counts = (
        visits(events).groupBy("dt", duration).agg(F.count("*").alias("users"))
    )
    exploded = (
        visit_counts.withColumn("last_day", F.max("dt").over(Window.partitionBy()))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .withColumn("dt", F.date_add("dt", "age"))
        .filter(F.col("dt") <= F.col("last_day"))
    )

    def count_active(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("users")))

    series = exploded.groupBy("dt").agg(
        count_active(1).alias("dau"),
        count_active(WEEK_DAYS).alias("wau"),
        count_active(MONTH_DAYS).alias("mau"),
    )
    return (
        fill_calendar(series)
        .fillna(0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned users per day."""
    series = (
        visits(events)
        .groupBy("dt")
        .agg(
            F.count("*").alias("dau"),
            F.count_if(F.isnull("days_since")).alias("new_users"),
            F.count_if(F.col("days_since") == 1).alias("retained_users"),
            F.count_if(F.col("days_since") > 1).alias("returning_users"),
        )
    )
    churned_users = F.lag("dau", default=0).over(date_ordered_window()) - F.col(
        "retained_users"
    )
    cumulative_users = F.sum("new_users").over(date_ordered_window())
    filled = fill_calendar(series).fillna(0)
    return filled.withColumns(
        {"lost_users": churned_users, "users_to_date": cumulative_users}
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = events.select("user_id", week_start("dt").alias("week")).distinct()
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
            "users_by_week"
        ),
        F.max(F.max("week")).over(Window.partitionBy()).alias("last_week"),
    )
    max_week_offset = (F.datediff("last_week", "cohort_week") / WEEK_DAYS).cast("int")
    week = F.date_add("cohort_week", F.col("week_offset") * WEEK_DAYS)
    return (
        cohorts.withColumn(
            "week_offset", F.explode(F.sequence(F.lit(0), max_week_offset))
        )
        .select(
            "cohort_week",
            "week_offset",
            F.try_element_at("users_by_week", "cohort_week").alias("cohort_size"),
            F.zeroifnull(F.try_element_at("users_by_week", week)).alias("active_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def top_users(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most active users and their event share, breaking ties by lowest id.

    Spark applies the rank limit in each task before the shuffle, so no task processes a whole day.
    """
    per_user = _events_per_user_day(events)
    rank_window = Window.partitionBy("dt").orderBy(F.desc("events"), "user_id")
    ranked = per_user.withColumn("user_rank", F.row_number().over(rank_window))
    day_totals = per_user.groupBy("dt").agg(F.sum("events").alias("day_events"))
    share = F.col("events") / F.col("day_events")
    return (
        ranked.filter(F.col("user_rank") <= top_n)
        .join(day_totals, "dt")
        .select("dt", "user_rank", "user_id", "events", share.alias("event_share"))
    )


def activity_histogram(events: DataFrame) -> DataFrame:
    """Count users by day and event count. A day with N events yields fewer than sqrt(2N) rows."""
    return (
        _events_per_user_day(events)
        .groupBy("dt", "events")
        .agg(F.count("*").alias("users"))
    )


def activity_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of events per active user from daily histograms."""
    day_window = Window.partitionBy("dt")
    cumulative = activity_histogram(events).withColumns(
        {
            "reached": F.sum("users").over(day_window.orderBy("events")),
            "dau": F.sum("users").over(day_window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        meets_rank = F.col("reached") * 100 >= F.col("dau") * percentile
        return F.min(F.when(meets_rank, F.col("events"))).alias(f"p{percentile}")

    return cumulative.groupBy("dt", "dau").agg(
        (F.sum(F.col("events") * F.col("users")) / F.col("dau")).alias("mean_events"),
        *map(compute_percentile, percentiles),
        F.max("events").alias("max_events"),
    )


def monthly_frequency(events: DataFrame) -> DataFrame:
    """Count users and buyers by month and number of active days.

    Each user's active days are encoded as a bitmask to avoid the shuffle of a distinct count.
    """
    user_months = events.groupBy(
        F.trunc("dt", "month").alias("month_start"), "user_id"
    ).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, dayofmonth(dt))"))).alias(
            "active_days"
        ),
        F.bool_or(is_event_type("purchase")).alias("bought"),
    )
    return user_months.groupBy("month_start", "active_days").agg(
        F.count("*").alias("users"), F.count_if("bought").alias("buyers")
    )


def _events_per_user_day(events: DataFrame) -> DataFrame:
    return events.groupBy("dt", "user_id").agg(F.count("*").alias("events"))
