"""Exact event and user counts by day, type, hour and period."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import create_dates_df
from daybook.functions.rules import is_event_type
from daybook.functions.times import (
    format_day,
    has_valid_timestamp,
    to_utc_hour,
    week_start,
)
from daybook.operators.calendar import fill_calendar
from daybook.schemas import DAILY_METRICS_SCHEMA, EVENTS_BY_TYPE_SCHEMA

# Sentinel event_type for rows that aggregate across all types.
ALL_TYPES = "*"


def daily_totals(events: DataFrame) -> DataFrame:
    """Count events (``total_events``) and distinct users (``dau``) for each day with events."""
    return events.groupBy("dt").agg(
        F.count("*").alias("total_events"), F.count_distinct("user_id").alias("dau")
    )


def zero_fill_days(counts: DataFrame, days: Collection[date]) -> DataFrame:
    """Return one row of daily ``counts`` for each of ``days``, filling missing days with zeros."""
    return (
        create_dates_df(counts.sparkSession, days).join(counts, "dt", "left").fillna(0)
    )


def as_daily_metrics(totals: DataFrame) -> DataFrame:
    """Convert daily totals to the schema of the published table."""
    return totals.withColumn("event_date", format_day()).select(
        *DAILY_METRICS_SCHEMA.names
    )


def zero_filled_daily_totals(events: DataFrame) -> DataFrame:
    """Return totals for every day in the events' date range, with zeros on days without events."""
    return fill_calendar(daily_totals(events)).fillna(0)


def unpivot_totals(totals: DataFrame) -> DataFrame:
    """Unpivot daily totals to one ``metric_value`` row per day and ``metric``."""
    return totals.unpivot("dt", ["total_events", "dau"], "metric", "metric_value")


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events per day and type in the published table's schema. Zero counts are omitted."""
    counts = events.groupBy("dt", "event_type").agg(F.count("*").alias("events"))
    return counts.withColumn("event_date", format_day()).select(
        *EVENTS_BY_TYPE_SCHEMA.names
    )


def unpivot_metrics_tables(
    totals: DataFrame, type_counts: DataFrame, value_col: str
) -> DataFrame:
    """Unpivot both metrics tables to one row per day and ``figure``, with values in ``value_col``."""
    per_type = type_counts.select(
        "dt", F.concat("event_type", F.lit("_events")), "events"
    )
    return unpivot_totals(totals).union(per_type).toDF("dt", "figure", value_col)


def join_status_and_metrics(
    runs: DataFrame, totals: DataFrame, type_counts: DataFrame
) -> DataFrame:
    """Join each day's run ``status`` with its totals and its type counts pivoted to columns."""
    type_filters = {
        f"{name}_events": is_event_type(name) for name in ("view", "click", "purchase")
    }
    counts = [
        F.sum(F.when(condition, F.col("events"))).alias(name)
        for name, condition in type_filters.items()
    ]
    return (
        runs.select("dt", "status")
        .join(totals, "dt")
        .join(type_counts.groupBy("dt").agg(*counts), "dt", "left")
        .select("event_date", "status", "total_events", "dau", *type_filters)
        .fillna(0)
    )


def rank_types(type_counts: DataFrame) -> DataFrame:
    """Rank each day's types by volume, largest first; tied types share a rank."""
    by_volume = Window.partitionBy("dt").orderBy(F.desc("events"))
    return type_counts.withColumn("type_rank", F.rank().over(by_volume))


def traffic_by_hour(events: DataFrame) -> DataFrame:
    """Count events, distinct users and purchases per UTC hour of event time."""
    return (
        events.filter(has_valid_timestamp())
        .groupBy(to_utc_hour(F.col("event_ts")).alias("hour_start"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(is_event_type("purchase")).alias("purchase_events"),
        )
    )


def roll_up_periods(events: DataFrame) -> DataFrame:
    """Count events and distinct users per week, per month and overall, by type and for all types.

    Events are pre-aggregated by user, type and week, then repartitioned by user. Each user's few
    rows can then be expanded to the six grouping sets and deduplicated without another shuffle.
    """
    weekly = events.groupBy(
        week_start("dt").alias("week"),
        F.trunc("dt", "month").alias("month"),
        "event_type",
        "user_id",
    ).agg(F.count("*").alias("events"), F.min("dt").alias("first_day"))
    periods = (
        weekly.repartition("user_id")
        .selectExpr(
            "*", "stack(3, 'week', week, 'month', month, 'all', NULL) AS (grain, start)"
        )
        .withColumn("event_type", F.explode(F.array("event_type", F.lit(ALL_TYPES))))
        .groupBy("grain", "start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.min("first_day").alias("first_day"),
        )
    )
    start = F.coalesce("start", F.min("first_day").over(Window.partitionBy("grain")))
    return periods.select(
        "grain", start.alias("period_start"), "event_type", "events", "users"
    )


def flag_anomalous_days(totals: DataFrame, factor: float = 2) -> DataFrame:
    """Flag spikes and drops in the output of :func:`zero_filled_daily_totals`.

    The baseline is the median of the same weekday over the previous three weeks. A value above
    ``baseline * factor`` is a spike, and one below ``baseline / factor`` is a drop.
    """
    same_weekday = Window.partitionBy("metric", F.weekday("dt")).orderBy("dt")
    history = F.sort_array(
        F.collect_list("metric_value").over(same_weekday.rowsBetween(-3, -1))
    )
    value = F.col("metric_value")
    baseline = F.col("baseline")
    alert = F.when(factor * value < baseline, "drop").when(
        value > factor * baseline, "spike"
    )
    return (
        unpivot_totals(totals)
        .withColumn("baseline", F.when(F.size(history) == 3, F.get(history, 1)))
        .withColumns(
            {"ratio": F.try_divide(value, baseline), "alert": alert.otherwise("none")}
        )
    )
