"""Deduplication: one row per event, chosen so that every re-run agrees.

The survivor is the minimum of an aggregate, which each task takes before the shuffle. An id that
floods a day therefore costs one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import EVENT_TYPES, is_valid
from daybook.functions.times import format_day
from daybook.operators.validation import valid_events
from daybook.schemas import EVENT_SCHEMA, EVENT_KEY

# Of an event's copies the lowest in this order survives; NaN is the highest time.
DEDUP_ORDER = ("event_ts", "user_id", "event_type")

# Grouping sorts by these keys, and with the id in front the first one nearly always decides.
DEDUP_KEY = ["event_id", "dt"]


def dedup_sort_key(*tie_breakers: str) -> Column:
    """A struct that orders the copies of an event. In a tie breaker null is highest."""
    ties = (
        part
        for name in tie_breakers
        for part in (F.isnull(name).alias(f"no {name}"), name)
    )
    return F.struct(*DEDUP_ORDER, *ties)


def sort_key_fields(rank: str, *tie_breakers: str) -> list[str]:
    """The event's columns inside a :func:`copy_rank` struct of this name."""
    return [f"{rank}.{name}" for name in (*DEDUP_ORDER, *tie_breakers)]


def with_event_date(rows: DataFrame) -> DataFrame:
    """Add ``event_date``. In a valid record it is ``dt`` as text, so no shuffle carries it."""
    return rows.withColumn("event_date", format_day())


def deduplicate_events(valid: DataFrame, *tie_breakers: str) -> DataFrame:
    """The earliest copy of each valid event, with the columns that break remaining ties."""
    earliest = valid.groupBy(*DEDUP_KEY).agg(
        F.min(dedup_sort_key(*tie_breakers)).alias("kept")
    )
    events = with_event_date(earliest.select(*EVENT_KEY, "kept.*"))
    return events.select(*EVENT_SCHEMA.names, *tie_breakers)


def curate(raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Validate, then deduplicate, so that an invalid copy never displaces a valid one."""
    return deduplicate_events(valid_events(raw, allowed_types))


def deduplicate_with_counts(
    raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES, *tie_breakers: str
) -> DataFrame:
    """The events that :func:`curate` keeps with their number of ``copies``, and the rest counted.

    A day's rejected records collapse into one row with a null ``event_id``, so that one pass
    over the raw data yields both the curated events and the audit figures.
    """
    valid = is_valid(allowed_types)
    copies = raw.select(
        "dt",
        F.when(valid, F.col("event_id")).alias("event_id"),
        F.when(valid, dedup_sort_key(*tie_breakers)).alias("copy"),
    )
    return (
        copies.groupBy(*DEDUP_KEY)
        .agg(F.min("copy").alias("kept"), F.count("*").alias("copies"))
        .select(*EVENT_KEY, *sort_key_fields("kept", *tie_breakers), "copies")
    )


def select_deduplicated_events(tally: DataFrame) -> DataFrame:
    """The events of :func:`tally_copies`, without its counts."""
    return tally.filter(F.isnotnull("event_id")).drop("copies")


def compute_ingest_stats(tally: DataFrame) -> DataFrame:
    """Per day of :func:`tally_copies`: records read, valid and kept, and the duplicate rate."""
    counts = tally.groupBy("dt").agg(
        F.sum("copies").alias("raw"),
        F.sum(F.when(F.isnotnull("event_id"), F.col("copies")).otherwise(0)).alias(
            "valid"
        ),
        F.count("event_id").alias("dedup"),
    )
    removed = F.col("valid") - F.col("dedup")
    rate = F.coalesce(F.try_divide(removed, "valid"), F.lit(0.0))
    return counts.withColumns({"dup_removed": removed, "dup_rate": rate})


def daily_totals_from_counts(tally: DataFrame) -> DataFrame:
    """Per day of :func:`tally_copies`: ``total_events`` and ``dau``, zero if all was rejected."""
    return tally.groupBy("dt").agg(
        F.count("user_id").alias("total_events"),
        F.count_distinct("user_id").alias("dau"),
    )


def with_ingested_at(events: DataFrame) -> DataFrame:
    """Add ``ingested_at``, the processing time of the write."""
    return events.withColumn("ingested_at", F.current_timestamp())


def describe_duplicates(raw: DataFrame) -> DataFrame:
    """Per event with several valid copies: how they differ, and whether that affects metrics.

    Each level is a plain aggregate of the one before, so a hot id is never gathered in one task.
    """
    type_bit = F.lit(0)
    for position, event_type in enumerate(EVENT_TYPES):
        type_bit = F.when(F.col("event_type") == event_type, 1 << position).otherwise(
            type_bit
        )
    per_time = (
        valid_events(raw)
        .groupBy(*EVENT_KEY, "user_id", "event_ts")
        .agg(F.count("*").alias("copies"), F.bit_or(type_bit).alias("types"))
    )
    per_event = per_time.groupBy(*EVENT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.bit_count("types")).alias("variants"),
        F.count_distinct("user_id").alias("users"),
        F.bit_count(F.bit_or("types")).cast("long").alias("event_types"),
    )
    conflicting = (F.col("users") > 1) | (F.col("event_types") > 1)
    return per_event.filter(F.col("copies") > 1).withColumn("conflicting", conflicting)


def bound_active_users(raw: DataFrame) -> DataFrame:
    """Per day: ``dau``, and the bounds within which it lies whichever copies were kept instead.

    An event is disputed if its copies name different users. ``certain_users`` have an event that
    is not, while ``possible_users`` are all who sent any valid copy.
    """
    valid = valid_events(raw)
    per_event = valid.groupBy(*DEDUP_KEY).agg(
        F.min(dedup_sort_key())["user_id"].alias("user_id"),
        (F.min("user_id") < F.max("user_id")).alias("disputed"),
    )
    per_user = per_event.groupBy("dt", "user_id").agg(
        F.count_if("disputed").alias("disputed_events"),
        F.bool_and("disputed").alias("in_doubt"),
    )
    kept = per_user.groupBy("dt").agg(
        F.sum("disputed_events").alias("disputed_events"),
        F.count_if(~F.col("in_doubt")).alias("certain_users"),
        F.count("*").alias("dau"),
    )
    senders = valid.groupBy("dt").agg(
        F.count_distinct("user_id").alias("possible_users")
    )
    return kept.join(senders, "dt")


def deduplicate_across_days(curated: DataFrame) -> DataFrame:
    """Drop events that a user sent again on a later day, and say how often and until when."""
    per_event = curated.groupBy("event_id", "user_id").agg(
        F.min(F.struct("dt", "event_type", "event_ts")).alias("first"),
        F.count("*").alias("copies"),
        F.max("dt").alias("last_dt"),
    )
    events = with_event_date(per_event.select("*", "first.*"))
    return events.select(*EVENT_SCHEMA.names, "copies", "last_dt")
