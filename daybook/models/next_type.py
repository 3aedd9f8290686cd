"""Predict the probability that a user's next event is a view, click or purchase.

The model consists of two count-based tables, so training is an aggregation and prediction is a
join. One holds each type's probability given the previous event type and time gap. The other holds
per-user adjustment factors: the ratio of observed to expected counts for each type.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.frames import last_day
from daybook.functions.rules import is_event_type
from daybook.functions.times import has_valid_timestamp, to_period_index
from daybook.operators.behavior import EVENT_ORDER
from daybook.operators.lookup import matching
from daybook.operators.sessions import SESSION_GAP
from daybook.operators.timeline import find_skewed_users, with_previous
from daybook.sources.scratch import materialize

TYPES = ("view", "click", "purchase")

# Bucket boundaries, in seconds, for the gap since the previous event.
_GAP_BUCKETS = (0, 2, 300, 900, SESSION_GAP)

# Pseudocounts that shrink context probabilities toward the global rates, and user factors toward 1.
_CONTEXT_PRIOR = 10
_USER_PRIOR = {"view": 30, "click": 15, "purchase": 1.5}

_CONTEXT_COLUMNS = ["previous_type", "pause_class"]


@dataclass(frozen=True)
class NextTypeModel:
    """Context probabilities (``chance_<type>``), user factors (``tilt_<type>``) and known skewed users."""

    contexts: DataFrame
    users: DataFrame
    busy: Sequence[int] | None = None

    def predict(self, events: DataFrame, after: date) -> DataFrame:
        """Predict ``p_<type>`` for each event with ``dt`` > ``after``, given its previous event."""
        weights = {
            name: F.coalesce(f"chance_{name}", F.lit(1.0))
            * F.coalesce(f"tilt_{name}", F.lit(1.0))
            for name in TYPES
        }
        total_weight = sum(weights.values())
        probabilities = [
            (weight / total_weight).alias(f"p_{name}")
            for name, weight in weights.items()
        ]
        is_target = F.col("dt") > after
        target_df = _with_context(
            _filter_with_predecessors(events, is_target), self.busy
        ).filter(is_target)
        joined_df = _with_probabilities(target_df, self.contexts).join(
            self.users, "user_id", "left"
        )
        return joined_df.select("dt", "event_id", "event_type", *probabilities)


def train(
    events: DataFrame, skewed_users: Sequence[int] | None = None
) -> NextTypeModel:
    """Count event types by user and context, and derive both model tables from the counts."""
    type_counts = [F.count_if(is_event_type(name)).alias(name) for name in TYPES]
    grouped = _with_context(events, skewed_users).groupBy("user_id", *_CONTEXT_COLUMNS)
    counts_df = materialize(
        grouped.agg(F.count("*").alias("events"), *type_counts), "type-counts"
    )

    def estimate_probability(name: str) -> Column:
        global_window = Window.partitionBy()
        global_rate = (F.sum(name).over(global_window) + 1) / (
            F.sum("events").over(global_window) + len(TYPES)
        )
        return (F.col(name) + _CONTEXT_PRIOR * global_rate) / (
            F.col("events") + _CONTEXT_PRIOR
        )

    def estimate_user_factor(name: str) -> Column:
        expected = F.sum(F.col("events") * F.col(f"chance_{name}"))
        return (F.sum(name) + _USER_PRIOR[name]) / (expected + _USER_PRIOR[name])

    contexts = (
        counts_df.groupBy(*_CONTEXT_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("events", *TYPES)))
        .select(
            *_CONTEXT_COLUMNS,
            *(estimate_probability(name).alias(f"chance_{name}") for name in TYPES),
        )
    )
    user_factors = [estimate_user_factor(name).alias(f"tilt_{name}") for name in TYPES]
    users = (
        _with_probabilities(counts_df, contexts).groupBy("user_id").agg(*user_factors)
    )
    # Spark can split a skewed join against a materialized table, but not against an aggregate.
    return NextTypeModel(contexts, materialize(users, "user-tilts"), skewed_users)


def backtest(events: DataFrame, test_days: int = 7) -> DataFrame:
    """Hold out the last ``test_days`` days, train on the rest, and predict each held-out event."""
    cutoff = (last_day(events) or date.today()) - timedelta(test_days)
    model = train(events.filter(F.col("dt") <= cutoff), find_skewed_users(events))
    return model.predict(events, after=cutoff)


def _filter_with_predecessors(events: DataFrame, is_target: Column) -> DataFrame:
    """Return the target events plus any events that may precede them within a session."""
    time_bucket = F.col("stretch")
    join_keys = ["user_id", "stretch"]
    valid_df = events.filter(has_valid_timestamp()).select(
        "user_id", "event_type", *EVENT_ORDER
    )
    valid_df = valid_df.withColumn(
        "stretch", to_period_index(F.col("event_ts"), SESSION_GAP)
    )
    target_df = valid_df.filter(is_target)
    buckets_df = target_df.withColumn(
        "stretch", F.explode(F.array(time_bucket - 1, time_bucket))
    )
    buckets_df = materialize(buckets_df.select(*join_keys).distinct(), "stretches")
    predecessors_df = matching(
        valid_df.filter(~is_target), buckets_df, join_keys, buckets_df.count()
    )
    return target_df.unionByName(materialize(predecessors_df, "context"))


def _with_context(events: DataFrame, skewed_users: Sequence[int] | None) -> DataFrame:
    df = events.filter(has_valid_timestamp()).select(
        "user_id", "event_type", *EVENT_ORDER
    )
    df = with_previous(
        df, "before", F.struct("event_ts", "event_type"), EVENT_ORDER, skewed_users
    )
    gap = F.coalesce(F.col("event_ts") - F.col("before.event_ts"), F.lit(float("inf")))
    previous_type = F.when(gap <= SESSION_GAP, F.col("before.event_type")).otherwise(
        "start"
    )
    gap_bucket = sum((gap > seconds).cast("int") for seconds in _GAP_BUCKETS)
    return df.withColumns({"previous_type": previous_type, "pause_class": gap_bucket})


def _with_probabilities(df: DataFrame, contexts: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per event type and gap bucket is at most a few dozen rows.
    return df.join(F.broadcast(contexts), _CONTEXT_COLUMNS, "left")
