"""A Markov chain that projects how many users will be active, recent, lapsed and dormant."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.frames import last_day, create_small_df
from daybook.operators.audience import visits
from daybook.schemas import DATE, DOUBLE, STRING, schema

# Minimum number of inactive days for each state.
STATES = {"active": 0, "recent": 1, "lapsed": 7, "dormant": 30}

# Trailing window, in days, used to estimate the average daily inflow of new users.
INFLOW_DAYS = 28

PROJECTION = schema(dt=DATE, user_state=STRING, expected_users=DOUBLE)


def project_states(events: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast users per state for each of the ``horizon`` days after the last event date.

    Spark aggregates the daily state transitions, so the driver only handles a 4x4 matrix.
    """
    as_of_date = last_day(events)
    if as_of_date is None:
        return create_small_df(events.sparkSession, [], PROJECTION)
    transitions, state_counts, inflow = (
        np.zeros((len(STATES),) * 2),
        np.zeros(len(STATES)),
        0.0,
    )
    for row in _count_state_days(events, F.lit(as_of_date)).collect():
        inflow += row.newcomers / INFLOW_DAYS
        if row.next_state is None:
            state_counts[row.state] = row.users
        else:
            transitions[row.state, row.next_state] = row.users

    # Treat states with no observed transitions as absorbing.
    transitions += np.diag(transitions.sum(axis=1) == 0)
    transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
    rows = []
    for step in range(1, horizon + 1):
        state_counts = state_counts @ transition_probs
        state_counts[0] += inflow
        rows += [
            {
                "dt": as_of_date + timedelta(step),
                "user_state": state,
                "expected_users": expected,
            }
            for state, expected in zip(STATES, state_counts.tolist(), strict=True)
        ]
    return create_small_df(events.sparkSession, rows, PROJECTION)


def _count_state_days(events: DataFrame, as_of_date: Column) -> DataFrame:
    """Count user-days by ``state`` and ``next_state``, which is null on ``as_of_date``.

    The transitions between two visits depend only on the gap length, so gaps are aggregated by
    length first and only the aggregated rows are exploded into days.
    """
    days_ago = F.datediff(as_of_date, "dt")
    gaps = visits(events).groupBy(
        F.coalesce(F.col("days_until") - 1, days_ago).alias("idle_days"),
        F.isnotnull("days_until").alias("came_back"),
    )
    gap_counts = gaps.agg(
        F.count("*").alias("users"),
        F.count_if(F.isnull("days_since") & (days_ago < INFLOW_DAYS)).alias(
            "newcomers"
        ),
    )
    idle = F.col("idle")
    next_state = F.when(idle < F.col("idle_days"), _to_state_index(idle + 1)).when(
        F.col("came_back"), 0
    )
    return (
        gap_counts.withColumn("idle", F.explode(F.sequence(F.lit(0), "idle_days")))
        .groupBy(_to_state_index(idle).alias("state"), next_state.alias("next_state"))
        .agg(
            F.sum("users").alias("users"),
            F.sum(F.when(idle == 0, F.col("newcomers")).otherwise(0)).alias(
                "newcomers"
            ),
        )
    )


def _to_state_index(idle_days: Column) -> Column:
    return (
        sum((idle_days >= threshold).cast("int") for threshold in STATES.values()) - 1
    )
