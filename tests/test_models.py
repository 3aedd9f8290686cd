"""Tests for exact models against brute-force references and for trained models on holdout days."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.frames import last_day
from daybook.models import next_type, propensity
from daybook.models.forecast import forecast_totals
from daybook.models.segments import segment_users
from daybook.models.user_states import STATES, project_states
from daybook.operators.metrics import daily_totals
from daybook.plans import predictions
from daybook.sources.dataset import load
from tests.support import day, make_event, run_sql, values

parametrize_datasets = pytest.mark.parametrize("dataset", ["sample", "awkward"])


def curated(data_dir):
    return run_sql(data_dir, "FROM curated_store").to_pandas()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@parametrize_datasets
def test_forecast_matches_least_squares(spark, datasets, dataset):
    def build_design_matrix(days):
        return np.array([[(d - day(0)).days, *np.eye(7)[d.weekday()]] for d in days])

    users_by_day = curated(datasets[dataset]).groupby("dt").user_id
    totals = users_by_day.agg(total_events="size", dau="nunique")
    actual = values(predictions.forecast_daily_metrics(spark, datasets[dataset]))
    assert [row[0] for row in actual[::2]] == [
        totals.index[-1] + timedelta(n) for n in range(1, 15)
    ]
    for forecast_day, metric, forecast in actual:
        coefficients = np.linalg.lstsq(
            build_design_matrix(totals.index), totals[metric]
        )[0]
        weekday_observed = any(
            d.weekday() == forecast_day.weekday() for d in totals.index
        )
        assert forecast == (
            pytest.approx(build_design_matrix([forecast_day])[0] @ coefficients)
            if weekday_observed
            else None
        )


def test_forecast_is_null_until_a_weekday_repeats(frame):
    totals_df = daily_totals(frame(make_event(1, on=offset) for offset in range(7)))
    assert values(forecast_totals(totals_df), "forecast") == [None] * 28


@parametrize_datasets
def test_state_projection_matches_brute_force_markov_chain(spark, datasets, dataset):
    active_days = curated(datasets[dataset]).groupby("user_id").dt.agg(set)
    latest_day = max(map(max, active_days))
    transition_counts, users_by_state = np.zeros((4, 4)), np.zeros(4)
    for days in active_days:
        date_range = (
            min(days) + timedelta(n) for n in range((latest_day - min(days)).days + 1)
        )
        days_inactive = [
            (dt - max(d for d in days if d <= dt)).days for dt in date_range
        ]
        states = np.digitize(days_inactive, [1, 7, 30])
        users_by_state[states[-1]] += 1
        for transition, count in Counter(pairwise(states)).items():
            transition_counts[transition] += count

    expected = {}
    for days_ahead in range(1, 29):
        users_by_state = users_by_state @ (
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        )
        users_by_state[0] += (
            sum((latest_day - min(days)).days < 28 for days in active_days) / 28
        )
        expected |= {
            (latest_day + timedelta(days_ahead), name): users_by_state[n]
            for n, name in enumerate(STATES)
        }
    actual = values(predictions.user_state_projection(spark, datasets[dataset]))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)


def test_state_without_observed_transitions_retains_its_users(frame):
    projected_df = project_states(frame([make_event(1, 1), make_event(2, 2)])).where(
        F.col("dt") == day(28)
    )
    expected = {"active": 4, "recent": 0, "lapsed": 0, "dormant": 0}
    assert dict(values(projected_df, "user_state", "expected_users")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("outcome", ["came_back", "purchased"])
def test_propensity_meets_auc_and_brier_thresholds_on_holdout_week(
    spark, datasets, outcome
):
    events = curated(datasets["larger"]).assign(
        bought=lambda df: df.event_type == "purchase"
    )
    cutoff = events.dt.max() - timedelta(7)
    recent_by_user = events[
        (events.dt <= cutoff) & (events.dt > cutoff - timedelta(28))
    ].groupby("user_id")
    holdout = events[events.dt > cutoff]
    query, baseline_scores, positive_events = {
        "came_back": (
            predictions.predict_user_return,
            recent_by_user.dt.nunique(),
            holdout,
        ),
        "purchased": (
            predictions.predict_user_purchase,
            recent_by_user.bought.sum(),
            holdout[holdout.bought],
        ),
    }[outcome]

    actual = (
        query(spark, datasets["larger"]).toPandas().set_index("user_id").sort_index()
    )
    assert list(actual.index) == list(baseline_scores.index)
    labels = actual[outcome]
    assert list(labels) == list(actual.index.isin(positive_events.user_id))
    assert actual.score.between(0, 1).all()
    min_auc = max(0.7, compute_roc_auc(baseline_scores, labels) - 0.02)
    assert compute_roc_auc(actual.score, labels) >= min_auc
    assert ((actual.score - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_holdout_week_does_not_leak_into_propensity_scores(spark, datasets, tmp_path):
    events_df = load(spark, datasets["sample"], "curated_store")
    in_last_week = F.col("dt") > last_day(events_df) - timedelta(7)
    modified_event_type = F.when(in_last_week, "purchase").otherwise(
        events_df.event_type
    )
    modified_df = events_df.withColumn("event_type", modified_event_type)

    def compute_scores(df, model_filename):
        backtest_df = propensity.backtest(
            df, propensity.PURCHASE, str(tmp_path / model_filename)
        )
        return dict(values(backtest_df, "user_id", "score"))

    assert compute_scores(modified_df, "changed.json") == pytest.approx(
        compute_scores(events_df, "original.json")
    )
    assert propensity.PropensityModel.load(
        spark, str(tmp_path / "original.json")
    ).weights


def test_propensity_defaults_to_one_half_without_training_examples(frame, tmp_path):
    events_df = frame([make_event(1, 1), make_event(2, 2), make_event(3, 1, on=7)])
    backtest_df = propensity.backtest(
        events_df, propensity.RETURN, str(tmp_path / "model.json")
    )
    assert values(backtest_df) == [(1, True, 0.5), (2, False, 0.5)]


def test_next_type_log_loss_beats_class_prior_baseline(spark, datasets):
    events = curated(datasets["larger"])
    cutoff = events.dt.max() - timedelta(7)
    events = events[(events.event_ts > 0) & (events.event_ts < 4e9)]
    actual = predictions.predict_next_event_type(spark, datasets["larger"]).toPandas()
    columns = ["dt", "event_id", "event_type"]
    assert sorted(actual[columns].values.tolist()) == sorted(
        events[events.dt > cutoff][columns].values.tolist()
    )
    probabilities = actual.filter(like="p_")
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )

    true_class_probabilities = [
        row[f"p_{row['event_type']}"] for row in actual.to_dict("records")
    ]
    class_priors = events[events.dt <= cutoff].event_type.value_counts(normalize=True)
    assert (
        -np.log(true_class_probabilities).mean()
        <= 0.97 * -np.log(actual.event_type.map(class_priors)).mean()
    )


def test_next_type_does_not_leak_target_or_future_events(frame):
    event_types = ["view", "click", "purchase"]
    history = [make_event(n, kind=event_types[n % 3], at=10 * n) for n in range(30)]
    # This event's partition date precedes the cutoff, but its timestamp follows the holdout events.
    history.append(make_event(99, at=9 * 86400 + 30))

    def predict_second_event(*later_types):
        holdout = [
            make_event(n, kind=t, on=9, at=10 * n)
            for n, t in enumerate(["view", *later_types])
        ]
        predictions_df = next_type.backtest(frame(history + holdout)).where(
            "event_id = 1"
        )
        return values(predictions_df, "p_view", "p_click", "p_purchase")[0]

    probabilities = predict_second_event("click", "purchase")
    assert max(probabilities) == probabilities[1]
    assert predict_second_event("view", "view") == pytest.approx(probabilities)


def test_next_type_uses_previous_event_across_midnight(frame):
    event_types = ["view", "click", "purchase"]
    history = [make_event(n, kind=event_types[n % 3], at=10 * n) for n in range(30)]
    recent_events = [
        make_event(1, kind="click", on=8, at=86395),
        make_event(2, on=9, at=5),
    ]
    predictions_df = next_type.train(frame(history)).predict(
        frame(recent_events), after=day(8)
    )
    (probabilities,) = values(predictions_df, "p_view", "p_click", "p_purchase")
    assert max(probabilities) == probabilities[2]


def test_segmentation_converges_to_compact_clusters(spark, datasets):
    actual = (
        predictions.user_segments(spark, datasets["larger"])
        .toPandas()
        .set_index("user_id")
    )
    events_by_user = curated(datasets["larger"]).groupby("user_id")
    shares = events_by_user.event_type.value_counts(normalize=True).unstack(
        fill_value=0
    )
    profiles = pd.concat(
        [
            events_by_user.size(),
            events_by_user.dt.nunique(),
            shares.click,
            shares.purchase,
        ],
        axis=1,
    )
    actual = actual.sort_index()
    assert list(actual.index) == list(profiles.index)
    assert np.allclose(actual.drop(columns="segment"), profiles)

    features = np.column_stack(
        [np.log1p(profiles.values[:, :2]), profiles.values[:, 2:]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[actual.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert ((features - centroids[actual.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_identical_users_share_one_segment(frame):
    assert (
        values(segment_users(frame(make_event(n, n) for n in range(7))), "segment")
        == [0] * 7
    )
