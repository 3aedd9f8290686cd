"""Tests for tables derived from curated partitions and the scores computed from them."""

from unittest.mock import Mock

import pytest

from daybook import DerivedTables, Lake, MissingInputError, derive_days
from daybook.jobs import derive, score
from daybook.jobs.user_summary import UserSummary
from daybook.models.propensity import RETURN
from daybook.operators.audience import user_days
from daybook.operators.bloom import probe_bloom_filter
from daybook.operators.sketches import estimate_rolling_users
from daybook.sources.days import DayView
from daybook.sources.files import HadoopFileSystem
from tests.support import day, make_event, values

DAYS = [day(0), day(1)]


def get_statuses(records):
    return [records[day]["status"] for day in sorted(records)]


def test_user_summary_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, frame, monkeypatch
):
    events = [make_event(1), make_event(2, kind="purchase"), make_event(1, on=1)]
    events += [make_event(1, 2, on=2), make_event(2, on=2)]
    activity = DayView(user_days(frame(events)), "activity")
    summary = UserSummary(spark, str(tmp_path / "users"))
    assert summary.upsert(activity, [day(2), day(9)]) == {day(2)}

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HadoopFileSystem, "publish_text")
        summary.upsert(activity, [day(0)])

    assert summary.upsert(activity, map(day, range(3))) == {day(0), day(1)}
    assert summary.upsert(activity, [day(1)]) == set()
    assert values(summary.read()) == [
        (1, day(0), day(2), 3, 4, 1),
        (2, day(2), day(2), 1, 1, 0),
    ]


@pytest.mark.parametrize("versioned", [False, True])
def test_derived_tables_reflect_new_and_restated_partitions(
    spark, tmp_path, frame, versioned
):
    lake = Lake.at(spark, str(tmp_path), versioned=versioned)
    tables = DerivedTables(lake)
    lake.curated.overwrite(
        frame([make_event(1, 7), make_event(2, 8), make_event(1, 7, on=1)]), DAYS
    )
    derive_days(lake, [day(0)])
    assert get_statuses(derive_days(lake, DAYS)) == ["skipped", "success"]
    assert values(tables.user_summary.read(), "user_id", "active_days") == [
        (7, 2),
        (8, 1),
    ]

    lake.curated.overwrite(frame([make_event(3, 9, "purchase")]), [day(0)])
    assert get_statuses(derive_days(lake, DAYS)) == ["success", "skipped"]
    assert values(tables.user_summary.read()) == [
        (7, day(1), day(1), 1, 1, 0),
        (9, day(0), day(0), 1, 1, 1),
    ]
    assert values(
        estimate_rolling_users(tables.user_sketches.read()), "approx_wau"
    ) == [1, 2]
    probed_df = probe_bloom_filter(
        tables.key_filter.read(), frame([make_event(1), make_event(3)])
    )
    assert values(probed_df, "event_id", "maybe_stored") == [(1, False), (3, True)]


def test_derive_retry_after_summary_upsert_does_not_double_count(
    lake, frame, monkeypatch
):
    lake.curated.overwrite(frame([make_event(1)]), DAYS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop"):
        patch.setattr(derive, "write_key_filter", Mock(side_effect=OSError("stop")))
        derive_days(lake, DAYS)
    assert get_statuses(derive_days(lake, DAYS)) == ["success", "success"]
    assert values(DerivedTables(lake).user_summary.read(), "total_events") == [1]


def test_scoring_reuses_model_unless_trained_on_future_data(lake, frame, tmp_path):
    def list_saved_models():
        return sorted(
            path.stem for path in (tmp_path / "models" / RETURN.name).glob("*.json")
        )

    days = [day(0), day(1), day(2)]
    lake.curated.overwrite(
        frame([make_event(1, 7), make_event(1, 8, on=1), make_event(1, 9, on=2)]), days
    )
    with pytest.raises(MissingInputError):
        score.score_days(lake, RETURN, days)
    derive_days(lake, days)

    score.score_days(lake, RETURN, [day(1)])
    scores_df = score.score_days(lake, RETURN, [day(2)]).read()
    assert list_saved_models() == [str(day(1))]
    assert values(scores_df.groupBy("dt").count()) == [(day(1), 2), (day(2), 3)]
    assert all(0 < probability < 1 for probability in values(scores_df, "score"))

    score.score_days(lake, RETURN, [day(0)])
    score.score_days(lake, RETURN, [day(2)], retrain=True)
    assert list_saved_models() == list(map(str, days))
