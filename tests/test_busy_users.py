"""Test that splitting skewed users' timelines across tasks does not change results."""

import pytest
from pyspark.sql import functions as F

from daybook.operators import timeline
from daybook.plans import behavior, predictions
from tests.support import assert_same_table, make_event, run_sql, values


@pytest.fixture
def split_timelines(spark, monkeypatch):
    """Force skew handling on small tables: lower the split threshold and disable AQE coalescing."""
    monkeypatch.setattr(timeline, "MIN_SPLIT_ROWS", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("split_timelines")
@pytest.mark.parametrize(
    "name", ["ordered_funnel", "purchase_attribution", "event_type_transitions"]
)
def test_split_timeline_results_match_reference_sql(spark, datasets, name):
    result_df = getattr(behavior, name)(spark, datasets["awkward"])
    assert any("timeline-pieces" in file for file in result_df.inputFiles())
    expected = run_sql(datasets["awkward"], getattr(behavior, f"{name.upper()}_SQL"))
    assert_same_table(result_df.toArrow(), expected)


def test_splitting_timelines_does_not_change_predictions(request, spark, datasets):
    unsplit_result = predictions.predict_next_event_type(
        spark, datasets["awkward"]
    ).toArrow()
    request.getfixturevalue("split_timelines")
    split_result = predictions.predict_next_event_type(
        spark, datasets["awkward"]
    ).toArrow()
    assert_same_table(split_result, unsplit_result)


@pytest.mark.usefixtures("split_timelines")
def test_forward_fills_previous_value_across_all_null_segments(frame):
    skewed_events = [
        make_event(event_id, kind="click" if event_id == 3 else "view")
        for event_id in range(400)
    ]
    events_df = frame(
        [
            *skewed_events,
            make_event(500, 2),
            make_event(501, 2, "click"),
            make_event(502, 2),
        ]
    )
    assert timeline.find_skewed_users(events_df) == [1]

    click_id = F.when(events_df.event_type == "click", events_df.event_id)
    result_df = timeline.with_previous(
        events_df, "click_id", click_id, ["event_ts", "event_id"]
    )
    expected = [(event_id, 3 if event_id > 3 else None) for event_id in range(400)]
    expected += [(500, None), (501, None), (502, 501)]
    assert values(result_df, "event_id", "click_id") == expected
