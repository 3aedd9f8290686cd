"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from daybook.plans import catalog
from tests.support import values

QUERIES = catalog()

# Maximum number of shuffles for each query that runs as a single lazy plan.
SHUFFLE_BUDGET = {
    "valid_events": 0,
    "curated_events": 1,
    "ingest_quality": 2,
    "rule_failure_counts": 1,
    "json_schema_drift": 1,
    "day_completeness": 2,
    "users_with_wrong_clocks": 1,
    "raw_column_profile": 2,
    "dedup_across_days": 1,
    "hourly_traffic": 2,
    "active_days_histogram": 2,
    "events_per_user_percentiles": 3,
    "user_sessions": 2,
    "purchase_attribution": 1,
    "burst_users": 3,
    "rolling_active_users": 4,
    "period_metrics_rollup": 4,
    "approx_daily_active_users": 2,
    "approx_arrival_lag_percentiles": 1,
}


@pytest.fixture
def plan_of(spark, datasets, capsys):
    def explain(name):
        QUERIES[name](spark, datasets["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", SHUFFLE_BUDGET)
def test_plan_scans_once_within_shuffle_budget_and_avoids_slow_operators(plan_of, name):
    operators = steps(plan_of(name))
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") <= SHUFFLE_BUDGET[name]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )


def test_validation_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("valid_events"))
    assert "IsNotNull(event_id)" in pushed_filters
    assert "In(event_type" in pushed_filters


def test_active_users_scan_is_pruned_to_two_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("rolling_active_users"))
    assert read_schema == "struct<dt:date,user_id:bigint>"


@pytest.mark.parametrize(
    "name", ["curated_events", "ingest_quality", "user_sessions", "burst_users"]
)
def test_hot_keys_are_partially_aggregated_before_first_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_top_users_applies_window_group_limit_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(steps(plan_of("top_users_per_day")))


def test_profiling_large_table_exceeds_configured_parallelism(spark, tmp_path):
    row_count = 2_000_000
    spark.range(row_count, numPartitions=4).selectExpr(
        "DATE '2026-02-02' AS dt",
        "xxhash64(id) AS event_id",
        "xxhash64(id, 1) AS user_id",
        "id / 7 AS event_ts",
        "'view' AS event_type",
    ).write.parquet(f"{tmp_path}/raw_events.parquet")
    single_partition_session = spark.newSession()
    sc = spark.sparkContext
    single_partition_session.conf.set("spark.sql.files.minPartitionNum", 1)
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    original_conf = single_partition_session.conf.getAll

    sc.setJobGroup(tmp_path.name, "profile")
    try:
        profile = values(
            QUERIES["raw_column_profile"](single_partition_session, str(tmp_path)).drop(
                "dt"
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert profile == [
        ("event_date", row_count, row_count, 0, 0),
        ("event_id", row_count, 0, row_count, 1),
        ("event_ts", row_count, 0, row_count, 1),
        ("event_type", row_count, 0, 1, row_count),
        ("user_id", row_count, 0, row_count, 1),
    ]
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(tmp_path.name)))
    scan_tasks, aggregate_tasks, _ = (
        tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs
    )
    assert scan_tasks >= 3 and aggregate_tasks >= 3
    assert single_partition_session.conf.getAll == original_conf
