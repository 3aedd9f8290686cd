"""Compare estimates with exact results, including at cardinalities where no sketch is exact."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daybook.operators import bloom, sketches
from daybook.plans import audience, estimates, sql
from tests.support import list_parquet_files, day, fetch_sql_rows, values

parametrize_datasets = pytest.mark.parametrize("dataset", ["larger", "awkward"])


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Build events for three Mondays with 100,000 users each and 50% week-over-week overlap."""
    row_id = F.col("id")
    week = F.floor(row_id / 100_000).cast("int")
    return spark.range(300_000).select(
        F.date_add(F.lit(day(0)), 7 * week).alias("dt"),
        F.xxhash64(row_id).alias("event_id"),
        (row_id - 50_000 * week).alias("user_id"),
        F.lit("view").alias("event_type"),
    )


@parametrize_datasets
def test_daily_user_estimates_are_within_tolerance(spark, datasets, dataset):
    exact = fetch_sql_rows(
        datasets[dataset],
        """SELECT dt, coalesce(event_type, '*'), count(*), count(DISTINCT user_id)
           FROM curated_store GROUP BY dt, ROLLUP (event_type)""",
    )
    actual = values(estimates.approx_daily_active_users(spark, datasets[dataset]))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(is_near(a[3], b[3]) for a, b in zip(actual, exact, strict=True))


@parametrize_datasets
def test_rolling_user_estimates_are_within_tolerance(spark, datasets, dataset):
    exact = fetch_sql_rows(
        datasets[dataset],
        f"""SELECT dt, wau, mau, users_to_date FROM ({audience.ROLLING_ACTIVE_USERS_SQL})
            JOIN ({audience.DAILY_GROWTH_ACCOUNTING_SQL}) USING (dt)""",
    )
    actual = values(estimates.approx_rolling_active_users(spark, datasets[dataset]))
    assert [row[0] for row in actual] == [row[0] for row in exact]
    assert all(
        all(map(is_near, a[1:], b[1:])) for a, b in zip(actual, exact, strict=True)
    )


@parametrize_datasets
def test_weekly_overlap_estimates_are_within_tolerance(spark, datasets, dataset):
    weekly_users = fetch_sql_rows(
        datasets[dataset],
        "SELECT date_trunc('week', dt)::DATE, list(user_id) FROM curated_store GROUP BY ALL",
    )
    actual = values(estimates.approx_weekly_user_overlap(spark, datasets[dataset]))
    for row, ((week_a, users_a), (week_b, users_b)) in zip(
        actual, combinations(weekly_users, 2), strict=True
    ):
        union_size = len({*users_a, *users_b})
        intersection_size = len(set(users_a) & set(users_b))
        assert row[:2] == (week_a, week_b)
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_distinct_count_estimates_at_high_cardinality(crowd):
    daily_counts = values(sketches.estimate_daily_users(crowd), "approx_users")
    assert daily_counts == pytest.approx([100_000] * 6, rel=0.03)
    rolling_df = sketches.estimate_rolling_users(sketches.sketch_daily_users(crowd))
    assert values(rolling_df)[-1][1:] == pytest.approx(
        (100_000, 200_000, 200_000), rel=0.03
    )
    week_pairs = values(sketches.estimate_weekly_overlap(crowd))
    overlap_counts = [count for row in week_pairs for count in row[2:]]
    assert overlap_counts == pytest.approx(
        [150_000, 50_000, 200_000, 0, 150_000, 50_000], abs=5000
    )


@parametrize_datasets
def test_arrival_lag_percentiles_are_within_tolerance(spark, datasets, dataset):
    exact = fetch_sql_rows(
        datasets[dataset],
        f"""SELECT dt, list_sort(list(epoch(landed_at) - event_ts))
            FROM raw_events WHERE {sql.HAS_USABLE_TIME} GROUP BY dt""",
    )
    actual = values(estimates.approx_arrival_lag_percentiles(spark, datasets[dataset]))
    for (actual_day, count, *percentiles), (exact_day, lags) in zip(
        actual, exact, strict=True
    ):
        assert (actual_day, count) == (exact_day, len(lags))
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            lower_bound = lags[max(0, math.floor((quantile - 0.005) * count) - 1)]
            upper_bound = lags[min(count - 1, math.ceil((quantile + 0.005) * count))]
            assert lower_bound - 0.001 <= estimate <= upper_bound + 0.001


def assert_heavy_hitter_estimates(estimated_counts, exact_counts):
    threshold = sum(exact_counts.values()) / 1000
    assert {
        user_id for user_id, count in exact_counts.items() if count >= threshold
    } <= set(estimated_counts)
    for user_id, estimate in estimated_counts.items():
        assert exact_counts[user_id] >= threshold / 2
        assert abs(estimate - exact_counts[user_id]) <= threshold / 2


@parametrize_datasets
def test_heavy_hitter_estimates_are_within_tolerance(spark, datasets, dataset):
    counts_sql = "SELECT user_id, count(*) FROM raw_events WHERE user_id IS NOT NULL GROUP BY ALL"
    actual = values(estimates.approx_heavy_users(spark, datasets[dataset]))
    assert_heavy_hitter_estimates(
        dict(actual), dict(fetch_sql_rows(datasets[dataset], counts_sql))
    )


def test_heavy_hitters_at_threshold_are_detected_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 AND id % 999 < 30 THEN -2 - id % 999
                WHEN id % 2100 = 2 THEN -5000 ELSE id END AS user_id"""
    )
    actual = dict(values(sketches.estimate_heavy_users(events_df)))
    assert len(actual) == 11
    assert_heavy_hitter_estimates(
        actual, dict(values(events_df.groupBy("user_id").count()))
    )


@parametrize_datasets
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, datasets, dataset
):
    exact = fetch_sql_rows(
        datasets[dataset],
        """SELECT DISTINCT dt, event_id, stored.dt IS NOT NULL FROM late_events
           LEFT JOIN curated_store stored USING (dt, event_id) WHERE event_id IS NOT NULL""",
    )
    actual = values(estimates.approx_seen_event_ids(spark, datasets[dataset]))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    probe_results = [(a[2], b[2]) for a, b in zip(actual, exact, strict=True)]
    assert all(maybe_stored for maybe_stored, is_stored in probe_results if is_stored)
    absent_key_results = [
        maybe_stored for maybe_stored, is_stored in probe_results if not is_stored
    ]
    assert sum(absent_key_results) <= 0.02 * len(absent_key_results) + 5


def test_bloom_filter_is_compact_and_accurate_at_high_cardinality(crowd, tmp_path):
    def write_and_measure_bytes(df, name):
        df.write.parquet(str(tmp_path / name))
        return sum(file.stat().st_size for file in list_parquet_files(tmp_path / name))

    filter_df = bloom.build_bloom_filter(crowd)
    assert (
        write_and_measure_bytes(filter_df, "filter")
        < write_and_measure_bytes(crowd.select("event_id"), "keys") / 4
    )
    assert (
        bloom.probe_bloom_filter(filter_df, crowd).filter("NOT maybe_stored").isEmpty()
    )
    absent_keys_df = crowd.withColumn("dt", F.date_add("dt", 7))
    assert (
        bloom.probe_bloom_filter(filter_df, absent_keys_df)
        .filter("maybe_stored")
        .count()
        < 2000
    )
