"""Low-cost approximate queries for use cases that don't need exact metrics."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.derive import write_key_filter, write_user_sketches
from daybook.operators import bloom, sketches
from daybook.plans import staging
from daybook.schemas import USER_SKETCH_SCHEMA
from daybook.sources.dataset import load


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users per event type and overall."""
    return sketches.estimate_daily_users(load(spark, data_dir, "curated_store"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate WAU, MAU and all-time users."""
    curated_view = staging.day_view(spark, data_dir, "curated_store")
    sketch_table = staging.new_table(spark, "user-sketches", USER_SKETCH_SCHEMA)
    write_user_sketches(curated_view, curated_view.days(), sketch_table)
    return sketches.estimate_rolling_users(sketch_table.read())


def approx_weekly_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap between each pair of weeks as a low-cost proxy for retention."""
    return sketches.estimate_weekly_overlap(load(spark, data_dir, "curated_store"))


def approx_arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles to help decide how long to wait for late data."""
    return sketches.estimate_arrival_lag(load(spark, data_dir, "raw_events"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: user IDs with 0.1% or more of raw events (bots, shared accounts)."""
    return sketches.estimate_heavy_users(load(spark, data_dir, "raw_events"))


def approx_seen_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of curated event keys and check late records using only the filter."""
    curated_view = staging.day_view(spark, data_dir, "curated_store")
    filter_table = staging.new_table(spark, "key-filter", bloom.BLOOM_FILTER)
    write_key_filter(curated_view, curated_view.days(), filter_table)
    late_view = staging.day_view(spark, data_dir, "late_events")
    return bloom.probe_bloom_filter(
        filter_table.read(late_view.days()), late_view.read()
    )
