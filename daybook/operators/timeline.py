"""Skew-aware lookup of previous values in each user's event timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.sources.scratch import materialize

# Split a timeline only if it exceeds both this row count and the average shuffle partition size.
MIN_SPLIT_ROWS = 500_000


def with_previous(
    events: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    skewed_users: Sequence[int] | None = None,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the user's preceding rows.

    This serves both as a lag and as an as-of join. Each non-skewed user is one window partition.
    Rows of ``skewed_users``, detected automatically unless given, are range-partitioned by
    ``order``, so that even a burst of events with the same timestamp is spread over many tasks.
    """
    if skewed_users is None:
        skewed_users = find_skewed_users(events)
    with_value = events.withColumn(name, value)
    previous_value = _last_non_null_before(name, ["user_id"], order)
    if not skewed_users:
        return with_value.withColumn(name, previous_value)
    is_skewed = F.col("user_id").isin(*skewed_users)
    non_skewed = with_value.filter(~is_skewed).withColumn(name, previous_value)
    return non_skewed.unionByName(
        _forward_fill_across_buckets(with_value.filter(is_skewed), name, order)
    )


def find_skewed_users(events: DataFrame) -> list[int]:
    """Return users with more rows than both ``MIN_SPLIT_ROWS`` and an average shuffle partition.

    There are always fewer such users than shuffle partitions.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = events.count()
    skew_threshold = max(MIN_SPLIT_ROWS, total_rows // num_partitions)
    if total_rows <= skew_threshold:
        return []
    skewed_users = (
        events.groupBy("user_id").count().filter(F.col("count") > skew_threshold)
    )
    return [row.user_id for row in skewed_users.collect()]


def _forward_fill_across_buckets(
    df: DataFrame, name: str, order: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the bucket ids to keep both uses consistent.
    partitioned = df.repartitionByRange("user_id", *order)
    bucketed = materialize(
        partitioned.withColumn("piece", F.spark_partition_id()), "timeline-pieces"
    )

    sort_key = F.when(F.isnotnull(name), F.struct(*order))
    last_values = bucketed.groupBy("user_id", "piece").agg(
        F.max_by(name, sort_key).alias(name)
    )
    seed_rows = last_values.withColumn(
        name, _last_non_null_before(name, ["user_id"], ["piece"])
    )

    # A seed row holds the last value from earlier buckets. It sorts first as its is_event is null.
    seeded = bucketed.withColumn("is_event", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    previous_value = _last_non_null_before(
        name, ["user_id", "piece"], ["is_event", *order]
    )
    return (
        seeded.withColumn(name, previous_value)
        .filter("is_event")
        .drop("piece", "is_event")
    )


def _last_non_null_before(
    name: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
