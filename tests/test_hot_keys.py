"""Check that skewed joins are distributed across tasks when a hot key holds a third of all rows."""

import pytest
from pyspark.sql import functions as F

from daybook.models import next_type
from daybook.operators import timeline
from daybook.operators.identity import build_sender_edges
from daybook.operators.skew import PART_ROWS, HotKeys
from tests.support import day, day_start_epoch, values

# Simulate tables too large to broadcast, with partition sizes scaled down to the test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def at_scale(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


def max_partition_fraction(df) -> float:
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    row_counts = partition_counts.field("counts").to_pylist()
    return max(row_counts) / sum(row_counts)


def test_salting_splits_hot_key_without_changing_join_result(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = skewed_df.select("key").distinct().withColumn("value", F.col("key") * 2)
    hot_keys = HotKeys.of(skewed_df.groupBy("key").count(), ["key"])
    max_bucket_rows = (
        hot_keys.scatter(skewed_df, "id")
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_rows < 2 * PART_ROWS
    assert values(hot_keys.join(skewed_df, lookup_df, "id")) == values(
        skewed_df.join(lookup_df, "key")
    )


def test_sender_edges_for_hot_event_are_distributed_across_tasks(at_scale):
    events_df = at_scale.range(30_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id) AS event_id"
    )
    edges_df = build_sender_edges(
        events_df.withColumns(
            {"dt": F.lit(day(0)), "event_ts": F.lit(day_start_epoch(0))}
        )
    )
    assert edges_df.count() == 9_999
    assert max_partition_fraction(edges_df) < 0.3


def test_predictions_for_hot_user_are_distributed_across_tasks(at_scale, monkeypatch):
    monkeypatch.setattr(timeline, "MIN_SPLIT_ROWS", 0)
    events_df = at_scale.range(60_000).selectExpr(
        f"date_add(DATE'{day(0)}', int(id div 30000)) AS dt",
        "id AS event_id",
        "if(id % 3 = 0, 1, id % 997) AS user_id",
        "'view' AS event_type",
        f"double({day_start_epoch(0)} + id) AS event_ts",
    )
    model = next_type.train(events_df.filter(F.col("dt") == day(0)))
    assert max_partition_fraction(model.predict(events_df, after=day(0))) < 0.2
