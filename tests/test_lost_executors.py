"""Tests that jobs produce the same tables after executor loss drops cached data and shuffle files."""

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from daybook.plans import catalog
from tests.support import assert_same_table, run_sql


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop shuffle outputs and cached blocks before each Parquet write; collect the evicted RDD IDs."""
    java_context = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet
    evicted_rdd_ids = []

    def simulate_executor_loss_and_write(*args, **kwargs):
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(java_context.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", simulate_executor_loss_and_write)
    return evicted_rdd_ids


@pytest.mark.parametrize(
    "name", ["ingest_force_overwrite", "refile_misfiled_events", "stream_user_sessions"]
)
def test_partitions_are_recomputed_after_executor_loss(spark, datasets, losses, name):
    query = catalog()[name]
    reference_sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    result = query(spark, datasets["awkward"]).toArrow()
    assert losses
    assert_same_table(result, run_sql(datasets["awkward"], reference_sql))
