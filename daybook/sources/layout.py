"""Repartitioning strategies for writes partitioned by day.

Without repartitioning, every task would write a small file to every day partition. Repartitioning
by day alone would send an entire day through a single task.
"""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import lookup_by_day

# Roughly 8 MB and 128 MB of Parquet at the row size of the event schema.
MIN_FILE_ROWS = 500_000
MAX_FILE_ROWS = 8_000_000


class PartitionStats(NamedTuple):
    """Row counts per day, and whether the data is clustered well enough to skip a shuffle."""

    rows: dict[date, int]
    lies_by_day: bool


def collect_partition_stats(df: DataFrame) -> PartitionStats:
    """Count stored rows by day and Spark partition, reading only the ``dt`` column.

    The data is considered clustered by day if writing it as is produces at most twice the target
    number of files and uses at least half the achievable parallelism.
    """
    task_counts_df = df.groupBy("dt", F.spark_partition_id().alias("task")).count()
    day_stats_df = task_counts_df.groupBy("dt").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("tasks"),
        F.min("task").alias("first_task"),
        F.max("task").alias("last_task"),
    )
    stats = day_stats_df.collect()
    if not stats:
        return PartitionStats({}, lies_by_day=True)
    row_counts = {row.dt: row.rows for row in stats}
    target_files = sum(plan_file_counts(df.sparkSession, row_counts).values())
    parallelism = min(target_files, df.sparkSession.sparkContext.defaultParallelism)
    num_tasks = (
        max(row.last_task for row in stats) - min(row.first_task for row in stats) + 1
    )
    return PartitionStats(
        row_counts,
        sum(row.tasks for row in stats) <= 2 * target_files
        and 2 * num_tasks >= parallelism,
    )


def repartition_by_day_if_needed(df: DataFrame) -> tuple[DataFrame, set[date]]:
    """Repartition distinct stored rows unless already clustered by day; also return their days."""
    stats = collect_partition_stats(df)
    return df if stats.lies_by_day else repartition_by_row_counts(df, stats.rows), set(
        stats.rows
    )


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance days of unknown size, letting AQE split large days and coalesce small ones."""
    return df.hint("rebalance", "dt")


def one_file_per_day(df: DataFrame) -> DataFrame:
    """Repartition to one file per day, for aggregates that stay small at any event volume."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "dt")


def repartition_by_row_counts(
    df: DataFrame, row_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition distinct rows using approximate row counts per day."""
    return repartition_by_file_counts(df, plan_file_counts(df.sparkSession, row_counts))


def plan_file_counts(
    spark: SparkSession, row_counts: Mapping[date, int]
) -> dict[date, int]:
    """Return the number of files per day needed to balance the write across cores."""
    rows_per_core = sum(row_counts.values()) / spark.sparkContext.defaultParallelism
    rows_per_file = min(max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS)
    return {
        day: max(1, math.ceil(count / rows_per_file))
        for day, count in row_counts.items()
    }


def repartition_by_file_counts(
    df: DataFrame, files_per_day: Mapping[date, int]
) -> DataFrame:
    """Distribute each day's distinct rows evenly across the given number of files.

    Multi-file days get one Spark partition per file. Single-file days are assigned round-robin to
    shared partitions, one per core. Only multi-file days appear as literals in the query plan, so
    outlier dates from bad clocks don't inflate it.
    """
    multi_file_days = {
        day: num_files for day, num_files in files_per_day.items() if num_files > 1
    }
    num_dedicated = sum(multi_file_days.values())
    num_shared = df.sparkSession.sparkContext.defaultParallelism
    offsets = dict(
        zip(
            multi_file_days,
            accumulate(multi_file_days.values(), initial=0),
            strict=False,
        )
    )
    dedicated_id = lookup_by_day(offsets) + F.pmod(
        F.hash(*df.columns), lookup_by_day(multi_file_days)
    )
    shared_id = num_dedicated + F.pmod(F.unix_date("dt"), F.lit(num_shared))
    return df.repartitionById(
        num_dedicated + num_shared, F.coalesce(dedicated_id, shared_id).cast("int")
    )
