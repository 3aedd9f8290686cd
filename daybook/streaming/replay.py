"""Replay an archived table through a streaming job as a sequence of file deliveries.

The job stops after each delivery and resumes from its checkpoint once the next one has landed.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sources.files import HadoopFileSystem
from daybook.sources.json_folders import PartitionedJsonSource
from daybook.sources.layout import rebalance_by_day
from daybook.sources.scratch import create_scratch_dir
from daybook.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def replay_records(
    job: StreamJob, records_df: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Replay records through ``job`` as Parquet files, in ``landed_at`` order."""
    spark = records_df.sparkSession
    staging_dir = create_scratch_dir(spark, "outbox")
    landing_dir = create_scratch_dir(spark, "inbox")
    landed_micros = F.unix_micros("landed_at")
    after_split_flags = (
        (landed_micros > split).cast("int")
        for split in _get_split_points(records_df, landed_micros, num_deliveries)
    )
    deliveries_df = records_df.withColumn("delivery", sum(after_split_flags, F.lit(0)))
    deliveries_df.write.partitionBy("delivery").mode("append").parquet(staging_dir)

    fs = HadoopFileSystem(spark, landing_dir)
    reader = job.session(spark).readStream.schema(records_df.schema)
    for delivery_id in range(num_deliveries):
        if fs.exists(f"{staging_dir}/delivery={delivery_id}"):
            fs.rename(
                f"{staging_dir}/delivery={delivery_id}", f"{landing_dir}/{delivery_id}"
            )
            job.catch_up(reader.parquet(f"{landing_dir}/*"))


def replay_lines(
    job: StreamJob, lines_df: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Replay lines through ``job`` as day-partitioned JSON Lines files, in ``line_id`` order."""
    spark = lines_df.sparkSession
    source = PartitionedJsonSource(
        job.session(spark), create_scratch_dir(spark, "inbox")
    )
    line_id = F.col("line_id")
    for lower_bound, upper_bound in pairwise(
        [None, *_get_split_points(lines_df, line_id, num_deliveries), None]
    ):
        remaining_df = (
            lines_df if lower_bound is None else lines_df.filter(line_id > lower_bound)
        )
        source.land(
            rebalance_by_day(
                remaining_df
                if upper_bound is None
                else remaining_df.filter(line_id <= upper_bound)
            )
        )
        job.catch_up(source.read_stream())


def _get_split_points(
    df: DataFrame, order_column: Column, num_ranges: int
) -> list[int]:
    """Return ascending ``order_column`` values that split ``df`` into ranges of similar size."""
    percentiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_column, percentiles, accuracy=100)).first()[0]
        or []
    )
    return sorted(set(upper_bounds))[:-1]
