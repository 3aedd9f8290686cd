"""Helpers for time series with one row per day.

Their size depends on the date range rather than on event volume, so these are the only DataFrames
that the library sorts in an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window() -> WindowSpec:
    """Return an unpartitioned window ordered by ``dt``."""
    return Window.orderBy("dt")


def fill_calendar(series: DataFrame) -> DataFrame:
    """Add rows for missing dates between the first and last, with nulls in all other columns."""
    gap = F.datediff(F.lead("dt").over(date_ordered_window()), "dt")
    offsets = F.explode(F.sequence(F.lit(0), F.coalesce("gap", F.lit(1)) - 1))
    is_observed = F.col("offset") == 0
    values = [
        F.when(is_observed, F.col(name)).alias(name)
        for name in series.columns
        if name != "dt"
    ]
    exploded = series.withColumn("gap", gap).withColumn("offset", offsets)
    return exploded.select(F.date_add("dt", "offset").alias("dt"), *values)
