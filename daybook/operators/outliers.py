"""Daily metrics excluding users with abnormally high activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.audience import activity_histogram
from daybook.sources.scratch import materialize


def trim_outlier_users(events: DataFrame, num_stddevs: int = 6) -> DataFrame:
    """Count each day's retained and removed users and events after trimming outliers.

    Uses iterative sigma clipping: a user-day is removed if its event count is more than
    ``num_stddevs`` standard deviations above the mean of all remaining user-days, repeating until
    convergence.
    """
    histogram = materialize(activity_histogram(events), "activity-histogram")
    is_retained = F.col("events") <= _find_trim_threshold(histogram, num_stddevs)
    user_count = F.col("users")
    event_count = F.col("users") * F.col("events")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return histogram.groupBy("dt").agg(
        sum_if(is_retained, user_count).alias("dau"),
        sum_if(is_retained, event_count).alias("total_events"),
        sum_if(~is_retained, user_count).alias("removed_users"),
        sum_if(~is_retained, event_count).alias("removed_events"),
    )


def _find_trim_threshold(histogram: DataFrame, num_stddevs: int) -> int:
    """Find the event count at which iterative trimming converges, in a single pass.

    A count is stable if trimming the counts up to it removes nothing. Adding larger counts never
    lowers the cutoff below a stable count, so trimming converges exactly at the highest one.
    N events have fewer than sqrt(2 N) distinct counts, so these are collected to the driver and
    tested exactly with Python's arbitrary-precision integers.
    """
    frequencies = histogram.groupBy("events").agg(F.sum("users"))
    threshold = n = total = sum_squares = 0
    for count, users in sorted(frequencies.collect()):
        n = n + users
        total = total + users * count
        sum_squares = sum_squares + users * count**2
        if (n * count - total) ** 2 <= num_stddevs**2 * (n * sum_squares - total**2):
            threshold = count
    return threshold
