"""K-means user segmentation by activity level and event type mix."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.frames import run_concurrently
from daybook.operators.audience import user_totals
from daybook.sources.scratch import materialize

_FEATURES = (
    "ln(1 + total_events)",
    "ln(1 + active_days)",
    "click_share",
    "purchase_share",
)

# A standard deviation up to this value is rounding error, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def segment_users(events: DataFrame, segments: int = 4, num_runs: int = 3) -> DataFrame:
    """Return each user's profile with a k-means ``segment``, numbered from least to most active.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    profiles = user_totals(events).select(
        "user_id",
        "total_events",
        "active_days",
        (F.col("click_events") / F.col("total_events")).alias("click_share"),
        (F.col("purchase_events") / F.col("total_events")).alias("purchase_share"),
    )
    # Sort because k-means initialization depends on row order.
    profiles = materialize(profiles.sortWithinPartitions("user_id"), "profiles")
    moments = [
        F.struct(F.avg(F.expr(sql)), F.stddev_pop(F.expr(sql))) for sql in _FEATURES
    ]
    user_count, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    if not user_count:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = [
        (
            (F.expr(sql) - mean) / stddev
            if stddev > _ZERO_VARIANCE_TOLERANCE
            else F.lit(0.0)
        )
        for sql, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    points = profiles.withColumn("point", F.array(*scaled_features))
    vectors = points.select(array_to_vector("point").alias("features"))
    fit_jobs = [
        partial(_fit_kmeans, vectors, segments, seed) for seed in range(num_runs)
    ]
    _, centers = min(run_concurrently(events.sparkSession, *fit_jobs))
    return points.withColumn("segment", _find_nearest_center(centers)).drop("point")


def _fit_kmeans(
    vectors: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.02).fit(vectors)
    return model.summary.trainingCost, sorted(
        center.tolist() for center in model.clusterCenters()
    )


def _find_nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    def squared_distance(center: Sequence[float]) -> Column:
        squares = (
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(center)
        )
        return F.expr(" + ".join(squares))

    distances = F.array(*map(squared_distance, centers))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
