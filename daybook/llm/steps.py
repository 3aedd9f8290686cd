"""Helpers for materializing intermediate results between the steps of an operator."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.sources.scratch import materialize, set_aside

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Spark's default limit of 10,000 rows produces large Arrow batches when rows are full documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a step's result in the shared scratch directory and clean up its shuffle files.

    Later steps recover from this table after executor loss, and an operator only needs disk space
    for its largest step rather than for all steps combined.
    """
    with configured(rows.sparkSession, _SETTINGS):
        return materialize(rows, purpose)


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`stored`, and delete the table when the context exits."""
    with configured(rows.sparkSession, _SETTINGS), set_aside(rows, purpose) as table:
        yield table


def build_slice_predicates(key_col: str, min_slices: float) -> list[Column]:
    """Build predicates that hash-partition ``key_col`` into at least ``min_slices`` even slices."""
    num_slices = max(1, ceil(min_slices))
    slice_id = F.pmod(F.xxhash64(key_col), F.lit(num_slices))
    # Unlike a numeric literal, an array isn't inlined by codegen, so the code is compiled only once.
    return [F.array_contains(F.lit([i]), slice_id) for i in range(num_slices)]


class Workspace(ExitStack):
    """Context manager for temporary tables that are deleted on exit."""

    def stored(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` like :func:`stored`, keeping the table until the workspace exits."""
        with configured(rows.sparkSession, _SETTINGS):
            return self.enter_context(set_aside(rows, purpose))

    def in_slices(
        self,
        rows: DataFrame,
        key_col: str,
        min_slices: float,
        transform: Callable[[DataFrame, "Workspace"], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to each key slice sequentially and union the materialized results.

        Each slice gets its own workspace, so the transform needs disk space for one slice at a time.
        """
        results = []
        for predicate in build_slice_predicates(key_col, min_slices):
            with Workspace() as slice_workspace:
                results.append(
                    self.stored(
                        transform(rows.filter(predicate), slice_workspace), "slice"
                    )
                )
        return reduce(DataFrame.unionByName, results)


def materialize_components(edges: DataFrame) -> DataFrame:
    """Run :func:`connected_components`, cleaning up shuffle files after each iteration."""
    with configured(edges.sparkSession, _SETTINGS):
        return connected_components(edges)


def ensure_min_shuffle_partitions(
    spark: SparkSession, min_partitions: float
) -> AbstractContextManager[None]:
    """Use at least ``min_partitions`` shuffle partitions within the context."""
    config_key = "spark.sql.shuffle.partitions"
    return configured(
        spark, {config_key: max(int(spark.conf.get(config_key)), ceil(min_partitions))}
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with ExitStack() as stack:
        for config_key, value in settings.items():
            stack.callback(spark.conf.set, config_key, spark.conf.get(config_key))
            spark.conf.set(config_key, value)
        yield
