"""Utilities for DataFrames and Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.schemas import DATE, schema


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid Python workers. Missing columns are null."""
    columns = {name: [row.get(name) for row in rows] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema)


def create_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with the given dates in a ``dt`` column."""
    return create_small_df(spark, [{"dt": day} for day in days], schema(dt=DATE))


def count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    """Return the row count per ``dt``. Safe to collect, as there is only one row per day."""
    return dict(rows.groupBy("dt").count().collect())


def last_day(rows: DataFrame) -> date | None:
    """Return the latest ``dt``, or None if there are no rows."""
    return rows.agg(F.max("dt")).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession, overrides: dict[str, str | int]) -> SparkSession:
    """Clone the session with config overrides, which apply to everything read through the clone."""
    new_session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for name, value in (runtime_conf | overrides).items():
        try:
            new_session.conf.set(name, value)
        except AnalysisException as error:
            # A second getOrCreate() records configs that can't be modified at runtime.
            if not error.getCondition().startswith("CANNOT_MODIFY"):
                raise
    return new_session


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
