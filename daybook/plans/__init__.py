"""Predefined queries: each takes a SparkSession and a dataset directory, and returns a DataFrame.

A query that runs a job builds its data lake in the shared scratch directory and returns the job's
output; the dataset is never modified. Where a result can be expressed in SQL, a ``*_SQL`` constant
next to the query holds the DuckDB equivalent, which the tests use as the reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "metrics",
    "runs",
    "ledger",
    "corrections",
    "retention",
    "tables",
    "quality",
    "audience",
    "behavior",
    "streams",
    "estimates",
    "predictions",
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
