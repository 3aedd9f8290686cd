"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that lasts until the application ends."""
    root = shared_root(spark)
    return HadoopFileSystem(spark, root).session_folder(root, f"daybook-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives Spark accurate size statistics for choosing between a
    broadcast join and a shuffle join.
    """
    return _write_and_reload(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def set_aside(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a block that may safely modify the source tables."""
    root = shared_root(rows.sparkSession)
    with HadoopFileSystem(rows.sparkSession, root).work_folder(
        root, f"daybook-{purpose}"
    ) as scratch_dir:
        yield _write_and_reload(rows, f"{scratch_dir}/rows")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
