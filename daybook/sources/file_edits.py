"""File-level rewrites that apply small changes without rewriting whole partitions.

Each file is replaced atomically under its existing name. An interrupted job therefore leaves every
file either unchanged or fully updated, and can simply be rerun without a recovery step.
"""

from collections.abc import Callable, Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.frames import create_small_df
from daybook.schemas import LONG, STRING, schema
from daybook.sources.files import HadoopFileSystem, map_concurrently


def source_file() -> Column:
    """Return a ``file`` column containing each row's source file path."""
    return F.col("_metadata.file_path").alias("file")


def scan_with_file(
    spark: SparkSession, root: str, table_schema: StructType, paths: Collection[str]
) -> DataFrame:
    """Read directories or files of the Parquet table at ``root``, adding a ``file`` column."""
    if not paths:
        return create_small_df(spark, [], schema(table_schema, file=STRING))
    reader = spark.read.schema(table_schema).option("basePath", root)
    return reader.parquet(*paths).select(*table_schema.names, source_file())


def collect_file_days(files_df: DataFrame) -> dict[str, date]:
    """Collect a mapping from each distinct ``file`` to its ``dt``."""
    return dict(files_df.select("file", "dt").distinct().collect())


def rewrite_parquet_files(
    spark: SparkSession,
    root: str,
    table_schema: StructType,
    target_files: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the given files of a day-partitioned table, in place."""
    df = transform(
        scan_with_file(
            spark, root, table_schema, [unquote(file) for file in target_files]
        )
    )
    replace_files(
        df.select(*table_schema.names, "file").drop("dt"), target_files, root, "parquet"
    )


def replace_files(
    df: DataFrame,
    target_files: Collection[str],
    root: str,
    file_format: str,
    **options: str,
) -> None:
    """Overwrite each of ``target_files`` under ``root`` with the rows whose ``file`` matches it.

    An optional ``position`` column sets the row order and isn't written. File modification times
    are preserved. The target paths are safe to broadcast because they are a subset of a file
    listing that Spark already holds in memory.
    """
    if not target_files:
        return
    spark, target_files = df.sparkSession, sorted(target_files)
    fs = HadoopFileSystem(spark, root)
    target_ids = [
        {"file": path, "target": target_id}
        for target_id, path in enumerate(target_files)
    ]
    target_ids = create_small_df(spark, target_ids, schema(file=STRING, target=LONG))
    output_df = df.join(F.broadcast(target_ids), "file").drop("file")
    sort_columns = [
        name for name in ("target", "position") if name in output_df.columns
    ]
    output_df = output_df.repartitionById(
        len(target_files), F.col("target").cast("int")
    )
    output_df = output_df.sortWithinPartitions(sort_columns).drop("position")

    with fs.work_folder(f"{root}/_edits", "edit") as staging_dir:

        def list_part_files(subdir: str) -> list[str]:
            return fs.matching(f"{staging_dir}/{subdir}", "part-*")

        def commit_file(target_id: int) -> None:
            if not (part_files := list_part_files(f"rows/target={target_id}")):
                empty_df = create_small_df(spark, [], output_df.drop("target").schema)
                empty_df.write.save(
                    f"{staging_dir}/empty-{target_id}", file_format, **options
                )
                part_files = list_part_files(f"empty-{target_id}")
            (staged_path,), target_path = part_files, unquote(target_files[target_id])
            fs.set_modified_at(staged_path, fs.modified_at(target_path))
            fs.replace(staged_path, target_path)

        writer = output_df.write.partitionBy("target").option("maxRecordsPerFile", 0)
        writer.save(f"{staging_dir}/rows", file_format, **options)
        map_concurrently(commit_file, range(len(target_files)))
