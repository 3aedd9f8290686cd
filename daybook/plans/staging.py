"""Helpers that stage a dataset as a lake in the shared scratch directory for jobs to run on."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.frames import count_rows_per_day
from daybook.sources.dataset import load, table_path
from daybook.sources.day_table import DayTable
from daybook.sources.days import DayStore, DayView
from daybook.sources.lake import LAYERS, Lake
from daybook.sources.layout import repartition_by_day_if_needed
from daybook.sources.scratch import create_scratch_dir

type FolderListing = dict[str, dict[date, bool]]


def new_table(spark: SparkSession, name: str, schema: StructType) -> DayTable:
    """Create an empty day-partitioned table in a scratch directory."""
    return DayTable(spark, create_scratch_dir(spark, name), schema)


def new_lake(spark: SparkSession, data_dir: str, versioned: bool = False) -> Lake:
    """Create an empty lake that uses the dataset's ``raw_events`` as its raw layer."""
    raw = day_view(spark, data_dir, "raw_events")
    return Lake.at(
        spark, create_scratch_dir(spark, "lake"), raw=raw, versioned=versioned
    )


def json_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create an empty lake and write ``raw_lines`` to its raw layer as JSON-lines files."""
    lake = Lake.at(spark, create_scratch_dir(spark, "lake"))
    lines_df, _ = repartition_by_day_if_needed(load(spark, data_dir, "raw_lines"))
    lake.raw.land(lines_df)
    return lake


def metrics_lake(
    spark: SparkSession, data_dir: str, also_curated: Iterable[date] = ()
) -> Lake:
    """Create a lake that reads ``curated_store`` in place, for jobs that write only metrics."""
    events_df = load(spark, data_dir, "curated_store")
    days = [*count_rows_per_day(events_df), *also_curated]
    curated = DayView(events_df, table_path(data_dir, "curated_store"), days)
    return replace(new_lake(spark, data_dir), curated=curated)


def restored_lake(
    spark: SparkSession, data_dir: str, layers: Iterable[str] = LAYERS
) -> Lake:
    """Restore a lake's prior state from ``curated_store`` and the markers in ``day_folders``."""
    lake = new_lake(spark, data_dir)
    lake.plain_curated.append(
        *repartition_by_day_if_needed(load(spark, data_dir, "curated_store"))
    )
    listing = folder_listing(spark, data_dir)
    restore_folders(lake, {layer: listing[layer] for layer in layers})
    return lake


def day_view(spark: SparkSession, data_dir: str, table: str) -> DayView:
    """Wrap a dataset table in a ``DayView`` for use as job input."""
    return DayView(load(spark, data_dir, table), table_path(data_dir, table))


def store_curated(spark: SparkSession, data_dir: str, table: DayStore) -> set[date]:
    """Write ``curated_store`` to ``table`` as complete partitions and return their dates."""
    return table.overwrite(
        *repartition_by_day_if_needed(load(spark, data_dir, "curated_store"))
    )


def folder_listing(spark: SparkSession, data_dir: str) -> FolderListing:
    """Return each layer's partition dates and whether each has a completion marker."""
    listing: FolderListing = {layer: {} for layer in LAYERS}
    partitions_df = load(spark, data_dir, "day_folders").filter(
        F.col("layer").isin(*LAYERS)
    )
    for row in partitions_df.collect():
        listing[row.layer][row.dt] = row.has_marker
    return listing


def restore_folders(lake: Lake, listing: FolderListing) -> None:
    """Create the listed partition directories and markers in the order a pipeline run would."""
    for layer, partitions in listing.items():
        complete_days = {day for day, has_marker in partitions.items() if has_marker}
        getattr(lake, layer).declare(partitions, complete_days)
