"""Parquet tables partitioned by ``dt=YYYY-MM-DD``, with a success marker per partition."""

import json
import logging
import secrets
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from daybook.frames import create_small_df
from daybook.functions.times import is_in_days
from daybook.sources.days import parse_days, day_partition_path, list_days
from daybook.sources.file_edits import (
    rewrite_parquet_files,
    collect_file_days,
    scan_with_file,
)
from daybook.sources.files import HadoopFileSystem, map_concurrently
from daybook.sources.layout import (
    repartition_by_file_counts,
    repartition_by_day_if_needed,
)

SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)


class DayTable:
    """An unversioned, day-partitioned table compatible with any Parquet reader.

    A day is complete once its partition has a success marker. The marker is written after the data
    and deleted when Spark replaces the partition, so an interrupted write never appears complete.
    Rows are written with the caller's partitioning; see :mod:`daybook.sources.layout`.

    Different days can be overwritten concurrently. Appends, edits and rewrites require exclusive
    access to the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._rewrites = f"{path}/_rewrites"

    def day_path(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return day_partition_path(self.path, day)

    def days(self) -> set[date]:
        """Return the days that have a partition, complete or not."""
        return list_days(self._files, self.path)

    def all_folders(self) -> dict[str, date]:
        """Map each partition path to its day."""
        return {self.day_path(day): day for day in self.days()}

    def complete_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of ``days`` whose partitions have a success marker."""
        return set(self.completed_at(days))

    def completed_at(self, days: Collection[date]) -> dict[date, int]:
        """Return the success marker's file system mtime for each complete day in ``days``."""
        existing_days = self.days().intersection(days) if days else ()
        mtimes = map_concurrently(
            lambda day: self._files.modified_at(self._marker(day)), existing_days
        )
        return {day: mtime for day, mtime in mtimes.items() if mtime is not None}

    def file_counts(self, days: Collection[date]) -> dict[date, int]:
        """Return the number of data files in each day's partition."""
        return map_concurrently(
            lambda day: self._files.count(f"{self.day_path(day)}/*.parquet"), days
        )

    def sizes(self, days: Collection[date]) -> dict[date, int]:
        """Return the size of each day's partition in bytes."""
        return map_concurrently(lambda day: self._files.size(self.day_path(day)), days)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        return self._scan(days).drop("file")

    def read_with_file(self, days: Collection[date] | None = None) -> DataFrame:
        """Read rows with their source path in a ``file`` column, for use with :meth:`edit`."""
        self.recover()
        return self._scan(days)

    def edit(
        self, files_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows of the selected files and rewrite them in place.

        ``files_df`` identifies the files by ``dt`` and ``file``. No other file is read or written.
        """
        day_by_file = collect_file_days(files_df)
        with self.changing(set(day_by_file.values())):
            rewrite_parquet_files(
                self.spark, self.path, self.schema, day_by_file, transform
            )

    def declare(self, days: Collection[date], complete: Collection[date]) -> None:
        """Create partition directories for ``days``, with success markers for ``complete`` ones."""
        map_concurrently(
            self._files.make_folder,
            [self.day_path(d) for d in days if d not in complete],
        )
        map_concurrently(
            self._files.touch, [self._marker(d) for d in days if d in complete]
        )

    @contextmanager
    def changing(self, days: Collection[date]) -> Iterator[None]:
        """Touch markers before and after a write, so even a failed one invalidates derived data."""
        complete = self.complete_days(days)
        self.declare(complete, complete)
        yield
        self.declare(complete, complete)

    def append(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Append rows to their partitions without changing which days are complete.

        Existing success markers for ``days`` are refreshed to mark derived data as stale.
        """
        self.recover()
        # A unique attempt ID makes the commit ignore task output left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        with self.changing(days):
            self._writer(df).options(**attempt_options).mode("append").parquet(
                self.path
            )

    def overwrite(
        self,
        df: DataFrame,
        days: Collection[date],
        unless_complete: Collection[date] = (),
    ) -> set[date]:
        """Overwrite only the partitions for ``days`` with ``df`` and mark them complete."""
        self.recover()
        days = set(days) - self.complete_days(unless_complete)
        self._replace(df, days)
        self.declare(days, complete=days)
        return days

    def rewrite(
        self,
        df: DataFrame,
        days: Collection[date],
        files: Mapping[date, int] | None = None,
    ) -> None:
        """Overwrite partitions with rows derived from this table, preserving success markers.

        Spark replaces a partition by deleting it and moving the new one in, so a crash in between
        would lose the only copy of the data. The rows are therefore staged first, so that
        :meth:`recover` can republish them. Call :meth:`recover` before reading the inputs of
        ``df``. Pass ``files`` to set the number of output files per day.
        """
        with self._files.work_folder(self._rewrites, "rewrite") as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            manifest = {
                "days": [day.isoformat() for day in days],
                "complete": [day.isoformat() for day in self.complete_days(days)],
            }
            self._files.publish_text(
                f"{staging_dir}/pending.json", json.dumps(manifest)
            )
            self._publish(staging_dir, files)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Its staged data is left for manual cleanup."""
        for name in self._files.names(self._rewrites):
            staging_dir = f"{self._rewrites}/{name}"
            if self._files.exists(f"{staging_dir}/pending.json"):
                self._publish(staging_dir)
                log.warning(
                    "finished a stopped rewrite; %s is no longer needed", staging_dir
                )

    def _publish(
        self, staging_dir: str, files: Mapping[date, int] | None = None
    ) -> None:
        manifest = json.loads(self._files.read_text(f"{staging_dir}/pending.json"))
        days = parse_days(manifest["days"])
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
        self._replace(
            (
                repartition_by_file_counts(staged_df, files)
                if files
                else repartition_by_day_if_needed(staged_df)[0]
            ),
            days,
        )
        self.declare(days, complete=parse_days(manifest["complete"]))
        self._files.rename(
            f"{staging_dir}/pending.json", f"{staging_dir}/published.json"
        )

    def _replace(self, df: DataFrame, days: Collection[date]) -> None:
        if not days:
            return
        old_files = map_concurrently(self._any_file, self.days().intersection(days))
        writer = self._writer(df.filter(is_in_days(days)))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions that receive no rows, leaving their old files in place.
        for day, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                empty_df = create_small_df(self.spark, [], self.schema).drop("dt")
                empty_df.write.mode("overwrite").parquet(self.day_path(day))

    def _scan(self, days: Collection[date] | None) -> DataFrame:
        existing_days = self.days() if days is None else self.days().intersection(days)
        paths = [self.day_path(day) for day in sorted(existing_days)]
        return scan_with_file(self.spark, self.path, self.schema, paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).write.partitionBy("dt")

    def _any_file(self, day: date) -> str | None:
        partition_path = self.day_path(day)
        return next(
            (f"{partition_path}/{name}" for name in self._files.names(partition_path)),
            None,
        )

    def _marker(self, day: date) -> str:
        return f"{self.day_path(day)}/{SUCCESS_MARKER}"
