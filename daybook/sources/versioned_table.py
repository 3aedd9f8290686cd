"""Day-partitioned tables that support concurrent readers and writers."""

import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.frames import create_small_df
from daybook.functions.times import is_in_days
from daybook.sources.days import day_partition_path, list_days
from daybook.sources.file_edits import (
    rewrite_parquet_files,
    collect_file_days,
    scan_with_file,
)
from daybook.sources.files import HadoopFileSystem
from daybook.sources.manifest_log import ManifestLog, next_sequence

NO_BATCH = -1

_MANIFESTS = "_manifests"


class _Version(NamedTuple):
    """A version of one day partition.

    Concurrent writes resolve to the greater tuple, so forced writes take precedence.
    """

    forced: bool
    sequence: int
    folder: str
    has_rows: bool
    completed_at: int


@dataclass
class _Snapshot:
    """The table state as of the manifests listed in ``seen``."""

    seen: list[str]
    last_batch: int = NO_BATCH
    versions: dict[date, _Version] = field(default_factory=dict)

    def merge(self, last_batch: int, versions: Mapping[date, _Version]) -> None:
        """Merge the state of another commit into this snapshot."""
        self.last_batch = max(self.last_batch, last_batch)
        for day, version in versions.items():
            self.versions[day] = max(version, self.versions.get(day, version))


class VersionedDayTable:
    """A Parquet table with atomic updates to its day partitions.

    Each write goes to a new directory and is committed through a small manifest that maps every
    day to its current directory. Only erasure modifies existing files, so a DataFrame from
    :meth:`read` stays valid across all other writes. Manifest names are unique, so no locks are
    needed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self._manifests = ManifestLog(self._files, f"{path}/{_MANIFESTS}")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a versioned table exists at ``path``."""
        return HadoopFileSystem(spark, path).exists(f"{path}/{_MANIFESTS}")

    def day_path(self, day: date) -> str:
        """Return a glob pattern matching all versions of a day partition."""
        return day_partition_path(f"{self.path}/version=*", day)

    def days(self) -> set[date]:
        """Return all committed days."""
        return set(self._snapshot().versions)

    def complete_days(self, days: Collection[date]) -> set[date]:
        """Return the committed subset of ``days``. Uncommitted writes are not visible."""
        return self.days().intersection(days)

    def completed_at(self, days: Collection[date]) -> dict[date, int]:
        """Return the commit time of each committed day in ``days``, from the writer's clock."""
        versions = self._snapshot().versions
        return {day: versions[day].completed_at for day in versions.keys() & days}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        return batch_id <= self._snapshot().last_batch

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version of the given days, or of all days by default."""
        partition_paths = self._current_folders(days)
        if not partition_paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def overwrite(
        self,
        df: DataFrame,
        days: Collection[date],
        unless_complete: Collection[date] = (),
        batch_id: int = NO_BATCH,
    ) -> set[date]:
        """Overwrite ``days`` with ``df`` and record ``batch_id`` in a single atomic commit.

        For days in ``unless_complete``, any other run's version takes precedence, so a scheduled
        run can't overwrite a backfill that committed first.
        """
        if not days:
            return set()
        version_dir = f"version=v{uuid4().hex}"
        output_df = df.filter(is_in_days(days)).select(*self.schema.names)
        output_df.write.partitionBy("dt").parquet(f"{self.path}/{version_dir}")
        non_empty_days = list_days(self._files, f"{self.path}/{version_dir}")

        snapshot = self._snapshot()
        written_days = set(days) - (snapshot.versions.keys() & unless_complete)
        sequence = next_sequence(snapshot.seen)
        now = _now_millis()
        for day in written_days:
            forced = day not in unless_complete
            has_rows = day in non_empty_days
            snapshot.versions[day] = _Version(
                forced, sequence, version_dir, has_rows, now
            )
        snapshot.last_batch = max(snapshot.last_batch, batch_id)
        self._commit(snapshot)
        return written_days

    def unused_folders(self) -> list[str]:
        """Return the partition directories not referenced by the current snapshot.

        They are safe to delete once no writer or reader is active.
        """
        return sorted(self.all_folders().keys() - self._current_folders(None))

    def all_folders(self) -> dict[str, date]:
        """Map each partition directory to its day, including superseded and uncommitted ones."""
        version_dirs = [f"{self.path}/{name}" for name in self._files.names(self.path)]
        return {
            day_partition_path(path, day): day
            for path in version_dirs
            for day in list_days(self._files, path)
        }

    def read_with_file(self) -> DataFrame:
        """Read all versions with each row's source ``file``, for use with :meth:`edit`."""
        return scan_with_file(self.spark, self.path, self.schema, self.all_folders())

    def edit(
        self, files_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files listed in ``files_df`` in place, applying ``transform`` to their rows.

        The affected days are recommitted first, which marks all downstream data as stale.
        """
        if not (file_days := collect_file_days(files_df)):
            return
        snapshot = self._snapshot()
        commit_metadata = {
            "sequence": next_sequence(snapshot.seen),
            "completed_at": _now_millis(),
        }
        for day in snapshot.versions.keys() & file_days.values():
            snapshot.versions[day] = snapshot.versions[day]._replace(**commit_metadata)
        self._commit(snapshot)
        rewrite_parquet_files(self.spark, self.path, self.schema, file_days, transform)

    def _current_folders(self, days: Collection[date] | None) -> list[str]:
        return [
            day_partition_path(f"{self.path}/{version.folder}", day)
            for day, version in sorted(self._snapshot().versions.items())
            if version.has_rows and (days is None or day in days)
        ]

    def _commit(self, snapshot: _Snapshot) -> None:
        versions = {
            day.isoformat(): version for day, version in snapshot.versions.items()
        }
        manifest = {"last_batch": snapshot.last_batch, "versions": versions}
        if not self._manifests.add(manifest, snapshot.seen):
            current = self._snapshot()
            current.merge(snapshot.last_batch, snapshot.versions)
            self._commit(current)

    def _snapshot(self) -> _Snapshot:
        manifests, seen = self._manifests.latest()
        snapshot = _Snapshot(seen)
        for manifest in manifests:
            entries = manifest["versions"].items()
            versions = {
                date.fromisoformat(iso_date): _Version(*fields)
                for iso_date, fields in entries
            }
            snapshot.merge(manifest["last_batch"], versions)
        return snapshot


def _now_millis() -> int:
    return time.time_ns() // 1_000_000
