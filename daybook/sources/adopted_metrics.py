"""Support for legacy metrics stored as ``metrics/dt=YYYY-MM-DD/<table>``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.day_table import SUCCESS_MARKER
from daybook.sources.days import DayStore, day_partition_path, list_days
from daybook.sources.files import HadoopFileSystem, map_concurrently

OUTPUTS = ("daily_metrics", "events_by_type")


class LegacyBackedMetricsTable:
    """A metrics table that falls back to the legacy partitions of ``output``, read in place.

    A legacy partition is used only if both of its outputs have a success marker and ``table`` has
    no partition for that day. Legacy files are never modified.
    """

    def __init__(
        self, spark: SparkSession, legacy_root: str, output: str, table: DayStore
    ) -> None:
        self._spark = spark
        self._folder = legacy_root
        self._output = output
        self._table = table
        self._files = HadoopFileSystem(spark, legacy_root)

    def day_path(self, day: date) -> str:
        """Return the partition path that ``day`` is written to."""
        return self._table.day_path(day)

    def days(self) -> set[date]:
        """Return the days in the current table plus the complete legacy days."""
        return self._table.days() | self._adopted(None).keys()

    def complete_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of ``days`` that is complete in either layout."""
        return set(self.completed_at(days))

    def completed_at(self, days: Collection[date]) -> dict[date, int]:
        """Return the success marker timestamp for each complete day in ``days``."""
        return self._table.completed_at(days) | self._adopted(days)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) from both layouts."""
        current_df = self._table.read(days)
        if not (legacy_days := self._adopted(days)):
            return current_df
        paths = [
            f"{day_partition_path(self._folder, day)}/{self._output}"
            for day in sorted(legacy_days)
        ]
        reader = self._spark.read.schema(current_df.drop("dt").schema)
        dt_col = F.regexp_extract(
            "_metadata.file_path", rf"/dt=([\d-]+)/{self._output}/[^/]+$", 1
        )
        legacy_df = reader.parquet(*paths, recursiveFileLookup=True)
        return current_df.unionByName(legacy_df.withColumn("dt", dt_col.cast("date")))

    def overwrite(
        self,
        df: DataFrame,
        days: Collection[date],
        unless_complete: Collection[date] = (),
    ) -> set[date]:
        """Write ``days`` to the current table, superseding their legacy partitions."""
        days = set(days) - self._adopted(unless_complete).keys()
        return self._table.overwrite(df, days, unless_complete)

    def _adopted(self, days: Collection[date] | None) -> dict[date, int]:
        def get_marker_mtimes(day: date) -> list[int | None]:
            partition_path = day_partition_path(self._folder, day)
            return [
                self._files.modified_at(f"{partition_path}/{name}/{SUCCESS_MARKER}")
                for name in OUTPUTS
            ]

        legacy_days = list_days(self._files, self._folder) - self._table.days()
        mtimes_by_day = map_concurrently(
            get_marker_mtimes,
            legacy_days if days is None else legacy_days.intersection(days),
        )
        return {
            day: min(mtimes)
            for day, mtimes in mtimes_by_day.items()
            if None not in mtimes
        }
