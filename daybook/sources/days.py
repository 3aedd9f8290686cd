"""Protocols and partition path helpers for day-partitioned data."""

import math
import re
from collections.abc import Collection, Iterable
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from daybook.frames import count_rows_per_day
from daybook.functions.times import is_in_days
from daybook.sources.files import HadoopFileSystem

_DAY_PARTITION_PATTERN = re.compile(r"dt=(\d{4}-\d{2}-\d{2})")

# Typical size of a raw record serialized as a JSON line.
_RECORD_BYTES = 128


class DaySource(Protocol):
    """A data source that can be read by day."""

    def days(self) -> set[date]:
        """Return the available days, including empty ones."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default)."""

    def day_path(self, day: date) -> str:
        """Return the location of a day's data, for audit records and messages."""


class RawSource(DaySource, Protocol):
    """An input source for the ingest job."""

    def sizes(self, days: Collection[date]) -> dict[date, int]:
        """Return each day's approximate size in bytes when serialized as JSON Lines."""


class DayStore(DaySource, Protocol):
    """A table that overwrites whole day partitions and tracks their completion."""

    def complete_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of ``days`` whose last write completed."""

    def completed_at(self, days: Collection[date]) -> dict[date, int]:
        """Return the completion time in epoch milliseconds for each complete day in ``days``."""

    def overwrite(
        self,
        df: DataFrame,
        days: Collection[date],
        unless_complete: Collection[date] = (),
    ) -> set[date]:
        """Overwrite ``days`` with ``df`` and mark them complete, emptying days that get no rows.

        A day in ``unless_complete`` is skipped if another run has already completed it.
        Returns the days that were written.
        """


class DayView:
    """Adapts a DataFrame with a ``dt`` column, such as a catalog table, for use as job input."""

    def __init__(
        self, df: DataFrame, name: str, days: Iterable[date] | None = None
    ) -> None:
        self._rows = df
        self._name = name
        self._days = None if days is None else set(days)

    def days(self) -> set[date]:
        """Return the days passed to the constructor, defaulting to those that have rows."""
        return set(self._row_counts if self._days is None else self._days)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days using a filter that is pushed down to the scan."""
        return self._rows if days is None else self._rows.filter(is_in_days(days))

    def day_path(self, day: date) -> str:
        """Return a partition path built from the view name and ``day``."""
        return day_partition_path(self._name, day)

    def sizes(self, days: Collection[date]) -> dict[date, int]:
        """Estimate sizes from row counts. Large views should be partitioned by ``dt``."""
        return {day: self._row_counts.get(day, 0) * _RECORD_BYTES for day in days}

    def completed_at(self, days: Collection[date]) -> dict[date, int]:
        """Return an empty dict, since views don't track write times."""
        return {}

    @cached_property
    def _row_counts(self) -> dict[date, int]:
        return count_rows_per_day(self._rows)


def find_up_to_date_days(
    source: DayStore, targets: Iterable[DayStore], days: Collection[date]
) -> set[date]:
    """Return the ``days`` that are complete in all ``targets`` and no older than in ``source``.

    Checks the tables rather than the ledger, because a killed run leaves no ledger entry.
    """
    built_at = dict.fromkeys(days, math.inf)
    for target in targets:
        completed_at = target.completed_at(built_at)
        built_at = {
            day: min(built_at[day], timestamp)
            for day, timestamp in completed_at.items()
        }
    source_updated_at = source.completed_at(built_at)
    return {
        day
        for day, timestamp in built_at.items()
        if timestamp >= source_updated_at.get(day, 0)
    }


def parse_days(days: Iterable[date | str]) -> set[date]:
    """Convert dates or YYYY-MM-DD strings to a set of dates."""
    return {date.fromisoformat(str(day)) for day in days}


def day_partition_path(root: str, day: date) -> str:
    """Return the partition path for ``day`` under ``root``."""
    return f"{root}/dt={day.isoformat()}"


def list_days(fs: HadoopFileSystem, root: str) -> set[date]:
    """Return the days that have a partition directory under ``root``."""
    matches = map(_DAY_PARTITION_PATTERN.fullmatch, fs.names(root))
    return parse_days(match[1] for match in matches if match)
