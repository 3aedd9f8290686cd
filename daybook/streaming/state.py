"""Streaming state persisted across micro-batches: day-partitioned logs and running counts."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.frames import cached, count_rows_per_day
from daybook.jobs.compact import compact_days
from daybook.operators.lookup import unseen
from daybook.schemas import LONG, schema
from daybook.sources.day_table import DayTable
from daybook.sources.files import HadoopFileSystem
from daybook.sources.layout import (
    rebalance_by_day,
    one_file_per_day,
    repartition_by_row_counts,
)
from daybook.sources.versioned_table import NO_BATCH, VersionedDayTable

# Compaction interval in batches. Each batch adds files to the partitions it writes to.
COMPACT_EVERY = 100


class BatchLog:
    """A day-partitioned log in which each row is tagged with the ``batch_id`` that appended it.

    This lets a replayed batch distinguish the output of its first attempt from earlier data.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        self._table = DayTable(spark, path, schema(columns, batch_id=LONG))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the given days. The result is valid until the next :meth:`append` completes."""
        self._table.recover()
        return self._table.read(days)

    def append(
        self, df: DataFrame, row_counts: Mapping[date, int], batch_id: int
    ) -> None:
        """Append distinct rows. ``row_counts`` gives an upper bound on the rows per day."""
        tagged_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self._table.append(repartition_by_row_counts(tagged_df, row_counts))
        if _should_compact(batch_id):
            compact_days(self._table, row_counts)

    def first_sightings(
        self, keys: DataFrame, batch_id: int
    ) -> tuple[DataFrame, set[date]]:
        """Log and return the ``keys`` absent from earlier batches, plus the days of all ``keys``."""
        with cached(keys.distinct()) as distinct_df:
            if row_counts := count_rows_per_day(distinct_df):
                new_keys_df = unseen(
                    distinct_df,
                    self.read(row_counts),
                    keys.columns,
                    sum(row_counts.values()),
                )
                self.append(new_keys_df, row_counts, batch_id)
        return self.read(row_counts).filter(F.col("batch_id") == batch_id).drop(
            "batch_id"
        ), set(row_counts)


@dataclass(frozen=True)
class _CommitState:
    last_batch: int = NO_BATCH
    last_attempt: int = 0
    unfinished_attempts: Sequence[int] = ()
    note: int | None = None


class CommittedLog:
    """A day-partitioned, append-only log with atomic, exactly-once batch commits.

    Each row is tagged with its write attempt number, and a small progress file tracks which
    attempts have committed, so a batch never needs to scan the output of earlier batches.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        self._table = DayTable(spark, path, schema(columns, attempt=LONG))
        self._files = HadoopFileSystem(spark, path)
        self._progress_file = f"{path}/_progress.json"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        return batch_id <= self._progress().last_batch

    def note(self) -> int | None:
        """Return the metadata value stored with the last commit."""
        return self._progress().note

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the committed rows for the given days, or for all days by default."""
        state = self._progress()
        attempt = F.col("attempt")
        is_committed = (attempt <= state.last_attempt) & ~attempt.isin(
            *state.unfinished_attempts
        )
        return self._table.read(days).filter(is_committed).drop("attempt")

    def recover(self) -> None:
        """Complete an interrupted compaction. The stream calls this before reading the log."""
        self._table.recover()

    def append(
        self,
        df: DataFrame,
        days: Collection[date],
        batch_id: int,
        note: int | None = None,
    ) -> None:
        """Append and commit a batch covering ``days``, preserving the caller's partitioning."""
        old_state = self._progress()
        attempt = old_state.last_attempt + 1
        new_state = replace(old_state, last_attempt=attempt)
        self._record(
            replace(
                new_state, unfinished_attempts=[*old_state.unfinished_attempts, attempt]
            )
        )
        self._table.append(df.withColumn("attempt", F.lit(attempt).cast("long")))
        self._record(replace(new_state, last_batch=batch_id, note=note))
        if _should_compact(batch_id):
            self._compact(days)

    def _compact(self, days: Collection[date]) -> None:
        compact_days(self._table, days)

    def _progress(self) -> _CommitState:
        if not self._files.exists(self._progress_file):
            return _CommitState()
        return _CommitState(**json.loads(self._files.read_text(self._progress_file)))

    def _record(self, state: _CommitState) -> None:
        self._files.publish_text(self._progress_file, json.dumps(asdict(state)))


class ChangeLogTable(CommittedLog):
    """A day-partitioned table of distinct rows, stored as a change log of inserts and deletes.

    Each batch writes only changed rows. Compaction removes matching insert/delete pairs.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType) -> None:
        super().__init__(spark, path, schema(columns, sign=LONG))
        self._columns = columns.names

    def read(
        self,
        days: Collection[date] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows. ``prefilter`` may filter the log by key before aggregation."""
        return self._balance(prefilter(super().read(days))).drop("sign")

    def exchange(
        self, old: DataFrame, new: DataFrame, days: Collection[date], batch_id: int
    ) -> None:
        """Commit a batch that replaces the existing rows ``old`` with ``new``."""
        changes_df = old.withColumn("sign", F.lit(-1)).unionByName(
            new.withColumn("sign", F.lit(1))
        )
        self.append(rebalance_by_day(self._balance(changes_df)), days, batch_id)

    def _balance(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(self._columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )

    def _compact(self, days: Collection[date]) -> None:
        days = self._table.days().intersection(days)
        current_df = self.read(days).selectExpr("*", "1L AS sign", "0L AS attempt")
        self._table.rewrite(rebalance_by_day(current_df), days)


def upsert_counts(
    table: VersionedDayTable,
    deltas_df: DataFrame,
    count_columns: Sequence[str],
    days: Collection[date],
    batch_id: int,
) -> None:
    """Upsert ``deltas_df`` into ``table``, summing ``count_columns`` keyed by all other columns.

    The batch ID is committed atomically with the totals. Check ``has_batch`` before processing
    the batch.
    """
    key_columns = [name for name in table.schema.names if name not in count_columns]
    combined_df = table.read(days).unionByName(deltas_df.select(*table.schema.names))
    totals_df = combined_df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    table.overwrite(one_file_per_day(totals_df), days, batch_id=batch_id)


def _should_compact(batch_id: int) -> bool:
    return (batch_id + 1) % COMPACT_EVERY == 0
