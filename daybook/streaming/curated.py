"""Streaming jobs that populate the curated table and the daily metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import cached, count_rows_per_day
from daybook.jobs.corrections import insert_if_absent, merge_deliveries
from daybook.operators.changes import find_changes
from daybook.operators.dedup import (
    deduplicate_events,
    select_deduplicated_events,
    with_ingested_at,
    deduplicate_with_counts,
)
from daybook.operators.lookup import should_prefilter, prefilter_by_keys
from daybook.operators.metrics import as_daily_metrics, zero_fill_days
from daybook.schemas import (
    CHANGED_EVENT_SCHEMA,
    DAILY_METRICS_SCHEMA,
    EVENT_SCHEMA,
    EVENT_KEY,
    added_columns,
)
from daybook.sources.day_table import DayTable
from daybook.sources.lake import Lake
from daybook.sources.versioned_table import VersionedDayTable
from daybook.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from daybook.streaming.state import BatchLog, upsert_counts


class IngestStream(StreamJob):
    """Appends each valid event to the curated table once, from the first batch containing it."""

    def __init__(
        self, curated: DayTable, job_dir: str, options: StreamOptions = DEFAULT_OPTIONS
    ) -> None:
        super().__init__(job_dir, options)
        self.table = curated

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return self.options.policy.valid(records_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = deduplicate_events(batch_df, *added_columns(self.table.schema))
        insert_if_absent(self.table, with_ingested_at(events_df), EVENT_KEY)


class LateMergeStream(StreamJob):
    """Upserts late-arriving records into a lake's curated table and restates the affected days."""

    def __init__(self, lake: Lake, job_dir: str) -> None:
        super().__init__(job_dir)
        self.table = lake.plain_curated
        self._lake = lake

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_deliveries(self._lake, batch_df)


class DailyMetricsStream(StreamJob):
    """Maintains event totals and exact daily active users, consistent with batch ingestion.

    An earlier duplicate that arrives out of order can reassign an event to another user. To avoid
    rewriting partitions, each new or superseding record is appended to a change log along with the
    user it replaces. Metrics are then updated incrementally from the net change for only the users
    affected by the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(job_dir, options)
        self.table = VersionedDayTable(
            spark, f"{job_dir}/daily_metrics", DAILY_METRICS_SCHEMA
        )
        self._changes = BatchLog(spark, f"{job_dir}/changes", CHANGED_EVENT_SCHEMA)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return self.options.policy.tidied(records_df).select(*EVENT_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        with cached(
            deduplicate_with_counts(batch_df, self.options.policy.allowed_types)
        ) as deduped_df:
            row_counts = count_rows_per_day(deduped_df)
            max_events = sum(row_counts.values())
            changes_df = find_changes(
                self._changes.read(row_counts),
                select_deduplicated_events(deduped_df),
                max_events,
            )
            self._changes.append(changes_df, row_counts, batch_id)
        deltas_df = zero_fill_days(
            _compute_metric_deltas(
                self._changes.read(row_counts), batch_id, max_events
            ),
            row_counts,
        )
        upsert_counts(
            self.table,
            as_daily_metrics(deltas_df),
            ["total_events", "dau"],
            row_counts,
            batch_id,
        )


def _compute_metric_deltas(
    changes_df: DataFrame, batch_id: int, max_events: int
) -> DataFrame:
    """Compute the daily metric deltas for a batch that changes at most ``max_events`` events."""
    entries_df = changes_df.selectExpr(
        "dt",
        "batch_id",
        "stack(2, user_id, 1, stored_user_id, -1) AS (user_id, events)",
    ).dropna()
    is_current_batch = F.col("batch_id") == batch_id
    if should_prefilter(changes_df, max_events):
        entries_df = prefilter_by_keys(
            entries_df,
            entries_df.filter(is_current_batch),
            ["dt", "user_id"],
            2 * max_events,
        )
    current_count = F.col("now")
    previous_count = F.col("before")
    user_counts_df = entries_df.groupBy("dt", "user_id").agg(
        F.sum("events").alias("now"),
        F.sum(F.when(is_current_batch, 0).otherwise(F.col("events"))).alias("before"),
    )
    return user_counts_df.groupBy("dt").agg(
        F.sum(current_count - previous_count).alias("total_events"),
        (F.count_if(current_count > 0) - F.count_if(previous_count > 0)).alias("dau"),
    )
