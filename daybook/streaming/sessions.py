"""Streaming sessionization that extends and merges user sessions as late events arrive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import cached
from daybook.functions.times import DAY, has_valid_timestamp, to_utc_date
from daybook.operators.lookup import prefilter_by_keys
from daybook.operators.sessions import SESSION_GAP, build_session_fragments, merge_spans
from daybook.schemas import DATE, LONG, schema
from daybook.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from daybook.streaming.state import BatchLog, ChangeLogTable

# Sentinel partition for sessions long enough to be affected by events over a day from their start.
LONG_SESSIONS_PARTITION = date.max

_SEEN_EVENT_SCHEMA = schema(
    dt=DATE, filed_on=DATE, event_id=LONG, user_id=LONG, event_ts=LONG
)
_SESSION_SCHEMA = schema(
    dt=DATE, user_id=LONG, start_second=LONG, end_second=LONG, events=LONG
)
_SPAN_COLUMN_MAPPING = {"start_second": "start_ts", "end_second": "end_ts"}


class SessionStream(StreamJob):
    """Maintains one row per session, including open sessions, with times in whole epoch seconds.

    Sessions are partitioned by start date. An event can only affect sessions in its own day, the
    two adjacent days or ``LONG_SESSIONS_PARTITION``, so each batch scans just those partitions. It
    sorts only the sessions of users in the batch and writes only the sessions that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(job_dir, options)
        self.table = ChangeLogTable(spark, f"{job_dir}/sessions", _SESSION_SCHEMA)
        self._seen = BatchLog(spark, f"{job_dir}/seen", _SEEN_EVENT_SCHEMA)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        valid_df = self.options.policy.valid(records_df).filter(has_valid_timestamp())
        return valid_df.select(
            to_utc_date(F.col("event_ts")).alias("dt"),
            F.col("dt").alias("filed_on"),
            "event_id",
            "user_id",
            F.floor("event_ts").alias("event_ts"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        new_events_df, event_days = self._seen.first_sightings(batch_df, batch_id)
        if not event_days:
            return
        days = {day + timedelta(offset) for day in event_days for offset in (-1, 0, 1)}
        days.add(LONG_SESSIONS_PARTITION)

        self.table.recover()
        with cached(build_session_fragments(new_events_df)) as fragments_df:
            num_fragments = fragments_df.count()
            existing_df = self.table.read(
                days,
                lambda df: prefilter_by_keys(
                    df, fragments_df, ["user_id"], num_fragments
                ),
            )
            self.table.exchange(
                existing_df, _merge_sessions(existing_df, fragments_df), days, batch_id
            )


def _merge_sessions(sessions_df: DataFrame, fragments_df: DataFrame) -> DataFrame:
    """Merge new session fragments into the existing sessions."""
    spans_df = (
        sessions_df.drop("dt")
        .withColumnsRenamed(_SPAN_COLUMN_MAPPING)
        .unionByName(fragments_df)
    )
    start, end = F.col("start_ts"), F.col("end_ts")
    partition_date = F.when(
        end - start <= DAY - SESSION_GAP, to_utc_date(start)
    ).otherwise(LONG_SESSIONS_PARTITION)
    merged_df = merge_spans(spans_df).withColumns(
        {"dt": partition_date, "start_second": start, "end_second": end}
    )
    return merged_df.select(_SESSION_SCHEMA.names)
