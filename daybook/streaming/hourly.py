"""Streaming hourly aggregations. In their tables, ``dt`` is the UTC date of the hourly window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import cached, count_rows_per_day, run_concurrently
from daybook.functions.rules import is_rejected
from daybook.functions.times import (
    SECONDS_PER_HOUR,
    has_valid_timestamp,
    to_utc_date,
    to_utc_hour,
)
from daybook.schemas import (
    DATE,
    DOUBLE,
    LANDED_EVENT_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from daybook.sources.layout import rebalance_by_day, one_file_per_day
from daybook.sources.versioned_table import VersionedDayTable
from daybook.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from daybook.streaming.state import BatchLog, CommittedLog, upsert_counts

_QUALITY_SCHEMA = schema(
    dt=DATE, landed_hour=TIMESTAMP, raw=LONG, rejected=LONG, reject_rate=DOUBLE
)
_HOUR_AND_TYPE_SCHEMA = schema(dt=DATE, hour_start=TIMESTAMP, event_type=STRING)
_TYPE_COUNTS_SCHEMA = schema(_HOUR_AND_TYPE_SCHEMA, events=LONG, late_rows=LONG)
_COUNTED_KEY_SCHEMA = schema(_HOUR_AND_TYPE_SCHEMA, filed_on=DATE, event_id=LONG)


class QualityStream(StreamJob):
    """Tracks record volume and rejection rate per arrival hour.

    State is only one row per hour, so Spark's state store can retain it without a watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(job_dir, options)
        self.table = VersionedDayTable(
            spark, f"{job_dir}/hourly_quality", _QUALITY_SCHEMA
        )

    def settings(self) -> dict[str, str | int]:
        # Use few state partitions: each writes a file per batch, and only hourly counts are shuffled.
        return {"spark.sql.shuffle.partitions": 4}

    def prepare(self, records_df: DataFrame) -> DataFrame:
        landed_seconds = F.unix_seconds("landed_at")
        policy = self.options.policy
        rejected_count = F.count_if(is_rejected(policy.allowed_types))
        return (
            policy.tidied(records_df)
            .groupBy(
                to_utc_date(landed_seconds).alias("day"),
                to_utc_hour(landed_seconds).alias("landed_hour"),
            )
            .agg(F.count("*").alias("raw"), rejected_count.alias("rejected"))
            .withColumnRenamed("day", "dt")
            .withColumn("reject_rate", F.col("rejected") / F.col("raw"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            row_counts = count_rows_per_day(updates_df)
            unchanged_df = self.table.read(row_counts).join(
                updates_df, "landed_hour", "left_anti"
            )
            self.table.overwrite(
                one_file_per_day(updates_df.unionByName(unchanged_df)), row_counts
            )


class TypeCountsStream(StreamJob):
    """Counts distinct events per type and hourly event-time window, until the window closes.

    Records that arrive more than ``grace_hours`` after their window ends are routed to the
    ``late_rows`` table. Lateness is based on each record's own arrival time: with a watermark, one
    producer whose clock runs ahead would close the windows for all other producers.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: StreamOptions = DEFAULT_OPTIONS,
        grace_hours: int = 2,
    ) -> None:
        super().__init__(job_dir, options)
        self.table = VersionedDayTable(
            spark, f"{job_dir}/hourly_counts", _TYPE_COUNTS_SCHEMA
        )
        self.late_rows = CommittedLog(
            spark, f"{job_dir}/late_rows", LANDED_EVENT_SCHEMA
        )
        self._counted = BatchLog(spark, f"{job_dir}/counted", _COUNTED_KEY_SCHEMA)
        self._open_seconds = (1 + grace_hours) * SECONDS_PER_HOUR

    def prepare(self, records_df: DataFrame) -> DataFrame:
        late_cutoff = to_utc_hour(F.floor("event_ts") + self._open_seconds)
        valid_df = self.options.policy.valid(records_df).filter(has_valid_timestamp())
        return valid_df.withColumn("is_late", F.col("landed_at") > late_cutoff)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        is_late = F.col("is_late")

        def write_late_records(late_df: DataFrame) -> set[date]:
            if not self.late_rows.has_batch(batch_id):
                self.late_rows.append(
                    rebalance_by_day(late_df), count_rows_per_day(late_df), batch_id
                )
            return set(count_rows_per_day(_select_dedup_keys(late_df)))

        def deduplicate_on_time_keys() -> tuple[DataFrame, set[date]]:
            return self._counted.first_sightings(
                _select_dedup_keys(batch_df.filter(~is_late)), batch_id
            )

        with cached(batch_df.filter(is_late)) as late_df:
            results = run_concurrently(
                batch_df.sparkSession,
                lambda: write_late_records(late_df),
                deduplicate_on_time_keys,
            )
            late_days, (new_keys_df, on_time_days) = results
            deltas_df = new_keys_df.selectExpr(
                "*", "1 AS events", "0 AS late_rows"
            ).unionByName(
                _select_dedup_keys(late_df).selectExpr(
                    "*", "0 AS events", "1 AS late_rows"
                )
            )
            upsert_counts(
                self.table,
                deltas_df,
                ["events", "late_rows"],
                on_time_days | late_days,
                batch_id,
            )


def _select_dedup_keys(records_df: DataFrame) -> DataFrame:
    event_ts = F.col("event_ts")
    time_columns = {
        "filed_on": F.col("dt"),
        "dt": to_utc_date(event_ts),
        "hour_start": to_utc_hour(event_ts),
    }
    return records_df.withColumns(time_columns).select(*_COUNTED_KEY_SCHEMA.names)
