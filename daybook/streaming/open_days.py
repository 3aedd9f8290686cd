"""Ingestion for short trigger intervals, where scanning a day's keys per batch is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import cached
from daybook.functions.times import DAY, day_start_epoch
from daybook.operators.dedup import with_ingested_at
from daybook.schemas import CURATED_EVENT_SCHEMA, EVENT_KEY, STRING, schema
from daybook.sources.layout import repartition_by_row_counts
from daybook.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from daybook.streaming.state import CommittedLog

# Values of the arrival column: whether a record landed within its day's arrival window.
IN_TIME = "in_time"
OUT_OF_TIME = "out_of_time"

_MICROS = 10**6
_ARRIVAL_SCHEMA = schema(CURATED_EVENT_SCHEMA, arrival=STRING)


class OpenDaysStream(StreamJob):
    """Appends each valid event once, deduplicating within a watermark using Spark's state store.

    A day's arrival window runs from the previous day until ``grace_days`` after the day ends. This
    bounds the delay between duplicates and lets a watermark evict their keys. The watermark uses
    arrival time, so producer clock skew can't affect it. Valid records that land outside the window
    are flagged ``OUT_OF_TIME`` and stored without deduplication. The same applies to files whose
    timestamp is behind the watermark (e.g. after a move), since their keys may have been evicted.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        options: StreamOptions = DEFAULT_OPTIONS,
        grace_days: int = 2,
    ) -> None:
        super().__init__(job_dir, options)
        self.table = CommittedLog(spark, f"{job_dir}/events", _ARRIVAL_SCHEMA)
        self._open_seconds = (2 + grace_days) * DAY

    def settings(self) -> dict[str, str | int]:
        return self.options.large_state()

    def prepare(self, records_df: DataFrame) -> DataFrame:
        window_start = day_start_epoch() - DAY
        is_open = F.col("landed_at").between(
            F.timestamp_seconds(window_start),
            F.timestamp_seconds(window_start + self._open_seconds),
        )
        valid_df = self.options.policy.valid(records_df).withColumn("is_open", is_open)
        deduped_df = (
            valid_df.filter("is_open")
            .withWatermark("landed_at", f"{self._open_seconds + 1} seconds")
            .dropDuplicatesWithinWatermark(EVENT_KEY)
        )
        # Spark silently drops rows behind the watermark, so add a branch that bypasses deduplication.
        return deduped_df.withColumn("is_first", F.lit(True)).unionByName(
            valid_df.withColumn("is_first", F.lit(False))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        landed_micros = F.unix_micros("landed_at")
        with cached(batch_df):
            # Run this on replays too: Spark commits its state only if the batch is consumed.
            day_stats = (
                batch_df.groupBy("dt").agg(F.count("*"), F.max(landed_micros)).collect()
            )
            if self.table.has_batch(batch_id):
                return
            max_landed_micros = self.table.note() or 0
            # Spark's own watermark starts at 0, and stays at least a second behind this one.
            watermark = max(max_landed_micros - self._open_seconds * _MICROS, _MICROS)
            is_on_time = F.col("is_open") & (landed_micros >= watermark)
            output_df = with_ingested_at(
                batch_df.filter(is_on_time == F.col("is_first"))
            ).withColumn("arrival", F.when(is_on_time, IN_TIME).otherwise(OUT_OF_TIME))
            row_counts = {day: count for day, count, _ in day_stats}
            max_landed_micros = max(
                [max_landed_micros, *(day_max for *_, day_max in day_stats)]
            )
            self.table.append(
                repartition_by_row_counts(output_df, row_counts),
                row_counts,
                batch_id,
                note=max_landed_micros,
            )
