"""Streaming jobs that track active users and new users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import cached, count_rows_per_day
from daybook.functions.times import has_valid_timestamp, to_period_index, to_utc_date
from daybook.operators.lookup import prefilter_if_large
from daybook.schemas import DATE, LONG, TIMESTAMP, schema
from daybook.sources.day_table import SUCCESS_MARKER
from daybook.sources.files import HadoopFileSystem
from daybook.sources.layout import repartition_by_row_counts
from daybook.sources.versioned_table import VersionedDayTable
from daybook.streaming.job import DEFAULT_OPTIONS, StreamJob, StreamOptions
from daybook.streaming.state import BatchLog, CommittedLog, upsert_counts

# One-hour windows that slide every 15 minutes.
_SLIDE_SECONDS = 900
_SLIDES_PER_WINDOW = 4
# The windows of a 12-hour span fit into a single 64-bit bitmask.
_WINDOWS_PER_SPAN = 48

_USER_SPAN_SCHEMA = schema(dt=DATE, span=LONG, user_id=LONG)
_ACTIVE_USERS_SCHEMA = schema(dt=DATE, window_start=TIMESTAMP, active_users=LONG)
_NEW_USER_SCHEMA = schema(dt=DATE, user_id=LONG, first_landed_at=TIMESTAMP)


class ActiveUsersStream(StreamJob):
    """Maintains exact distinct user counts per one-hour event-time window, sliding every 15 minutes.

    The state is a bitmask per user and 12-hour span, with one bit per window. A window's count is
    incremented only when a batch sets a user's bit for the first time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: StreamOptions = DEFAULT_OPTIONS
    ) -> None:
        super().__init__(folder, options)
        self.table = VersionedDayTable(
            spark, f"{folder}/active_users", _ACTIVE_USERS_SCHEMA
        )
        self._presence = BatchLog(
            spark, f"{folder}/presence", schema(_USER_SPAN_SCHEMA, windows=LONG)
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        latest_window = to_period_index(F.col("event_ts"), _SLIDE_SECONDS)
        windows = F.array(
            *(latest_window - offset for offset in range(_SLIDES_PER_WINDOW))
        )
        valid_df = self.options.policy.valid(records).filter(has_valid_timestamp())
        return valid_df.select("user_id", F.explode(windows).alias("number"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        span = to_period_index(F.col("number"), _WINDOWS_PER_SPAN)
        window_bit = F.expr(f"shiftleft(1L, int(pmod(number, {_WINDOWS_PER_SPAN})))")
        presence_df = (
            batch.groupBy(span.alias("span"), "user_id")
            .agg(F.bit_or(window_bit).alias("windows"))
            .withColumn(
                "dt", to_utc_date(F.col("span") * _WINDOWS_PER_SPAN * _SLIDE_SECONDS)
            )
        )
        with cached(presence_df):
            day_counts = count_rows_per_day(presence_df)
            self._presence.append(presence_df, day_counts, batch_id)
            previous_df = self._presence.read(day_counts).filter(
                F.col("batch_id") < batch_id
            )
            previous_df = prefilter_if_large(
                previous_df,
                presence_df,
                _USER_SPAN_SCHEMA.names,
                sum(day_counts.values()),
            )
            upsert_counts(
                self.table,
                _count_new_users_per_window(presence_df, previous_df),
                ["active_users"],
                day_counts,
                batch_id,
            )


def _count_new_users_per_window(
    presence_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Count the users per window whose bit is set in ``presence_df`` but not in ``previous_df``."""
    known_df = previous_df.selectExpr(
        *_USER_SPAN_SCHEMA.names, "0 AS windows", "windows AS known"
    )
    combined_df = presence_df.withColumn("known", F.lit(0)).unionByName(known_df)
    new_bits = F.bit_or("windows").bitwiseAND(F.bitwise_not(F.bit_or("known")))
    per_user_df = combined_df.groupBy(*_USER_SPAN_SCHEMA.names).agg(
        new_bits.alias("windows")
    )
    bit_position = F.explode(F.sequence(F.lit(0), F.lit(_WINDOWS_PER_SPAN - 1)))
    window_start = F.timestamp_seconds(
        (F.col("span") * _WINDOWS_PER_SPAN + F.col("position")) * _SLIDE_SECONDS
    )
    return (
        per_user_df.withColumn("position", bit_position)
        .filter(F.bit_get("windows", "position") == 1)
        .groupBy("dt", window_start.alias("window_start"))
        .agg(F.count("*").alias("active_users"))
    )


class NewUsersStream(StreamJob):
    """Emits each user who has a valid record and is absent from ``history_df`` exactly once.

    All known users are keys in Spark's state store, so a batch looks up only the users it contains.
    The history is read once, when the job is first started, and seeds the state in the first batch.
    Batches must be processed in arrival order for ``first_landed_at`` to be the earliest arrival.
    In the output table, ``dt`` is ``first_landed_at`` truncated to the month.
    """

    def __init__(
        self,
        history_df: DataFrame,
        folder: str,
        options: StreamOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(folder, options)
        spark = history_df.sparkSession
        self._old_users = f"{folder}/old_users"
        if not HadoopFileSystem(spark, folder).exists(
            f"{self._old_users}/{SUCCESS_MARKER}"
        ):
            history_df.select("user_id").distinct().write.mode("overwrite").parquet(
                self._old_users
            )
        self.table = CommittedLog(spark, f"{folder}/new_users", _NEW_USER_SCHEMA)

    def settings(self) -> dict[str, str | int]:
        return self.options.large_state()

    def prepare(self, records: DataFrame) -> DataFrame:
        existing_df = records.sparkSession.readStream.schema(
            schema(user_id=LONG)
        ).parquet(self._old_users)
        active_df = self.options.policy.valid(records).select("user_id", "landed_at")
        combined_df = active_df.unionByName(existing_df, allowMissingColumns=True)
        # current_timestamp() is constant within a micro-batch, even when the batch is replayed.
        by_user = combined_df.withColumn("batch", F.current_timestamp()).groupBy(
            "user_id"
        )
        is_first_batch = F.min("batch") == F.max("batch")
        return by_user.agg(
            F.min("landed_at").alias("first_landed_at"),
            (F.every(F.isnotnull("landed_at")) & is_first_batch).alias("is_new"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(to_utc_date(F.unix_seconds("first_landed_at")), "month")
        with cached(batch.filter("is_new").withColumn("dt", month)) as new_users_df:
            # Run this action on replays too: Spark commits state only if the batch is consumed.
            month_counts = count_rows_per_day(new_users_df)
            if not self.table.has_batch(batch_id):
                self.table.append(
                    repartition_by_row_counts(new_users_df, month_counts),
                    month_counts,
                    batch_id,
                )
