"""Base class and shared options for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daybook.frames import clone_session
from daybook.operators.policy import DEFAULT_POLICY, IngestPolicy

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamOptions:
    """A stream's ingest policy and the number of state store partitions for large state.

    The checkpoint fixes ``state_partitions`` on the first run, so size it for the largest expected
    state. It defaults to the session's shuffle partition count.
    """

    policy: IngestPolicy = DEFAULT_POLICY
    state_partitions: int | None = None

    def large_state(self) -> dict[str, str | int]:
        """Return the Spark settings for state that doesn't fit in memory."""
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return settings


DEFAULT_OPTIONS = StreamOptions()


class StreamJob(ABC):
    """Base class for jobs that update tables from a stream of raw records in micro-batches.

    The checkpoint and the job's own tables share ``job_dir``, because neither is usable without
    the other. Jobs that accept arbitrarily late events can't evict per-event state with a
    watermark, so they store it in day-partitioned tables instead: executors hold none of it, and
    each batch reads only the partitions it affects. Spark replays the last batch after an
    interruption, so :meth:`apply` must be idempotent, even after a partial failure.
    """

    output_mode = "update"

    def __init__(self, job_dir: str, options: StreamOptions = DEFAULT_OPTIONS) -> None:
        self.options = options
        self._checkpoint = f"{job_dir}/checkpoint"

    def settings(self) -> dict[str, str | int]:
        """Return job-specific Spark settings, such as state store sizing."""
        return {}

    def session(self, spark: SparkSession) -> SparkSession:
        """Return the session for reading input, cloning ``spark`` if the job overrides settings."""
        return (
            clone_session(spark, settings) if (settings := self.settings()) else spark
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return records_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer. The caller sets the trigger and calls ``start``."""
        writer = self.prepare(records_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self.apply).option(
            "checkpointLocation", self._checkpoint
        )

    def catch_up(self, records_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(records_df).trigger(availableNow=True).start().awaitTermination()
