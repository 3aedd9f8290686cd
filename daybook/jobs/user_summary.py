"""A lifetime summary per user, updated incrementally from new days."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import create_small_df
from daybook.schemas import DATE, LONG, schema
from daybook.sources.days import DaySource, parse_days
from daybook.sources.files import HadoopFileSystem

_COUNT_COLUMNS = ("active_days", "total_events", "purchase_events")
USER_SUMMARY = schema(
    user_id=LONG, first_day=DATE, last_day=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)

_FOLDERS = ("even", "odd")


class UserSummary:
    """A summary table at ``path``, built from ``user_days`` rows. Supports one writer at a time.

    Loads alternate between two folders. Each writes to the inactive folder, then publishes a
    manifest with its load number and all days covered, so an interruption never double-counts a day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = HadoopFileSystem(spark, path)
        self._manifests = f"{path}/_manifests"

    def loaded_days(self) -> set[date]:
        """Return the days included in the summary."""
        return parse_days(self._manifest()["days"])

    def read(self) -> DataFrame:
        """Return the current summary, with one row per user."""
        load_id = self._manifest()["load"]
        if not load_id:
            return create_small_df(self._spark, [], USER_SUMMARY)
        return self._spark.read.schema(USER_SUMMARY).parquet(self._folder(load_id))

    def upsert(self, activity: DaySource, days: Collection[date]) -> set[date]:
        """Merge and return the ``days`` that exist and are not yet loaded. Any load order works."""
        loaded_days = self.loaded_days()
        new_days = activity.days().intersection(days) - loaded_days
        if new_days:
            self._write(
                self.read().unionByName(_to_summary_rows(activity.read(new_days))),
                loaded_days | new_days,
            )
        return new_days

    def rebuild(self, activity: DaySource) -> None:
        """Rebuild the summary from all days. This is the only way to correct a loaded day."""
        days = activity.days()
        self._write(_to_summary_rows(activity.read(days)), days)

    def purge(self, activity: DaySource) -> None:
        """Rebuild both folders so that neither retains users erased from ``activity``."""
        for _ in _FOLDERS:
            self.rebuild(activity)

    def _write(self, partials_df: DataFrame, days: Collection[date]) -> None:
        load_id = self._manifest()["load"] + 1
        summary_df = partials_df.groupBy("user_id").agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        summary_df.write.mode("overwrite").parquet(self._folder(load_id))
        manifest = {"load": load_id, "days": sorted(day.isoformat() for day in days)}
        self._files.publish_text(
            f"{self._manifests}/{load_id:07d}.json", json.dumps(manifest)
        )

    def _folder(self, load_id: int) -> str:
        return f"{self._path}/{_FOLDERS[load_id % 2]}"

    def _manifest(self) -> dict:
        names = [
            name
            for name in self._files.names(self._manifests)
            if name.endswith(".json")
        ]
        if not names:
            return {"load": 0, "days": []}
        return json.loads(self._files.read_text(f"{self._manifests}/{max(names)}"))


def _to_summary_rows(activity_df: DataFrame) -> DataFrame:
    summary_columns = {
        "first_day": F.col("dt"),
        "last_day": F.col("dt"),
        "active_days": F.lit(1),
    }
    return activity_df.withColumns(summary_columns).select(*USER_SUMMARY.names)
