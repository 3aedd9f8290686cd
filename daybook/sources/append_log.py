"""Append-only Parquet tables."""

from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.frames import create_small_df
from daybook.sources.files import HadoopFileSystem

_PAGE_PREFIX = "appended-"
_COMPACTED = "_folded"


class AppendLog:
    """A table that writes each append to its own directory, so concurrent writers never conflict.

    Appends are grouped into one page (a parent directory) per day. Once a page can no longer
    receive writes, a compacted copy of it is written. Readers prefer that copy, so file listing
    scales with the number of days rather than the number of appends.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)

    def append(self, df: DataFrame, today: date | None = None) -> None:
        """Append rows. The first append of each day also compacts pages older than yesterday."""
        today = today or datetime.now(UTC).date()
        page_path = f"{self.path}/{_PAGE_PREFIX}{today}"
        is_first_append = not self._files.exists(page_path)
        df.select(*self.schema.names).write.parquet(f"{page_path}/{uuid4().hex}")
        if is_first_append:
            self._fold(before=f"{_PAGE_PREFIX}{today - timedelta(1)}")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        compacted_paths = self._folded()
        return self._scan(
            [compacted_paths.get(name, f"{self.path}/{name}") for name in self._pages()]
        )

    def _fold(self, before: str) -> None:
        closed_pages = {name for name in self._pages() if _PAGE_PREFIX < name < before}
        for name in closed_pages - self._folded().keys():
            page_df = self._scan([f"{self.path}/{name}"]).hint("rebalance")
            page_df.write.parquet(f"{self.path}/{_COMPACTED}/{name}/{uuid4().hex}")

    def _pages(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.path)
            if not name.startswith(("_", "."))
        ]

    def _folded(self) -> dict[str, str]:
        """Map each successfully compacted page to the path of a compacted copy."""
        markers = self._files.matching(f"{self.path}/{_COMPACTED}", "*/*/_SUCCESS")
        return {marker.split("/")[-3]: marker.rpartition("/")[0] for marker in markers}

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
