"""JSON sources partitioned by ``dt=YYYY-MM-DD``: raw events and pre-ledger audit files."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from daybook.frames import create_small_df
from daybook.functions.json_text import get_string_at_path
from daybook.schemas import (
    DATE,
    EVENT_SCHEMA,
    LANDED_EVENT_SCHEMA,
    RAW_LINE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    schema,
)
from daybook.sources.days import day_partition_path, list_days
from daybook.sources.file_edits import replace_files, source_file
from daybook.sources.files import HadoopFileSystem, map_concurrently

_PARTITIONED_TEXT_SCHEMA = schema(value=STRING, dt=DATE)

# By default, Spark's file stream source ignores files over a week older than the newest file.
_UNLIMITED_FILE_AGE = "365000d"

# Compression codec by file extension.
_CODECS = {
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".gz": "gzip",
    ".lz4": "lz4",
    ".snappy": "snappy",
    ".zst": "org.apache.hadoop.io.compress.ZStandardCodec",
}


class PartitionedJsonSource:
    """The raw layer: JSON Lines files, read in permissive mode with a fixed schema.

    A field of the wrong type becomes null, a malformed line becomes a row of nulls, and an array
    yields one row per object. A record's day comes from its partition, regardless of its content.
    Each of ``extra_fields`` adds a string column whose value never affects parsing of other fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_fields: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._extras = {
            name: field_path.partition(".")
            for name, field_path in (extra_fields or {}).items()
        }
        variant_fields = {key: VariantType() for key, _, _ in self._extras.values()}
        self._record = schema(RECORD_SCHEMA, **variant_fields, dt=DATE)

    def day_path(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return day_partition_path(self.path, day)

    def days(self) -> set[date]:
        """Return the days that have at least one data file. Empty directories are ignored."""
        has_file_by_day = map_concurrently(
            self._has_file, list_days(self._files, self.path)
        )
        return {day for day, has_file in has_file_by_day.items() if has_file}

    def sizes(self, days: Collection[date]) -> dict[date, int]:
        """Return the size of each day's partition in bytes."""
        return map_concurrently(lambda day: self._files.size(self.day_path(day)), days)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) without validation."""
        return self.read_landed(days).drop("landed_at")

    def read_landed(self, days: Collection[date] | None = None) -> DataFrame:
        """Read records with ``landed_at``, the modification time of their source file."""
        if paths := self._folders(days):
            return self._landed(self._scan("json", self._record, paths))
        output_schema = schema(
            LANDED_EVENT_SCHEMA, **dict.fromkeys(self._extras, STRING)
        )
        return create_small_df(self.spark, [], output_schema)

    def read_lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Read unparsed lines. ``line_id`` is a hash of each line's file path and position."""
        lines_df = self.read_with_file(days)
        return lines_df.withColumn("line_id", F.xxhash64("file", "position")).select(
            RAW_LINE_SCHEMA.names
        )

    def read_with_file(self, days: Collection[date] | None = None) -> DataFrame:
        """Read ``line_text`` with ``dt``, ``file`` and an increasing ``position`` in that file."""
        return self._lines(self._folders(days))

    def edit(
        self, files_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the lines of each ``file`` in ``files_df``, in place.

        File names, modification times, compression and line order are preserved, so streaming
        queries don't treat the files as new.
        """
        files_by_codec: dict[str, list[str]] = {}
        for (file,) in files_df.select("file").distinct().collect():
            files_by_codec.setdefault(
                _CODECS.get(PurePosixPath(file).suffix, "none"), []
            ).append(file)
        for codec, target_files in files_by_codec.items():
            lines_df = transform(
                self._lines([unquote(file) for file in target_files])
            ).drop("dt")
            replace_files(lines_df, target_files, self.path, "text", compression=codec)

    def read_stream(self, **options: str | int) -> DataFrame:
        """Stream the records of :meth:`read_landed` with options such as ``maxBytesPerTrigger``."""
        reader = self.spark.readStream.schema(self._record).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return self._landed(reader.options(**options).json(self.path))

    def land(self, lines_df: DataFrame) -> None:
        """Append ``line_text`` unchanged to its ``dt`` partition, as one new file per task."""
        lines_df.select("dt", "line_text").write.partitionBy("dt").mode("append").text(
            self.path
        )

    def _folders(self, days: Collection[date] | None) -> list[str]:
        existing_days = list_days(self._files, self.path)
        return [
            self.day_path(day)
            for day in sorted(existing_days)
            if days is None or day in days
        ]

    def _scan(
        self, file_format: str, read_schema: StructType, paths: list[str]
    ) -> DataFrame:
        return self.spark.read.load(paths, file_format, read_schema, basePath=self.path)

    def _lines(self, paths: list[str]) -> DataFrame:
        if not paths:
            output_schema = schema(
                dt=DATE, file=STRING, position=STRING, line_text=STRING
            )
            return create_small_df(self.spark, [], output_schema)
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        return self._scan("text", _PARTITIONED_TEXT_SCHEMA, paths).select(
            "dt",
            source_file(),
            position.alias("position"),
            F.col("value").alias("line_text"),
        )

    def _landed(self, records_df: DataFrame) -> DataFrame:
        landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
        extra_columns = [
            get_string_at_path(records_df[key], nested_path).alias(name)
            for name, (key, _, nested_path) in self._extras.items()
        ]
        return records_df.select(*EVENT_SCHEMA.names, landed_at, *extra_columns)

    def _has_file(self, day: date) -> bool:
        names = self._files.names(self.day_path(day))
        return any(not name.startswith(("_", ".")) for name in names)


def read_audit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``dt=YYYY-MM-DD/<job>.json`` files under ``path`` as rows of dt, job and body.

    Spark skips zero-byte files when scanning, so those are added from the input file listing.
    """
    text_df = spark.read.schema(_PARTITIONED_TEXT_SCHEMA).text(
        path, wholetext=True, pathGlobFilter="*.json"
    )
    file_entries = [
        {
            "dt": date.fromisoformat(file.parent.name.removeprefix("dt=")),
            "job": file.stem,
        }
        for file in map(PurePosixPath, text_df.inputFiles())
    ]
    bodies_df = text_df.select(
        "dt",
        F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("job"),
        F.col("value").alias("body"),
    )
    listing_df = create_small_df(spark, file_entries, schema(dt=DATE, job=STRING))
    return listing_df.join(bodies_df, ["dt", "job"], "left").fillna({"body": ""})
