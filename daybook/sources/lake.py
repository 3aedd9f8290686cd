"""The data lake tables that the daily jobs read and write."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.frames import create_small_df
from daybook.operators.policy import IngestPolicy
from daybook.schemas import (
    CURATED_EVENT_SCHEMA,
    DAILY_METRICS_SCHEMA,
    DAY_PARTITION_SCHEMA,
    EVENT_SCHEMA,
    EVENTS_BY_TYPE_SCHEMA,
    LEDGER_SCHEMA,
    STRING,
    schema,
)
from daybook.sources.adopted_metrics import LegacyBackedMetricsTable
from daybook.sources.append_log import AppendLog
from daybook.sources.day_table import DayTable
from daybook.sources.days import DayStore, RawSource, list_days
from daybook.sources.files import HadoopFileSystem
from daybook.sources.json_folders import PartitionedJsonSource
from daybook.sources.settings import SettingsFile
from daybook.sources.versioned_table import VersionedDayTable

# Output tables of the daily run, in write order.
LAYERS = ("curated", "daily_metrics", "events_by_type")


class LayoutError(ValueError):
    """Raised when an operation is incompatible with the lake's layout."""


@dataclass(frozen=True)
class Lake:
    """A data lake with raw and late-arriving input, curated events, metrics and a run ledger."""

    spark: SparkSession
    root: str
    raw: RawSource
    late: DayTable
    curated: DayStore
    daily_metrics: DayStore
    events_by_type: DayStore
    ledger: AppendLog
    settings: SettingsFile
    extra_fields: Mapping[str, str]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        raw: RawSource | None = None,
        versioned: bool = False,
    ) -> Self:
        """Open the lake at ``root``, reading input from ``root/raw`` unless ``raw`` is given.

        Set ``versioned`` for a new lake if runs may write the same day concurrently, or reads may
        overlap with writes. Versioning is detected automatically after the first write. Legacy
        metrics stored in one directory per day are also detected automatically.
        """
        if (
            versioned
            and DayTable(spark, f"{root}/curated", CURATED_EVENT_SCHEMA).days()
        ):
            raise LayoutError(
                f"{root} has plain curated days, which a versioned table would hide"
            )
        versioned = versioned or VersionedDayTable.exists(spark, f"{root}/curated")
        table_cls = VersionedDayTable if versioned else DayTable
        settings = SettingsFile(spark, root)
        extra_fields = settings.read().extra_fields
        extra_types = dict.fromkeys(extra_fields, STRING)
        legacy_days = list_days(HadoopFileSystem(spark, root), f"{root}/metrics")

        def open_metrics_table(name: str, table_schema: StructType) -> DayStore:
            table = table_cls(spark, f"{root}/metrics/{name}", table_schema)
            return (
                LegacyBackedMetricsTable(spark, f"{root}/metrics", name, table)
                if legacy_days
                else table
            )

        return cls(
            spark=spark,
            root=root,
            raw=raw or PartitionedJsonSource(spark, f"{root}/raw", extra_fields),
            late=DayTable(spark, f"{root}/late", schema(EVENT_SCHEMA, **extra_types)),
            curated=table_cls(
                spark, f"{root}/curated", schema(CURATED_EVENT_SCHEMA, **extra_types)
            ),
            daily_metrics=open_metrics_table("daily_metrics", DAILY_METRICS_SCHEMA),
            events_by_type=open_metrics_table("events_by_type", EVENTS_BY_TYPE_SCHEMA),
            ledger=AppendLog(spark, f"{root}/ledger", LEDGER_SCHEMA),
            settings=settings,
            extra_fields=extra_fields,
        )

    def add_fields(self, fields: Mapping[str, str]) -> Self:
        """Add raw record fields to the schema and return the lake with the new columns.

        ``fields`` maps each column name to a dot-separated JSON path. Existing partitions aren't
        rewritten, so the new columns are null for their rows.
        """
        reserved_names = {
            name.lower()
            for name in (*CURATED_EVENT_SCHEMA.names, "landed_at", "file", "position")
        }
        for name, field_path in fields.items():
            is_redefined = self.extra_fields.get(name, field_path) != field_path
            if (
                is_redefined
                or not name.isidentifier()
                or name.lower() in reserved_names
            ):
                raise LayoutError(f"{name} can't be added as a column")
            if field_path.partition(".")[0].lower() in EVENT_SCHEMA.names:
                raise LayoutError(f"{field_path} is read already")
        self.settings.update(extra_fields={**self.extra_fields, **fields})
        raw = None if isinstance(self.raw, PartitionedJsonSource) else self.raw
        is_versioned = isinstance(self.curated, VersionedDayTable)
        return self.at(self.spark, self.root, raw=raw, versioned=is_versioned)

    @property
    def extra_columns(self) -> list[str]:
        """The extra column names, in tie-breaking order for deduplication."""
        return list(self.extra_fields)

    def policy(self, new_policy: IngestPolicy | None = None) -> IngestPolicy:
        """Return the ingest policy, first saving the type settings of ``new_policy`` if given."""
        if new_policy:
            allowed_types = tuple(new_policy.allowed_types)
            self.settings.update(
                allowed_types=allowed_types, tidy_types=new_policy.tidy_types
            )
            return new_policy
        settings = self.settings.read()
        return IngestPolicy(settings.allowed_types, settings.tidy_types)

    def expired(self, days: Collection[date]) -> set[date]:
        """Return the ``days`` that are past the retention period, which jobs must skip."""
        return self.settings.read().expired(days)

    def delivered(self, days: Collection[date]) -> DataFrame:
        """Return the union of raw and late-arriving records for ``days``."""
        raw_df = self.as_records(self.raw.read(days))
        return (
            raw_df.union(self.late.read(days))
            if self.late.days() & set(days)
            else raw_df
        )

    def as_records(self, df: DataFrame) -> DataFrame:
        """Select ``dt`` and the raw record fields, filling missing extra fields with null."""
        missing_columns = [name for name in self.extra_fields if name not in df.columns]
        filled_df = df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast(STRING))
        )
        return filled_df.select(self.late.schema.names)

    @property
    def metrics(self) -> tuple[DayStore, DayStore]:
        """The two output tables of the aggregation job."""
        return self.daily_metrics, self.events_by_type

    @property
    def plain_curated(self) -> DayTable:
        """The curated table for in-place updates. Raises :class:`LayoutError` if versioned."""
        if not isinstance(self.curated, DayTable):
            raise LayoutError(
                "a versioned lake's days can only be replaced, by a forced ingest"
            )
        return self.curated

    def table(self, name: str, schema: StructType) -> DayStore:
        """Return an additional day-partitioned table under the root, versioned if the lake is."""
        table_cls = (
            VersionedDayTable
            if isinstance(self.curated, VersionedDayTable)
            else DayTable
        )
        return table_cls(self.spark, f"{self.root}/{name}", schema)

    def folders(self) -> DataFrame:
        """List the day partitions in each of the ``LAYERS`` with their completion status."""
        partitions = []
        for layer in LAYERS:
            table = getattr(self, layer)
            days = table.days()
            complete_days = table.complete_days(days)
            partitions += [
                {"dt": day, "layer": layer, "has_marker": day in complete_days}
                for day in days
            ]
        return create_small_df(self.spark, partitions, DAY_PARTITION_SCHEMA)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether ``root`` contains a raw or curated layer."""
        return not {"raw", "curated"}.isdisjoint(
            HadoopFileSystem(spark, root).names(root)
        )
