"""Settings persisted with a lake so that all of its jobs use the same configuration."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from daybook.functions.rules import EVENT_TYPES
from daybook.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Settings:
    """Allowed event types, fields beyond the five core ones, and the inclusive retention cutoff.

    ``extra_fields`` maps each extra column to its dot-separated path in the raw record.
    """

    allowed_types: Sequence[str] = EVENT_TYPES
    tidy_types: bool = False
    extra_fields: Mapping[str, str] = field(default_factory=dict)
    expired_through: str = ""

    def expired(self, days: Collection[date]) -> set[date]:
        """Return the ``days`` past retention, whose events are purged and metrics are final."""
        return {day for day in days if day.isoformat() <= self.expired_through}


class SettingsFile:
    """Stores the :class:`Settings` of the lake at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._files = HadoopFileSystem(spark, root)
        self._path = f"{root}/_settings.json"

    def read(self) -> Settings:
        """Return the current settings, or the defaults if none have been saved."""
        if not self._files.exists(self._path):
            return Settings()
        stored = json.loads(self._files.read_text(self._path))
        return Settings(**stored | {"allowed_types": tuple(stored["allowed_types"])})

    def update(self, **changes: Any) -> None:
        """Update the given settings in a single atomic write."""
        current = self.read()
        if (updated := replace(current, **changes)) != current:
            self._files.publish_text(self._path, json.dumps(asdict(updated), indent=2))
