"""Ingest policy for normalizing and validating raw records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.functions.rules import EVENT_TYPES, normalize_event_type
from daybook.operators.validation import QualityGate, valid_events


@dataclass(frozen=True)
class IngestPolicy:
    """Ingest settings: allowed event types, type normalization and an optional daily quality gate."""

    allowed_types: Sequence[str] = EVENT_TYPES
    tidy_types: bool = False
    gate: QualityGate | None = None

    def tidied(self, raw: DataFrame) -> DataFrame:
        """Normalize ``event_type`` ahead of validation if ``tidy_types`` is enabled."""
        return (
            raw.withColumn("event_type", normalize_event_type())
            if self.tidy_types
            else raw
        )

    def valid(self, raw: DataFrame) -> DataFrame:
        """Return the records that pass validation, including duplicates."""
        return valid_events(self.tidied(raw), self.allowed_types)


DEFAULT_POLICY = IngestPolicy()
