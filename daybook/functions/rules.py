"""Validation rules for raw records."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.times import format_day

# Event types that ingest accepts by default.
EVENT_TYPES = ("click", "view", "purchase")


def build_validation_rules(
    allowed_types: Sequence[str] = EVENT_TYPES,
) -> dict[str, Column]:
    """Return the predicates a valid record must satisfy, keyed by rejection reason.

    Strings are compared exactly, and a NaN timestamp is not null. A predicate that evaluates to
    null counts as a violation.
    """
    return {
        "null_event_id": F.isnotnull("event_id"),
        "null_user_id": F.isnotnull("user_id"),
        "null_event_ts": F.isnotnull("event_ts"),
        "wrong_date": F.col("event_date") == format_day(),
        "bad_type": F.col("event_type").isin(*allowed_types),
    }


def build_violation_flags(
    allowed_types: Sequence[str] = EVENT_TYPES,
) -> dict[str, Column]:
    """Return a non-null violation flag for each rule, keyed by rejection reason."""
    return {
        reason: ~rule.eqNullSafe(True)
        for reason, rule in build_validation_rules(allowed_types).items()
    }


def is_valid(allowed_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Return true for valid records, else false or null. A plain AND allows predicate pushdown."""
    return reduce(operator.and_, build_validation_rules(allowed_types).values())


def is_rejected(allowed_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Return whether a record violates any rule. Never null."""
    return ~is_valid(allowed_types).eqNullSafe(True)


def is_event_type(event_type: str) -> Column:
    """Return whether a record has exactly this event type."""
    return F.col("event_type") == event_type


def normalize_event_type() -> Column:
    """Trim spaces from ``event_type`` and lowercase its ASCII letters.

    ``lower`` would also convert non-ASCII letters, turning homoglyphs into allowed types.
    ``translate`` avoids that but is slow, so the default event types bypass it.
    """
    raw_type = F.col("event_type")
    normalized_type = F.translate(
        F.trim(raw_type), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(raw_type.isin(*EVENT_TYPES), raw_type).otherwise(normalized_type)
