"""Split raw records into valid and rejected ones, and check each day against a quality gate."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import (
    EVENT_TYPES,
    is_rejected,
    is_valid,
    build_violation_flags,
)

PASSED = "passed"


def valid_events(
    raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return the records that pass every validation rule, including duplicates."""
    return raw.filter(is_valid(allowed_types))


def rejected_events(
    raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return the invalid records, with a comma-separated list of violated rules in ``reasons``."""
    reasons = [
        F.when(violated, reason)
        for reason, violated in build_violation_flags(allowed_types).items()
    ]
    return raw.filter(is_rejected(allowed_types)).withColumn(
        "reasons", F.concat_ws(",", *reasons)
    )


def count_rule_failures(
    raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count raw records, violations of each rule, and rejected records per day."""
    return raw.groupBy("dt").agg(
        F.count("*").alias("raw"),
        *(
            F.count_if(violated).alias(reason)
            for reason, violated in build_violation_flags(allowed_types).items()
        ),
        F.count_if(is_rejected(allowed_types)).alias("rejected"),
    )


@dataclass(frozen=True)
class QualityGate:
    """Thresholds for the invalid rate of raw records and the duplicate rate of valid records."""

    max_invalid_share: float = 0.2
    max_duplicate_share: float = 0.2

    def verdict(self) -> Column:
        """Evaluate a day's ``raw``, ``valid`` and ``dedup`` counts. A rate at its threshold passes."""
        return (
            F.when(
                _exceeds_drop_rate("raw", "valid", self.max_invalid_share),
                "too_many_invalid",
            )
            .when(
                _exceeds_drop_rate("valid", "dedup", self.max_duplicate_share),
                "too_many_duplicates",
            )
            .otherwise(PASSED)
        )


def _exceeds_drop_rate(before_col: str, after_col: str, max_rate: float) -> Column:
    # Use decimal arithmetic: floating-point error would misclassify days exactly at the threshold.
    return F.col(before_col) - F.col(after_col) > F.col(before_col) * Decimal(
        str(max_rate)
    )
