"""Date and time expressions.

All of them use epoch arithmetic, so results are in UTC regardless of the session time zone.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
DAY = 86400

# Epoch seconds in the year 2096. Larger values indicate a faulty clock or a different time unit.
MAX_VALID_TS = 4e9


def has_valid_timestamp() -> Column:
    """Return whether ``event_ts`` is in the valid range. NaN sorts highest, so it is excluded."""
    return (F.col("event_ts") > 0) & (F.col("event_ts") < MAX_VALID_TS)


def to_period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing an epoch timestamp."""
    return F.floor(epoch_seconds / period_seconds)


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert an epoch timestamp to a UTC date."""
    return F.date_from_unix_date(to_period_index(epoch_seconds, DAY).cast("int"))


def to_utc_hour(epoch_seconds: Column) -> Column:
    """Truncate an epoch timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        to_period_index(epoch_seconds, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def day_start_epoch() -> Column:
    """Return the start of ``dt`` in epoch seconds."""
    return F.unix_date("dt").cast("long") * DAY


def format_day() -> Column:
    """Format ``dt`` as YYYY-MM-DD."""
    return F.col("dt").cast("string")


def is_in_days(days: Collection[date]) -> Column:
    """Return whether ``dt`` is in ``days``. Uses a hash set of literals for partition pruning."""
    if not days:
        return F.lit(False)
    return F.expr(f"dt IN ({', '.join(_to_date_literal(day) for day in sorted(days))})")


def lookup_by_day(values_by_day: Mapping[date, int]) -> Column:
    """Look up ``dt`` in ``values_by_day``, returning null for missing days."""
    if not values_by_day:
        return F.lit(None).cast("long")
    entries = ", ".join(
        f"{_to_date_literal(day)}, {value:d}L" for day, value in values_by_day.items()
    )
    return F.expr(f"try_element_at(map({entries}), dt)")


def _to_date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"
