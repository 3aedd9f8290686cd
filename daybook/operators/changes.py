"""Change detection and reconciliation between stored events and raw data."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import is_rejected, is_valid, normalize_event_type
from daybook.functions.times import is_in_days
from daybook.operators.dedup import (
    DEDUP_KEY,
    dedup_sort_key,
    deduplicate_events,
    with_ingested_at,
    with_event_date,
)
from daybook.operators.lookup import (
    prefilter_if_large,
    prefilter_by_keys,
    anti_join_batch,
)
from daybook.operators.policy import DEFAULT_POLICY, IngestPolicy
from daybook.operators.validation import valid_events
from daybook.schemas import CHANGED_EVENT_SCHEMA, EVENT_KEY
from daybook.sources.scratch import materialize

# Possible merge outcomes for an event.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def find_changes(
    stored: DataFrame, incoming: DataFrame, max_incoming_rows: int, *tie_breakers: str
) -> DataFrame:
    """Find the upserts to ``stored`` among at most ``max_incoming_rows`` deduplicated events.

    ``outcome`` is 'inserted' for a new event and 'updated' for one that sorts strictly before all
    stored rows with its key. ``stored_user_id`` and ``stored_type`` hold the previous values.
    ``tie_breakers`` are additional columns that break ties and are included in the result.
    """
    candidates = prefilter_if_large(stored, incoming, EVENT_KEY, max_incoming_rows)
    sort_key = dedup_sort_key(*tie_breakers)
    old = candidates.groupBy(*DEDUP_KEY).agg(F.min(sort_key).alias("old"))
    joined = incoming.select(*EVENT_KEY, sort_key.alias("new")).join(
        old, DEDUP_KEY, "left"
    )
    changes = joined.filter(F.isnull("old") | (F.col("new") < F.col("old"))).select(
        *EVENT_KEY,
        "new.*",
        F.when(F.isnull("old"), INSERTED).otherwise(UPDATED).alias("outcome"),
        F.col("old.user_id").alias("stored_user_id"),
        F.col("old.event_type").alias("stored_type"),
    )
    columns = [*CHANGED_EVENT_SCHEMA.names, "stored_type", *tie_breakers]
    return with_ingested_at(with_event_date(changes)).select(columns)


def net_event_deltas(changes: DataFrame, column: str, stored_column: str) -> DataFrame:
    """Compute the net change in event count per day and value of ``column``."""
    stack_expr = f"stack(2, {column}, 1, {stored_column}, -1) AS ({column}, events)"
    deltas = changes.selectExpr("dt", stack_expr).dropna()
    return deltas.groupBy("dt", column).agg(F.sum("events").alias("events"))


def active_user_deltas(
    merged: DataFrame, changes: DataFrame, change_count: int
) -> DataFrame:
    """Compute the net change in daily active users from ``changes`` already applied to ``merged``.

    Only events of the affected users are counted.
    """
    join_keys = ["dt", "user_id"]
    deltas = net_event_deltas(changes, "user_id", "stored_user_id")
    counts = (
        prefilter_by_keys(merged, deltas, join_keys, 2 * change_count)
        .groupBy(join_keys)
        .count()
    )
    current_count = F.zeroifnull("count")
    user_delta = F.count_if(current_count > 0) - F.count_if(
        current_count - F.col("events") > 0
    )
    return (
        deltas.join(counts, join_keys, "left")
        .groupBy("dt")
        .agg(user_delta.alias("users"))
    )


def apply_changes(stored: DataFrame, changes: DataFrame, max_updates: int) -> DataFrame:
    """Upsert ``changes`` into ``stored``, given that at most ``max_updates`` replace a row."""
    updates = changes.filter(F.col("outcome") == UPDATED)
    unchanged = anti_join_batch(stored, updates, EVENT_KEY, max_updates)
    return unchanged.unionByName(changes.select(*stored.columns))


def diff_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return events 'added', 'removed' or 'changed' between versions, with old and new values."""
    before = old.select(*EVENT_KEY, dedup_sort_key().alias("old"))
    after = new.select(*EVENT_KEY, dedup_sort_key().alias("new"))
    kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_columns = [
        F.col(side)[field].alias(f"{side}_{field}")
        for field in ("user_id", "event_type", "event_ts")
        for side in ("old", "new")
    ]
    return (
        before.join(after, DEDUP_KEY, "full")
        .filter(~F.equal_null("old", "new"))
        .select(*EVENT_KEY, kind.alias("change_kind"), *value_columns)
    )


def misfiled_events(
    raw: DataFrame, policy: IngestPolicy = DEFAULT_POLICY, *tie_breakers: str
) -> DataFrame:
    """Return events found only in the wrong partition (``found_in``), with ``dt`` corrected."""
    # The cast also accepts loose formats such as 2026-2-6, which validation then rejects.
    event_date = F.col("event_date").try_cast("date")
    mismatched = raw.filter(
        (event_date != F.col("dt")) & F.year(event_date).between(1, 9999)
    )
    corrected = policy.valid(
        mismatched.withColumns({"found_in": F.col("dt"), "dt": event_date})
    )
    return _exclude_matching_events(
        deduplicate_events(corrected, *tie_breakers, "found_in"), policy.valid(raw)
    )


def count_recovered(
    curated: DataFrame, raw: DataFrame, allowed_types: Sequence[str]
) -> DataFrame:
    """Count events per day and type, and those recovered by normalization or ``allowed_types``."""
    normalized = raw.filter(is_rejected()).withColumn(
        "event_type", normalize_event_type()
    )
    accepted_keys = (
        valid_events(normalized, allowed_types).select(*EVENT_KEY).distinct()
    )
    recovered = materialize(
        _exclude_matching_events(accepted_keys, valid_events(raw)), "gained-events"
    )
    return (
        curated.join(recovered.withColumn("is_gained", F.lit(True)), EVENT_KEY, "left")
        .groupBy("dt", "event_type")
        .agg(F.count("*").alias("events"), F.count("is_gained").alias("recovered"))
    )


def reconcile(
    raw: DataFrame, curated: DataFrame, raw_days: Collection[date]
) -> DataFrame:
    """Compare raw and curated data per day: expected and stored rows, missing and surplus ids.

    Days outside ``raw_days`` can't be compared. They are counted without shuffling their ids and
    get nulls for every metric except ``stored_rows``.
    """
    is_comparable = is_in_days(raw_days)
    event_id = F.col("event_id")
    raw_ids = raw.select(
        "dt", F.when(is_valid(), event_id).alias("id"), F.lit(0).alias("rows")
    )
    stored_ids = curated.select(
        "dt", F.when(is_comparable, event_id).alias("id"), F.lit(1).alias("rows")
    )
    per_id = (
        raw_ids.unionByName(stored_ids)
        .groupBy("dt", "id")
        .agg(
            F.bool_or(F.isnotnull("id") & (F.col("rows") == 0)).alias("expected"),
            F.sum("rows").alias("rows"),
        )
    )
    is_expected = F.col("expected")
    is_stored = F.col("rows") > 0
    return per_id.groupBy("dt").agg(
        F.when(is_comparable, F.count_if(is_expected)).alias("expected_rows"),
        F.sum("rows").alias("stored_rows"),
        F.when(is_comparable, F.count_if(is_expected & ~is_stored)).alias(
            "missing_ids"
        ),
        F.when(is_comparable, F.count_if(~is_expected & is_stored)).alias(
            "surplus_ids"
        ),
    )


def _exclude_matching_events(events: DataFrame, valid: DataFrame) -> DataFrame:
    """Anti-join ``events``, which is assumed to be small, against ``valid`` on the event key."""
    events = materialize(events, "candidates")
    valid = prefilter_by_keys(
        valid.select(*EVENT_KEY), events, EVENT_KEY, events.count()
    )
    return events.join(valid.distinct(), EVENT_KEY, "left_anti")
