"""Data retention: roll up old days to one row per user and expire their events."""

from collections.abc import Callable
from datetime import date, timedelta

from daybook.frames import create_small_df
from daybook.jobs.audit import JobAudit, Records
from daybook.jobs.derive import DerivedTables, write_user_days
from daybook.schemas import EXPIRE, SUCCESS
from daybook.sources.files import map_concurrently
from daybook.sources.lake import Lake
from daybook.sources.versioned_table import VersionedDayTable


def expire_days(
    lake: Lake, retention_days: int, drop: Callable[[str], None] | None = None
) -> Records:
    """Expire events before the ``retention_days`` calendar days ending on the last complete day.

    Older days are rolled up into the user-day table and marked as expired before their events can
    be removed. A retry therefore never rolls up a partially deleted day, and other jobs leave its
    metrics and rollup unchanged.

    Daybook does not delete a lake's files. Folders from :func:`find_expired_folders` are passed to
    ``drop`` if given, or left for manual cleanup. Returns an audit record for each processed day.
    """
    if retention_days < 1:
        raise ValueError("at least one day must be kept")
    curated = lake.curated
    rollup_table = DerivedTables(lake).user_days
    is_versioned = isinstance(curated, VersionedDayTable)
    if not is_versioned:
        lake.plain_curated.recover()
    days = curated.days()
    if not (complete_days := curated.complete_days(days)):
        return {}
    cutoff = max(complete_days) - timedelta(retention_days)
    days_to_expire = {day for day in days if day <= cutoff} - lake.expired(days)
    cleanup_days = find_expired_folders(lake).values() if drop else ()

    with JobAudit(
        lake.ledger,
        EXPIRE,
        days_to_expire.union(cleanup_days),
        False,
        source=curated,
        targets=[rollup_table],
    ) as audit:
        if days_to_expire:
            write_user_days(curated, days_to_expire, rollup_table)
            lake.settings.update(expired_through=cutoff.isoformat())
        if (
            is_versioned
            and curated.read(expired_days := lake.expired(days)).inputFiles()
        ):
            curated.overwrite(
                create_small_df(lake.spark, [], curated.schema), expired_days
            )
        if drop:
            map_concurrently(drop, find_expired_folders(lake))
        for day in sorted(audit.open):
            audit.close(day, SUCCESS)
    return audit.records


def find_expired_folders(lake: Lake) -> dict[str, date]:
    """Return folders that still contain events for expired days, including older versions."""
    folders = lake.curated.all_folders()
    expired_days = lake.expired(folders.values())
    return {folder: day for folder, day in folders.items() if day in expired_days}
