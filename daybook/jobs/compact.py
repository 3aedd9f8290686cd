"""Compact daily partitions that have accumulated small files from appends."""

from collections.abc import Collection
from datetime import date

from daybook.sources.day_table import DayTable

TARGET_FILE_BYTES = 128 * 2**20


def compact_days(
    table: DayTable, days: Collection[date], target_bytes: int = TARGET_FILE_BYTES
) -> set[date]:
    """Rewrite partitions that have more files than their size requires, and return their dates.

    Rows and markers are preserved, and no data is lost if the job is interrupted.
    """
    table.recover()
    partition_sizes = table.sizes(table.days().intersection(days))
    target_file_counts = {
        day: max(1, round(size / target_bytes)) for day, size in partition_sizes.items()
    }
    current_file_counts = table.file_counts(target_file_counts)
    fragmented_days = {
        day: count
        for day, count in target_file_counts.items()
        if current_file_counts[day] > count
    }
    if fragmented_days:
        table.rewrite(
            table.read(fragmented_days), fragmented_days, files=fragmented_days
        )
    return set(fragmented_days)
