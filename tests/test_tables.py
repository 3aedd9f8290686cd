"""Tests for plain and versioned date-partitioned tables and their file layout."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from daybook.jobs.compact import compact_days
from daybook.schemas import CURATED_EVENT_SCHEMA
from daybook.sources import manifest_log
from daybook.sources.append_log import AppendLog
from daybook.sources.day_table import DayTable
from daybook.sources.files import HadoopFileSystem
from daybook.sources.layout import (
    MAX_FILE_ROWS,
    MIN_FILE_ROWS,
    plan_file_counts,
    repartition_by_file_counts,
    repartition_by_day_if_needed,
)
from daybook.sources.versioned_table import VersionedDayTable
from tests.support import list_parquet_files, day, make_event, values

DAYS = [day(0), day(1), day(2)]


def create_populated_table(table_cls, spark, tmp_path, frame):
    table = table_cls(spark, str(tmp_path / "table"), CURATED_EVENT_SCHEMA)
    table.overwrite(
        frame(make_event(day_offset, on=day_offset) for day_offset in range(3)), DAYS
    )
    return table


@pytest.fixture(params=[DayTable, VersionedDayTable])
def table(request, spark, tmp_path, frame):
    return create_populated_table(request.param, spark, tmp_path, frame)


@pytest.fixture
def plain(spark, tmp_path, frame):
    return create_populated_table(DayTable, spark, tmp_path, frame)


@pytest.fixture
def versioned(spark, tmp_path, frame):
    return create_populated_table(VersionedDayTable, spark, tmp_path, frame)


def test_overwrite_replaces_or_clears_only_target_partitions(table, frame):
    untouched_files = table.read([day(2)]).inputFiles()
    table.overwrite(
        frame([make_event(10), make_event(12, on=2)]), [day(0), day(1), day(3)]
    )
    assert values(table.read(), "dt", "event_id") == [(day(0), 10), (day(2), 2)]
    assert table.complete_days([*DAYS, day(3), day(4)]) == {*DAYS, day(3)}
    assert table.read([day(2)]).inputFiles() == untouched_files


def test_failed_write_leaves_table_unchanged(table, frame):
    error_col = F.raise_error("disk full").cast("long")
    failing_df = frame([make_event(10), make_event(11, on=5)]).withColumn(
        "user_id", error_col
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df, [day(0), day(5)])
    assert values(table.read(), "event_id") == [0, 1, 2]
    assert table.complete_days([day(0), day(5)]) == {day(0)}


def test_unforced_overwrite_skips_complete_partitions(table, frame):
    days = [day(0), day(5)]
    assert table.overwrite(
        frame([make_event(10), make_event(15, on=5)]), days, days
    ) == {day(5)}
    assert values(table.read(), "event_id") == [0, 1, 2, 15]


def test_read_prunes_unrequested_partitions(table):
    df = table.read([day(1), day(9)])
    assert [Path(file).parent.name for file in df.inputFiles()] == [f"dt={day(1)}"]
    assert df.dtypes == table.read([day(9)]).dtypes


def test_plain_table_is_readable_as_partitioned_parquet(plain, spark, frame):
    plain.overwrite(frame([]), [day(0)])
    assert values(spark.read.parquet(plain.path), "dt", "event_id") == [
        (day(1), 1),
        (day(2), 2),
    ]


def test_append_ignores_uncommitted_output_of_killed_job(plain, frame):
    uncommitted_dir = Path(
        plain.path, "_temporary", "0", "task_0_m_000000", f"dt={day(7)}"
    )
    shutil.copytree(plain.day_path(day(0)), uncommitted_dir)
    plain.append(frame([make_event(17, on=7)]))
    assert values(plain.read([day(7)]), "event_id") == [17]
    assert not plain.complete_days([day(7)])


def test_repartition_writes_requested_file_count_per_partition(plain, frame):
    file_counts = {day(0): 12, day(1): 1, day(2): 2}
    df = frame(
        make_event(event_id, on=day_offset)
        for day_offset in range(3)
        for event_id in range(300)
    )
    plain.overwrite(repartition_by_file_counts(df, file_counts), DAYS)
    assert plain.file_counts(DAYS) == file_counts


def test_planned_file_counts_balance_cores_within_file_size_limits():
    mock_spark = Mock(sparkContext=Mock(defaultParallelism=10))

    def get_file_counts(*row_counts):
        return list(
            plan_file_counts(
                mock_spark, dict(zip(DAYS, row_counts, strict=True))
            ).values()
        )

    assert get_file_counts(MIN_FILE_ROWS, 1, 0) == [1, 1, 1]
    assert get_file_counts(
        16 * MIN_FILE_ROWS, 2 * MIN_FILE_ROWS, 2 * MIN_FILE_ROWS
    ) == [8, 1, 1]
    assert get_file_counts(100 * MAX_FILE_ROWS, MAX_FILE_ROWS + 1, 0) == [100, 2, 1]


@pytest.mark.parametrize(
    ("day_number", "tasks", "shuffled"),
    [("id div 10", 8, False), ("id % 8", 8, True), ("id div 10", 1, True)],
    ids=["a day per task", "every day in every task", "all in one task"],
)
def test_repartition_by_day_shuffles_only_when_needed(
    spark, monkeypatch, day_number, tasks, shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    dt = F.date_add(F.lit(day(0)), F.expr(day_number).cast("int"))
    input_df = spark.range(80, numPartitions=tasks).withColumn("dt", dt)
    result_df, days = repartition_by_day_if_needed(input_df)
    assert days == set(map(day, range(8)))
    assert (result_df is not input_df) == shuffled
    assert result_df.select("dt", F.spark_partition_id()).distinct().count() == 8


def test_compaction_preserves_rows_and_markers_and_skips_compacted_partitions(
    plain, frame
):
    plain.append(
        frame(
            make_event(100 + i, on=day_offset)
            for day_offset in (0, 5)
            for i in range(20)
        )
    )
    expected_rows = values(plain.read())
    untouched_files = list_parquet_files(plain.day_path(day(1)))
    assert compact_days(plain, [*plain.days(), day(9)]) == {day(0), day(5)}
    assert values(plain.read()) == expected_rows
    assert len(list_parquet_files(plain.path)) == 4
    assert list_parquet_files(plain.day_path(day(1))) == untouched_files
    assert plain.complete_days(plain.days()) == set(DAYS)


def test_compaction_splits_large_partition_by_target_size(plain, frame):
    plain.append(
        repartition_by_file_counts(
            frame(make_event(100 + i) for i in range(500)), {day(0): 9}
        )
    )
    compact_days(plain, [day(0)], target_bytes=plain.sizes([day(0)])[day(0)] // 3)
    assert plain.file_counts([day(0)]) == {day(0): 3}


def test_rewrite_recovers_from_interruption_between_delete_and_move(
    plain, frame, monkeypatch
):
    plain.append(frame(make_event(100 + i) for i in range(20)))
    expected_rows = values(plain.read())

    def delete_and_interrupt(*_):
        shutil.rmtree(plain.day_path(day(0)))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(plain, "_replace", delete_and_interrupt)
        compact_days(plain, DAYS)
    compact_days(plain, DAYS)
    assert values(plain.read()) == expected_rows
    assert plain.complete_days(DAYS) == set(DAYS)

    plain.overwrite(frame([make_event(7)]), [day(0)])
    plain.recover()
    assert values(plain.read([day(0)]), "event_id") == [7]


def test_versioned_read_has_snapshot_isolation(versioned, frame):
    snapshot_df = versioned.read()
    versioned.overwrite(frame([make_event(10)]), DAYS[:2])
    assert values(snapshot_df, "event_id") == [0, 1, 2]
    assert values(versioned.read(), "event_id") == [2, 10]
    assert [Path(folder).name for folder in versioned.unused_folders()] == [
        f"dt={overwritten_day}" for overwritten_day in DAYS[:2]
    ]


def test_concurrent_commits_both_apply_and_forced_write_takes_precedence(
    versioned, frame, monkeypatch
):
    backfill_table = VersionedDayTable(
        versioned.spark, versioned.path, CURATED_EVENT_SCHEMA
    )
    original_commit = versioned._commit

    def commit_after_backfill(snapshot):
        backfill_table.overwrite(
            frame([make_event(20), make_event(25, on=5)]), [day(0), day(5)]
        )
        original_commit(snapshot)

    monkeypatch.setattr(versioned, "_commit", commit_after_backfill)
    days = [day(5), day(6)]
    versioned.overwrite(
        frame([make_event(15, on=5), make_event(16, on=6)]), days, unless_complete=days
    )
    assert values(backfill_table.read(), "event_id") == [1, 2, 16, 20, 25]

    backfill_table.overwrite(frame([make_event(35, on=5)]), [day(5)])
    assert values(backfill_table.read(), "event_id") == [1, 2, 16, 20, 35]


def test_latest_manifest_lookup_does_not_list_full_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest_log, "PAGE_MANIFESTS", 3)
    log = manifest_log.ManifestLog(
        HadoopFileSystem(spark, str(tmp_path)), str(tmp_path)
    )
    for i in range(100):
        assert log.add({"number": i}, log.latest()[1])

    fs_spy = Mock(wraps=HadoopFileSystem(spark, str(tmp_path)))
    (latest_manifest,), seen_manifests = manifest_log.ManifestLog(
        fs_spy, str(tmp_path)
    ).latest()
    assert latest_manifest["number"] == 99 and len(seen_manifests) <= 6
    assert len(fs_spy.method_calls) < 25


def test_delayed_commit_is_not_lost_after_concurrent_commits(
    versioned, frame, monkeypatch
):
    monkeypatch.setattr(manifest_log, "PAGE_MANIFESTS", 1)
    concurrent_table = VersionedDayTable(
        versioned.spark, versioned.path, CURATED_EVENT_SCHEMA
    )
    pending_day_offsets = [6, 7, 8]
    original_publish = versioned._files.publish_text

    def publish_after_concurrent_commits(*args):
        while pending_day_offsets:
            day_offset = pending_day_offsets.pop()
            concurrent_table.overwrite(
                frame([make_event(day_offset, on=day_offset)]), [day(day_offset)]
            )
        original_publish(*args)

    monkeypatch.setattr(
        versioned._files, "publish_text", publish_after_concurrent_commits
    )
    versioned.overwrite(frame([make_event(5, on=5)]), [day(5)])
    assert values(concurrent_table.read(), "event_id") == [0, 1, 2, 5, 6, 7, 8]


def test_append_log_compacts_older_days_to_one_file_each(spark, tmp_path, frame):
    log = AppendLog(spark, str(tmp_path), CURATED_EVENT_SCHEMA)
    for event_id, day_offset in enumerate([0, 0, 0, 0, 1, 1, 2]):
        log.append(frame([make_event(event_id)]), today=day(day_offset))
    assert values(log.read(), "event_id") == list(range(7))
    assert len(log.read().inputFiles()) == 1 + 2 + 1
