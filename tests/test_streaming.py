"""Streaming jobs produce the same tables regardless of batch boundaries, failures and restarts."""

import os
import time
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from daybook.operators import lookup
from daybook.plans import streams
from daybook.schemas import LANDED_EVENT_SCHEMA
from daybook.sources.day_table import DayTable
from daybook.sources.versioned_table import VersionedDayTable
from daybook.streaming import state
from daybook.streaming.curated import DailyMetricsStream, IngestStream
from daybook.streaming.hourly import QualityStream, TypeCountsStream
from daybook.streaming.job import StreamJob, StreamOptions
from daybook.streaming.open_days import IN_TIME, OUT_OF_TIME, OpenDaysStream
from daybook.streaming.sessions import LONG_SESSIONS_PARTITION, SessionStream
from daybook.streaming.state import CommittedLog
from daybook.streaming.users import NewUsersStream
from tests.support import (
    assert_same_table,
    list_parquet_files,
    day,
    write_raw_file,
    make_event,
    epoch_to_datetime,
    day_start_epoch,
    run_sql,
    start_session,
    values,
)

MULTI_WRITE_STREAMS = [
    "stream_daily_metrics",
    "stream_merge_late_events",
    "stream_quality_counts",
    "stream_hourly_type_counts",
    "stream_sliding_active_users",
    "stream_user_sessions",
    "stream_ingest_open_days",
    "stream_new_users",
]


@pytest.fixture
def feed(spark, tmp_path, frame):
    """Return a helper that appends a batch of records to the source and runs a job on it."""

    def append_and_process(job, *records):
        input_path = str(tmp_path / "inbox")
        frame(records, LANDED_EVENT_SCHEMA).write.mode("append").parquet(input_path)
        job.catch_up(
            job.session(spark)
            .readStream.schema(LANDED_EVENT_SCHEMA)
            .parquet(input_path)
        )

    return append_and_process


@pytest.mark.parametrize("name", MULTI_WRITE_STREAMS)
def test_batch_is_applied_exactly_once_after_failures_before_and_after_commit(
    spark, datasets, monkeypatch, name
):
    original_catch_up = StreamJob.catch_up
    original_record = CommittedLog._record
    input_streams = []
    fail = Mock(side_effect=RuntimeError("stopped"))

    def record_start_only(log, progress):
        (
            original_record
            if progress.last_attempt in progress.unfinished_attempts
            else fail
        )(log, progress)

    def run_with_failure(job, stream_df, *patches):
        with monkeypatch.context() as patch:
            for target, attribute, replacement in patches:
                patch.setattr(target, attribute, replacement)
            with pytest.raises(StreamingQueryException, match="stopped"):
                original_catch_up(job, stream_df)

    def catch_up_with_failures(job, stream_df):
        input_streams.append(stream_df)
        if len(input_streams) == 2:
            overwrite_patches = [
                (table_cls, "overwrite", fail)
                for table_cls in (DayTable, VersionedDayTable)
            ]
            run_with_failure(
                job,
                stream_df,
                *overwrite_patches,
                (CommittedLog, "_record", record_start_only),
            )
            original_apply = job.apply
            run_with_failure(
                job,
                stream_df,
                (job, "apply", lambda *args: fail(original_apply(*args))),
            )
        original_catch_up(job, stream_df)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_failures)
    result = getattr(streams, name)(spark, datasets["awkward"]).toArrow()
    assert fail.called
    assert_same_table(
        result, run_sql(datasets["awkward"], getattr(streams, f"{name.upper()}_SQL"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_metrics",
        "stream_sliding_active_users",
        "stream_user_sessions",
        "stream_ingest_open_days",
    ],
)
def test_large_batches_with_compacted_state_match_reference_sql(
    spark, datasets, monkeypatch, name
):
    compact_spy = Mock(wraps=state.compact_days)
    monkeypatch.setattr(state, "compact_days", compact_spy)
    monkeypatch.setattr(state, "COMPACT_EVERY", 2)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(lookup, "MIN_TABLE_RATIO", 0)
    result = getattr(streams, name)(spark, datasets["awkward"]).toArrow()
    assert compact_spy.called
    assert_same_table(
        result, run_sql(datasets["awkward"], getattr(streams, f"{name.upper()}_SQL"))
    )


def test_dau_updates_when_earlier_duplicate_changes_user(spark, tmp_path, frame):
    job = DailyMetricsStream(spark, str(tmp_path))

    def apply_and_get_metrics(batch_id, *records):
        job.apply(job.prepare(frame(records)), batch_id)
        return values(job.table.read(), "total_events", "dau")

    assert apply_and_get_metrics(0, make_event(None)) == [(0, 0)]
    assert apply_and_get_metrics(1, make_event(1, 7, at=9), make_event(2, 8, at=9)) == [
        (2, 2)
    ]
    assert apply_and_get_metrics(2, make_event(2, 7, at=5)) == [(2, 1)]
    assert apply_and_get_metrics(
        3, make_event(2, 8, at=1), make_event(1, 9, at=10)
    ) == [(2, 2)]


def test_ingest_processes_new_files_and_resumes_without_duplicates(lake, tmp_path):
    job = IngestStream(lake.curated, str(tmp_path / "checkpoint"))
    write_raw_file(tmp_path, 0, [make_event(1, None), make_event(1, 2), make_event(2)])
    query = job.writer(lake.raw.read_stream(maxFilesPerTrigger=1)).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    partition_dir = tmp_path / "raw" / f"dt={day(0)}"
    (partition_dir / "again.jsonl").write_text(
        (partition_dir / "events.jsonl").read_text()
    )
    write_raw_file(tmp_path, 1, [make_event(1, 3, on=1)])
    job.catch_up(lake.raw.read_stream(maxFilesPerTrigger=1))
    curated_rows = values(lake.curated.read().dropna(), "dt", "event_id", "user_id")
    assert curated_rows == [(day(0), 1, 2), (day(0), 2, 1), (day(1), 1, 3)]


def test_late_events_merge_sessions_across_days(spark, tmp_path, frame):
    job = SessionStream(spark, str(tmp_path))

    def apply_and_get_sessions(batch_id, offsets_seconds):
        job.apply(
            job.prepare(
                frame(make_event(offset, at=offset) for offset in offsets_seconds)
            ),
            batch_id,
        )
        rows = values(job.table.read(), "start_second", "end_second", "events", "dt")
        return [
            (start - day_start_epoch(0), end - day_start_epoch(0), *rest)
            for start, end, *rest in rows
        ]

    long_session_offsets = range(0, 129601, 1800)
    assert apply_and_get_sessions(0, [0, 84600, 88200]) == [
        (0, 0, 1, day(0)),
        (84600, 84600, 1, day(0)),
        (88200, 88200, 1, day(1)),
    ]
    assert apply_and_get_sessions(1, [86400]) == [
        (0, 0, 1, day(0)),
        (84600, 88200, 3, day(0)),
    ]
    assert apply_and_get_sessions(2, long_session_offsets) == [
        (0, 129600, 73, LONG_SESSIONS_PARTITION)
    ]
    assert apply_and_get_sessions(3, range(129600, 345601, 1800)) == [
        (0, 345600, 193, LONG_SESSIONS_PARTITION)
    ]
    assert apply_and_get_sessions(4, [347400]) == [
        (0, 347400, 194, LONG_SESSIONS_PARTITION)
    ]


def test_future_timestamp_does_not_mark_other_events_late(spark, tmp_path, frame):
    job = TypeCountsStream(spark, str(tmp_path))
    future_event = make_event(
        1, at=10 * 86400, landed_at=epoch_to_datetime(day_start_epoch(0))
    )
    on_time_event = make_event(
        2, at=5, landed_at=epoch_to_datetime(day_start_epoch(0) + 3 * 3600)
    )
    late_event = make_event(
        3, at=5, landed_at=epoch_to_datetime(day_start_epoch(0) + 3 * 3600 + 1)
    )
    for batch_id, records in enumerate(
        [[future_event], [future_event, on_time_event, late_event, late_event]]
    ):
        job.apply(job.prepare(frame(records, LANDED_EVENT_SCHEMA)), batch_id)
    counts = values(job.table.read(), "dt", "events", "late_rows")
    assert counts == [(day(0), 1, 2), (day(10), 1, 0)]
    assert values(job.late_rows.read(), "event_id") == [3, 3]


def test_open_days_stream_evicts_expired_state_without_data_loss(
    spark, tmp_path, frame
):
    job = OpenDaysStream(spark, str(tmp_path / "job"))
    input_path = str(tmp_path / "inbox")

    def run_and_count_state_rows(*records):
        frame(records, LANDED_EVENT_SCHEMA).write.mode("append").parquet(input_path)
        stream_df = spark.readStream.schema(LANDED_EVENT_SCHEMA).parquet(input_path)
        query = job.writer(stream_df).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    def make_duplicate(landed_epoch):
        return make_event(1, landed_at=epoch_to_datetime(landed_epoch))

    assert (
        run_and_count_state_rows(
            make_duplicate(day_start_epoch(-1) - 1),
            make_duplicate(day_start_epoch(-1)),
            make_event(None),
        )
        == 1
    )
    assert run_and_count_state_rows(make_event(2, on=3)) == 2
    assert (
        run_and_count_state_rows(
            make_duplicate(day_start_epoch(3)),
            make_duplicate(day_start_epoch(3) + 1),
            make_event(3, on=30),
        )
        == 1
    )
    assert values(job.table.read(), "event_id", "arrival") == [
        (1, IN_TIME),
        (1, OUT_OF_TIME),
        (1, OUT_OF_TIME),
        (2, IN_TIME),
        (3, IN_TIME),
    ]


def test_records_behind_watermark_are_retained_and_flagged(spark, tmp_path, feed):
    job = OpenDaysStream(spark, str(tmp_path / "job"))
    for record in (
        make_event(1, on=30),
        make_event(2, on=31),
        make_event(3),
        make_event(4, on=28),
    ):
        feed(job, record, record)
    assert values(job.table.read(), "event_id", "arrival") == [
        (1, IN_TIME),
        (2, IN_TIME),
        (3, OUT_OF_TIME),
        (3, OUT_OF_TIME),
        (4, IN_TIME),
    ]


def test_ingest_reads_files_with_old_modification_times(lake, tmp_path):
    job = IngestStream(lake.curated, str(tmp_path / "job"))
    write_raw_file(tmp_path, 0, [make_event(1)])
    job.catch_up(lake.raw.read_stream())
    write_raw_file(tmp_path, 1, [make_event(2, on=1)])
    os.utime(
        tmp_path / "raw" / f"dt={day(1)}" / "events.jsonl",
        (0, time.time() - 30 * 86400),
    )
    job.catch_up(lake.raw.read_stream())
    assert values(lake.curated.read(), "event_id") == [1, 2]


def test_batch_writes_only_changed_sessions(spark, tmp_path, frame, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_EVERY", 3)
    job = SessionStream(spark, str(tmp_path))
    sessions_dir = tmp_path / "sessions"
    history_df = frame(
        make_event(offset, user_id, at=offset)
        for user_id in range(9)
        for offset in (0, 9000)
    )
    job.apply(job.prepare(history_df), 0)
    files_before = list_parquet_files(sessions_dir)
    job.apply(job.prepare(frame([make_event(60, 7, at=60)])), 1)
    changes_df = spark.read.parquet(
        *map(str, list_parquet_files(sessions_dir) - files_before)
    )
    assert values(changes_df, "user_id", "events", "sign") == [(7, 1, -1), (7, 2, 1)]
    assert files_before < list_parquet_files(sessions_dir)

    job.apply(job.prepare(frame([make_event(70, 7, at=70)])), 2)
    assert (
        spark.read.parquet(str(sessions_dir)).count() == job.table.read().count() == 18
    )


def test_new_users_stream_uses_initial_history_snapshot_after_restart(
    tmp_path, frame, feed
):
    NewUsersStream(frame([make_event(1, 7)]), str(tmp_path / "job"))
    restarted_job = NewUsersStream(
        frame([make_event(1, 7), make_event(2, 8)]), str(tmp_path / "job")
    )
    feed(restarted_job, make_event(2, 8))
    feed(restarted_job, make_event(1, 7), make_event(3, 8), make_event(4, 9))
    assert values(restarted_job.table.read(), "user_id") == [8, 9]


def test_state_partitions_default_to_session_config_unless_overridden(spark, tmp_path):
    def get_shuffle_partitions(*options):
        session = OpenDaysStream(spark, str(tmp_path), *options).session(spark)
        return session.conf.get("spark.sql.shuffle.partitions")

    assert get_shuffle_partitions() == spark.conf.get("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(StreamOptions(state_partitions=500)) == "500"


def test_second_get_or_create_does_not_break_job_session(spark, tmp_path):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        session = QualityStream(spark, str(tmp_path)).session(start_session(tmp_path))
    finally:
        start_session(original_checkpoint_dir)
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"


def test_job_session_inherits_config_without_modifying_parent(spark, tmp_path):
    partitions_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(partitions_key)
    spark.conf.set("team.name", "growth")
    session = QualityStream(spark, str(tmp_path)).session(spark)
    spark.conf.unset("team.name")
    assert session.conf.get("team.name") == "growth"
    assert (
        session.conf.get(partitions_key)
        != spark.conf.get(partitions_key)
        == original_partitions
    )
