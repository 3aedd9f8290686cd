"""Jobs that update existing tables must be idempotent and never double-count records."""

import pytest

from daybook import aggregate_days
from daybook.jobs.corrections import upsert_late_records, append_misfiled_events
from daybook.jobs.erasure import erase_users
from daybook.jobs.quarantine import REJECTED_RECORD, split_records
from daybook.operators import lookup
from daybook.schemas import CURATED_EVENT_SCHEMA, EVENT_SCHEMA, EVENT_KEY, LONG, schema
from daybook.sources.day_table import DayTable
from daybook.sources.files import HadoopFileSystem
from daybook.sources.layout import repartition_by_file_counts
from tests.support import (
    NAN,
    list_parquet_files,
    day,
    make_event,
    epoch_to_datetime,
    day_start_epoch,
    values,
)


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def every_lookup(request, spark, monkeypatch):
    """Run a test with each size-dependent join strategy: broadcast, prefiltered and shuffle."""
    monkeypatch.setattr(lookup, "MIN_TABLE_RATIO", 0)
    if request.param != "broadcast":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "MAX_FILTERED_KEYS", 0)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("every_lookup")
def test_upsert_updates_only_changed_records_and_is_idempotent(lake, frame):
    existing_events = [
        make_event(1, at=5),
        make_event(2, at=5),
        make_event(3, event_ts=NAN),
    ]
    existing_events += [make_event(1, on=1), make_event(1, on=2)]
    lake.curated.overwrite(frame(existing_events), [day(0), day(1), day(2)])
    untouched_files = lake.curated.read([day(1), day(2)]).inputFiles()
    late_df = frame(
        [
            make_event(1, 7, at=4),
            make_event(2, 7, at=6),
            make_event(2, None, at=0),
            make_event(3, event_ts=NAN),
            make_event(1, on=1),
            make_event(None, on=2),
            make_event(4, 7, on=3),
        ]
    )
    assert upsert_late_records(lake.curated, late_df) == {day(0): 1, day(3): 1}

    merged_df = lake.curated.read([day(0), day(3)])
    assert values(merged_df, "event_id", "user_id") == [(1, 7), (2, 1), (3, 1), (4, 7)]
    assert values(
        merged_df.filter(
            merged_df.ingested_at == epoch_to_datetime(day_start_epoch(1))
        ),
        "event_id",
    ) == [2, 3]
    assert lake.curated.read([day(1), day(2)]).inputFiles() == untouched_files
    assert lake.curated.complete_days([day(0), day(3)]) == {day(0)}

    files_before = list_parquet_files(lake.curated.path)
    upsert_late_records(lake.curated, late_df)
    assert list_parquet_files(lake.curated.path) == files_before


def test_single_update_rewrites_only_one_file(spark, tmp_path, frame):
    table = DayTable(spark, str(tmp_path / "odd name%"), CURATED_EVENT_SCHEMA)
    table.overwrite(
        repartition_by_file_counts(
            frame(make_event(n, at=5) for n in range(200)), {day(0): 6}
        ),
        [day(0)],
    )
    contents_before = {
        file: file.read_bytes() for file in list_parquet_files(table.path)
    }
    upsert_late_records(table, frame([make_event(17, 7, at=4)]))
    assert list_parquet_files(table.path) == contents_before.keys()
    assert (
        sum(file.read_bytes() != content for file, content in contents_before.items())
        == 1
    )
    expected_rows = [(n, 7 if n == 17 else 1) for n in range(200)]
    assert values(table.read(), "event_id", "user_id") == expected_rows


def test_upsert_interrupted_between_files_completes_on_retry(lake, frame, monkeypatch):
    days = [day(0), day(1)]
    original_replace = HadoopFileSystem.replace
    replace_results = []

    def replace_first_day_only(fs, source, target):
        if str(day(1)) in target:
            raise OSError("stopped")
        replace_results.append(original_replace(fs, source, target))

    lake.curated.overwrite(frame(make_event(n, on=n % 2, at=5) for n in range(4)), days)
    aggregate_days(lake, days)
    late_df = frame([make_event(0, 7), make_event(1, 7, on=1)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "replace", replace_first_day_only)
        upsert_late_records(lake.curated, late_df)
    assert replace_results and values(lake.curated.read(), "event_id") == [0, 1, 2, 3]
    assert upsert_late_records(lake.curated, late_df) == {day(1): 1}
    aggregate_days(lake, days)
    assert values(lake.daily_metrics.read(), "dau") == [2, 2]


def test_insert_only_upsert_does_not_rewrite_partition(lake, frame):
    lake.curated.overwrite(frame([make_event(1)]), [day(0)])
    files_before = list_parquet_files(lake.curated.path)
    upsert_late_records(
        lake.curated, frame([make_event(1, at=5), make_event(2), make_event(2)])
    )
    assert values(lake.curated.read(), "event_id") == [1, 2]
    assert files_before < list_parquet_files(lake.curated.path)


def test_insert_only_upsert_invalidates_daily_metrics(lake, frame):
    lake.curated.overwrite(
        frame([make_event(1), make_event(1, on=1)]), [day(0), day(1)]
    )
    aggregate_days(lake, [day(0), day(1)])
    upsert_late_records(lake.curated, frame([make_event(2)]))
    run_records = aggregate_days(lake, [day(0), day(1)])
    assert [run_records[day(day_offset)]["status"] for day_offset in (0, 1)] == [
        "success",
        "skipped",
    ]
    assert values(lake.daily_metrics.read(), "dt", "total_events") == [
        (day(0), 2),
        (day(1), 1),
    ]


@pytest.mark.usefixtures("every_lookup")
def test_erase_users_rewrites_only_affected_partitions(lake, frame):
    existing_events = [
        make_event(1, 7),
        make_event(2, 7),
        make_event(3, 8),
        make_event(1, -1, on=1),
        make_event(1, 8, on=2),
    ]
    lake.curated.overwrite(frame(existing_events), [day(0), day(1), day(2)])
    untouched_files = lake.curated.read([day(2)]).inputFiles()
    users_df = frame(
        [{"user_id": user_id} for user_id in (7, 7, -1, 9, None)], schema(user_id=LONG)
    )
    assert erase_users(lake.curated, users_df) == {day(0): 2, day(1): 1}
    assert values(lake.curated.read(), "dt", "event_id") == [(day(0), 3), (day(2), 1)]
    assert lake.curated.read([day(2)]).inputFiles() == untouched_files
    assert lake.curated.complete_days([day(0), day(1)]) == {day(0), day(1)}
    assert erase_users(lake.curated, users_df) == {}


@pytest.mark.usefixtures("every_lookup")
def test_append_misfiled_events_is_idempotent(lake, frame):
    lake.curated.overwrite(frame([make_event(1)]), [day(0)])
    raw_df = frame(
        [
            make_event(1),
            make_event(1, 7, dt=day(1)),
            make_event(2, 7, dt=day(1)),
            make_event(2, 6, dt=day(2)),
        ]
    )
    for _ in range(2):
        assert append_misfiled_events(lake.curated, raw_df) == {day(0)}
        assert values(lake.curated.read(), "dt", "user_id") == [
            (day(0), 1),
            (day(0), 6),
        ]


def test_prefilter_reduces_table_when_batch_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    filtered_df = lookup.prefilter_if_large(
        spark.range(500_000), spark.range(0, 500_000, 100), ["id"], 5000
    )
    assert filtered_df.filter("id % 100 = 0").count() == 5000
    assert filtered_df.count() < 10_000


@pytest.mark.parametrize(
    "batch_rows", [3, lookup.MAX_BROADCAST_KEYS + 1, lookup.MAX_FILTERED_KEYS + 1]
)
def test_unseen_keys_are_independent_of_batch_size(frame, monkeypatch, batch_rows):
    monkeypatch.setattr(lookup, "MIN_TABLE_RATIO", 0)
    batch_df = frame([make_event(1), make_event(2), make_event(1, on=1)])
    existing_df = frame([make_event(1), make_event(3)])
    unseen_df = lookup.unseen(batch_df, existing_df, EVENT_KEY, batch_rows)
    assert values(unseen_df, *EVENT_KEY) == [(day(0), 2), (day(1), 1)]


def test_union_of_accepted_and_quarantined_records_equals_input(spark, tmp_path, frame):
    accepted_table = DayTable(spark, str(tmp_path / "accepted"), EVENT_SCHEMA)
    quarantine_table = DayTable(spark, str(tmp_path / "quarantine"), REJECTED_RECORD)
    split_records(
        frame([make_event(None, on=1)]), [day(1)], accepted_table, quarantine_table
    )
    raw_df = frame(
        [
            make_event(1),
            make_event(1),
            make_event(None, None, None),
            make_event(2, event_date=None),
        ]
        * 2
    )
    split_records(raw_df, [day(0), day(1)], accepted_table, quarantine_table)
    combined_df = accepted_table.read().unionByName(
        quarantine_table.read().drop("reasons")
    )
    assert values(combined_df) == values(raw_df, *EVENT_SCHEMA.names)
    assert values(accepted_table.read(), "event_id") == [1] * 4
