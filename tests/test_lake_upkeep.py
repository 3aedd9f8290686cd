"""Tests for lake maintenance: late data, repairs, schema evolution, erasure, expiry and migration."""

import gzip
import os
import shutil
from dataclasses import replace
from threading import Event
from unittest.mock import Mock

import pytest

from daybook import (
    DerivedTables,
    IngestPolicy,
    Lake,
    QualityGate,
    aggregate_days,
    derive_days,
    expire_days,
    ingest_days,
    merge_deliveries,
    run_days,
)
from daybook.jobs import aggregate
from daybook.jobs.corrections import recover_misfiled_days, replay_repaired
from daybook.jobs.erasure import erase_from_layers, erase_users, find_orphaned_folders
from daybook.jobs.expiry import find_expired_folders
from daybook.jobs.overlap import simulate_concurrent_ingest
from daybook.plans.retention import erase_script_users
from daybook.schemas import CURATED_EVENT_SCHEMA, LONG, schema
from daybook.sources.files import HadoopFileSystem
from daybook.sources.lake import LayoutError
from daybook.sources.versioned_table import VersionedDayTable
from tests.awkward import write_dataset
from tests.support import (
    list_parquet_files,
    day,
    write_raw_file,
    make_event,
    to_json_line,
    day_start_epoch,
    values,
)


def to_json_line_with_fields(record: dict, extra_fields: str) -> str:
    return f"{to_json_line(record)[:-1]}, {extra_fields}}}"


def read_parquet_bytes(folder) -> dict:
    return {file: file.read_bytes() for file in list_parquet_files(folder)}


@pytest.mark.parametrize(
    "order", ["merge run", "run merge", "merge merge run force merge"]
)
def test_merge_and_pipeline_run_are_order_independent(lake, tmp_path, frame, order):
    write_raw_file(tmp_path, 0, [make_event(1, 1, at=5), make_event(3, 3)])
    late_df = frame([make_event(1, 2, at=4), make_event(2, 2), make_event(1, on=1)])
    for step in order.split():
        if step == "merge":
            merge_deliveries(lake, late_df)
        else:
            run_days(Lake.at(lake.spark, lake.root), [day(0)], force=step == "force")
    assert values(lake.curated.read(), "event_id", "user_id") == [
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    assert values(lake.daily_metrics.read(), "dt", "total_events", "dau") == [
        (day(0), 3, 2)
    ]
    assert lake.late.read().count() == 3


def test_merge_updates_current_metrics_incrementally_and_recomputes_stale_ones(
    lake, frame, monkeypatch
):
    days = [day(0), day(1)]
    existing_events = [
        make_event(1, 7, "click", at=5),
        make_event(2, 8, at=5),
        make_event(3, 8),
        make_event(1, on=1),
    ]
    lake.curated.overwrite(frame(existing_events), days)
    aggregate_days(lake, days)
    lake.curated.append(frame([make_event(2, 2, on=1)]))
    write_metrics_spy = Mock(wraps=aggregate._write_metrics)
    monkeypatch.setattr(aggregate, "_write_metrics", write_metrics_spy)

    late_events = [
        make_event(1, 9),
        make_event(2, 9, "purchase"),
        make_event(4, 9),
        make_event(5, 6),
        make_event(3, 3, on=1),
    ]
    merge_deliveries(lake, frame(late_events))
    write_metrics_spy.assert_called_once_with(lake, {day(1)})
    assert values(lake.daily_metrics.read(), "total_events", "dau") == [(3, 3), (5, 3)]
    counts_by_type = values(lake.events_by_type.read([day(0)]), "event_type", "events")
    assert counts_by_type == [("purchase", 1), ("view", 4)]


def test_corrections_do_not_publish_gated_or_partially_written_days(
    lake, tmp_path, frame
):
    write_raw_file(tmp_path, 0, [make_event(1), make_event(None)])
    write_raw_file(tmp_path, 2, [make_event(2), make_event(2, on=1)])
    run_days(lake, [day(0)], policy=IngestPolicy(gate=QualityGate()))
    lake.curated.append(frame([make_event(1, on=1)]))
    recover_misfiled_days(lake, [day(2)])
    records = merge_deliveries(lake, frame([make_event(3), make_event(3, on=1)]))

    assert (records[day(0)]["reason"], records[day(1)]["changed_rows"]) == (
        "awaiting_ingest",
        1,
    )
    assert not lake.daily_metrics.days() and not lake.curated.complete_days(
        [day(0), day(1)]
    )
    run_days(lake, [day(0)])
    assert values(lake.curated.read([day(0)]), "event_id") == [1, 2, 3]


def test_replay_recovers_only_repairable_records_and_is_idempotent(lake, tmp_path):
    # The corrupt lines are synthetic test data.
    def make_line_with_id_literal(event_id: int, literal: str) -> str:
        return to_json_line(make_event(event_id)).replace(
            f": {event_id},", f": {literal},", 1
        )

    recovered_lines = [
        to_json_line(make_event("2", "-7")),
        make_line_with_id_literal(3, "3.0"),
        to_json_line(make_event(4, event_ts="1.5e3")),
        to_json_line(make_event(5))
        .replace("event_id", "EVENT_ID")
        .replace("user_id", "userId"),
        make_line_with_id_literal(6, f"{2**63 - 1}.0"),
    ]
    dropped_lines = [
        make_line_with_id_literal(20, literal)
        for literal in ('" 20"', "21.00", "2.2e1", '"023"', "24.5")
    ]
    dropped_lines += [
        to_json_line_with_fields(make_event(None), '"EVENT_ID": 25'),
        to_json_line(make_event("26"))[:-1],
    ]
    dropped_lines += [
        to_json_line(make_event("1", 9, at=-1)),
        to_json_line(make_event(27, event_ts="1.5 ")),
    ]
    write_raw_file(
        tmp_path, 0, [make_event(1), *recovered_lines, *recovered_lines, *dropped_lines]
    )
    ingest_days(lake, [day(0)])

    assert replay_repaired(lake, [day(0)])[day(0)]["changed_rows"] == 5
    assert replay_repaired(lake, [day(0)]) == {}
    expected = [(1, 1), (2, -7), (3, 1), (4, 1), (5, 1), (2**63 - 1, 1)]
    assert values(lake.curated.read(), "event_id", "user_id") == expected
    assert set(values(lake.curated.read(), "event_ts")) == {1500.0, day_start_epoch(0)}
    ingest_days(lake, [day(0)], force=True)
    assert values(lake.curated.read(), "event_id", "user_id") == expected


def test_added_fields_break_dedup_ties_and_preserve_existing_data(
    lake, tmp_path, frame
):
    write_raw_file(
        tmp_path, 0, [to_json_line_with_fields(make_event(0), '"version": "old"')]
    )
    extra_fields = [
        '"version": null',
        '"version": 2, "props": {"screen": true}',
        '"version": "3"',
    ]
    lines = [
        to_json_line_with_fields(make_event(1, on=1), text) for text in extra_fields
    ]
    lines += [
        to_json_line_with_fields(
            make_event(2, on=1), '"Version": "x", "props": {"Screen": "x"}'
        )
    ]
    lines += [f"""[{to_json_line_with_fields(make_event(3, on=1), '"props": [1]')}]"""]
    write_raw_file(tmp_path, 1, lines)
    ingest_days(lake, [day(0)])
    original_files = read_parquet_bytes(tmp_path / "curated")

    lake.add_fields({"version": "version", "screen": "props.screen"})
    lake = Lake.at(lake.spark, lake.root)
    ingest_days(lake, [day(1)])
    merge_deliveries(lake, frame([make_event(2, on=1, at=-1)]))
    assert values(lake.curated.read(), "event_id", "version", "screen") == [
        (0, None, None),
        (1, "2", "true"),
        (2, None, None),
        (3, None, None),
    ]
    assert original_files.items() <= read_parquet_bytes(tmp_path / "curated").items()
    for conflicting_fields in (
        {"version": "other"},
        {"DT": "day"},
        {"again": "user_id"},
    ):
        with pytest.raises(LayoutError):
            lake.add_fields(conflicting_fields)


def test_raw_erasure_preserves_unrelated_data(lake, tmp_path, frame):
    # The edge-case lines are synthetic test data.
    other_user_line = to_json_line_with_fields(
        make_event(2, 8, event_ts=float("nan")), '"p": {"user_id": 7, "q": ["}\\""]}'
    )
    erased_lines = [
        to_json_line(make_event(1, 7)),
        to_json_line(make_event(None, "7")),
        '{"userId":7}',
        '{"user\\u005fid": 7}',
        '{"a": {"b": 1}, "user_id": 7',
        '[{"user_id": 8}, {"user_id": "7',
        '[{"user_id": 7}, {"userId": 7, "user_id": 7}]',
    ]
    retained_lines = ["", "7", other_user_line, '{"user_id": 77']
    retained_lines += ['{"p": {"user_id": 7', '{"note": ",\\"user_id\\": 7"}']
    mixed_before_after = [
        f'[{other_user_line}, {{"user_id": 7}},{{ }}]',
        f"[{other_user_line}, {{ }}]",
    ]
    write_raw_file(
        tmp_path,
        0,
        [
            *erased_lines,
            *retained_lines,
            mixed_before_after[0],
            *erased_lines,
            *retained_lines,
        ],
    )
    write_raw_file(tmp_path, 1, erased_lines[:1])
    jsonl_path, emptied_path = (
        tmp_path / "raw" / f"dt={day(offset)}" / "events.jsonl" for offset in (0, 1)
    )
    gzip_path = emptied_path.with_name("more.jsonl.gz")
    gzip_path.write_bytes(
        gzip.compress(f"{erased_lines[0]}\n{other_user_line}\n".encode())
    )
    os.utime(jsonl_path, (0, 1000))

    requests_df = frame([{"user_id": 7}, {"user_id": None}], schema(user_id=LONG))
    erase_from_layers({"raw": lake.raw}, requests_df, lake.ledger)
    assert values(lake.ledger.read(), "job", "dt", "changed_rows") == [
        ("erase:raw", day(0), 17),
        ("erase:raw", day(1), 2),
    ]
    assert jsonl_path.read_text().splitlines() == [
        *retained_lines,
        mixed_before_after[1],
        *retained_lines,
    ]
    assert (jsonl_path.stat().st_mtime, emptied_path.read_text()) == (1000, "")
    assert gzip.decompress(gzip_path.read_bytes()).decode() == f"{other_user_line}\n"
    assert erase_users(lake.raw, requests_df) == {} and not find_orphaned_folders(
        lake.raw
    )


def test_script_user_erasure_preserves_shared_account(spark, tmp_path):
    events = [
        make_event(100 * user_id + n, user_id) for user_id in (1, 2) for n in range(30)
    ] + [make_event(0, 3)]
    data_dir = write_dataset(tmp_path, {"curated_store": events})
    assert values(erase_script_users(spark, data_dir)) == [("2026-02-02", 30, 31, 2)]
    assert values(erase_script_users(spark, data_dir, 1, [2])) == [
        ("2026-02-02", 31, 30, 1)
    ]


def test_expiry_resumes_after_failure_and_later_jobs_skip_expired_days(
    lake, tmp_path, frame
):
    days = [day(0), day(1), day(3)]
    for offset in (0, 1, 3):
        write_raw_file(
            tmp_path, offset, [make_event(1, 7, on=offset), make_event(2, 7, on=offset)]
        )
    run_days(lake, days)
    lake.curated.append(frame([make_event(3, 7, on=1)]))
    retained_files = read_parquet_bytes(lake.curated.day_path(day(3)))

    def delete_one_file_and_fail(folder):
        min(list_parquet_files(folder)).unlink()
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        expire_days(lake, 2, delete_one_file_and_fail)
    assert expire_days(lake, 2, shutil.rmtree).keys() == {day(0), day(1)}
    assert expire_days(lake, 2, shutil.rmtree) == {}
    assert read_parquet_bytes(lake.curated.day_path(day(3))) == retained_files

    run_days(lake, days, force=True)
    derive_days(lake, days, force=True)
    assert merge_deliveries(lake, frame([make_event(9)]))[day(0)]["reason"] == "expired"
    assert values(lake.curated.read(), "dt") == [day(3)] * 2
    assert values(lake.daily_metrics.read(), "total_events") == [2, 2, 2]
    assert values(DerivedTables(lake).user_days.read(), "dt", "total_events") == list(
        zip(days, [2, 3, 2], strict=True)
    )


def test_expiry_lists_older_versions_without_deleting_files(spark, tmp_path, frame):
    lake = Lake.at(spark, str(tmp_path), versioned=True)
    for user_id in (7, 8):
        lake.curated.overwrite(
            frame([make_event(1, user_id), make_event(1, on=1)]), [day(0), day(1)]
        )
    original_files = list_parquet_files(tmp_path / "curated")
    assert expire_days(lake, 1).keys() == {day(0)} and expire_days(lake, 1) == {}
    assert list(find_expired_folders(lake).values()) == [day(0)] * 2
    assert values(lake.curated.read(), "dt") == [day(1)]
    assert values(DerivedTables(lake).user_days.read(), "user_id") == [8]
    with pytest.raises(PermissionError):
        expire_days(lake, 1, HadoopFileSystem(spark, lake.root).discard)
    assert list_parquet_files(tmp_path / "curated") == original_files


def test_legacy_metrics_are_reused_only_when_both_outputs_are_complete(
    spark, lake, tmp_path, frame
):
    days = [day(0), day(1)]
    lake.curated.overwrite(frame([make_event(1), make_event(1, on=1)]), days)
    # Use sentinel values to distinguish legacy metrics from recomputed ones.
    legacy_outputs = {
        "daily_metrics": "9L total_events, 9L dau",
        "events_by_type": "'old' event_type, 9L events",
    }
    for dt in days:
        for name, columns in legacy_outputs.items():
            legacy_df = spark.sql(f"SELECT '{dt}' event_date, {columns}")
            legacy_df.write.parquet(f"{tmp_path}/metrics/dt={dt}/{name}")
    (tmp_path / "metrics" / f"dt={day(1)}" / "events_by_type" / "_SUCCESS").unlink()
    legacy_files = read_parquet_bytes(tmp_path / "metrics")
    lake = Lake.at(spark, lake.root)

    assert values(lake.daily_metrics.read(), "dt") == [day(0)]
    for expected_statuses in (["skipped", "success"], ["skipped", "skipped"]):
        records = aggregate_days(lake, days)
        assert [records[dt]["status"] for dt in days] == expected_statuses
    assert values(lake.daily_metrics.read(), "dt", "dau") == [(day(0), 9), (day(1), 1)]
    assert values(lake.events_by_type.read(), "event_type") == ["old", "view"]
    aggregate_days(lake, days, force=True)
    assert values(lake.daily_metrics.read(), "dau") == [1, 1]
    assert legacy_files.items() <= read_parquet_bytes(tmp_path / "metrics").items()


def test_concurrent_ingest_simulation_detects_non_atomic_overwrite(
    lake, tmp_path, frame
):
    partial_write_done = Event()
    partial_write_observed = Event()

    class NonAtomicTable(VersionedDayTable):
        def overwrite(self, df, days, **options):
            super().overwrite(df.limit(1), days)
            partial_write_done.set()
            partial_write_observed.wait(60)
            return super().overwrite(df, days)

        def read(self, days=None):
            is_after_partial_write, df = partial_write_done.is_set(), super().read(days)
            if is_after_partial_write:
                partial_write_observed.set()
            return df

    table_args = lake.spark, str(tmp_path / "table"), CURATED_EVENT_SCHEMA
    VersionedDayTable(*table_args).overwrite(
        frame([make_event(7), make_event(8)]), [day(0)]
    )
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2), make_event(3)])
    non_atomic_lake = replace(
        lake, curated=NonAtomicTable(*table_args), ledger=Mock(spark=lake.spark)
    )
    assert values(simulate_concurrent_ingest(non_atomic_lake, lake.raw)) == [
        (day(0), 2, 3, 3, False, True)
    ]
