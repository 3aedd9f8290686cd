"""Tests for the output, skip logic and ledger records of ingest, aggregation and pipeline runs."""

from dataclasses import replace
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from daybook import (
    IngestPolicy,
    Lake,
    MissingInputError,
    QualityGate,
    aggregate_days,
    ingest_days,
    run_daily,
    run_days,
)
from daybook.jobs import ingest
from daybook.jobs.aggregate import reconcile_metrics, refresh_stale_days
from daybook.operators.ledger import latest_records
from daybook.schemas import LEDGER_SCHEMA
from daybook.sources.days import DayView
from tests.support import (
    NAN,
    list_parquet_files,
    day,
    write_raw_file,
    make_event,
    epoch_to_datetime,
    day_start_epoch,
    values,
)

TODAY = [day(0)]


def mock_failing_table(table, error):
    return Mock(wraps=table, overwrite=Mock(side_effect=error))


def steps(record):
    return record["ingest_status"], record["aggregate_status"]


def test_ingest_deduplicates_to_earliest_valid_record_per_day(lake, tmp_path):
    ties = [
        make_event(1, 7, at=2),
        make_event(1, 9, "click"),
        make_event(1, 8),
        make_event(1, 8, "click"),
    ]
    invalid_first = [make_event(2, None, at=0), make_event(2, 3, at=9)]
    nan_last = [make_event(3, 4, event_ts=NAN), make_event(3, 5, at=9)]
    write_raw_file(tmp_path, 0, ties + invalid_first + nan_last)
    write_raw_file(tmp_path, 1, [make_event(1, 6, on=1), make_event(4, on=0)])
    ingest_days(lake, ["2026-02-02", day(1)])
    assert values(lake.curated.read(), "dt", "event_id", "user_id", "event_type") == [
        (day(0), 1, 8, "click"),
        (day(0), 2, 3, "view"),
        (day(0), 3, 5, "view"),
        (day(1), 1, 6, "view"),
    ]


def test_ingest_records_metrics_timing_and_paths(lake, tmp_path):
    write_raw_file(
        tmp_path,
        0,
        [make_event(1), make_event(1), make_event(2), make_event(3), make_event(None)],
    )
    started_at = datetime.now(UTC)
    ingest_days(lake, TODAY)
    (record,) = lake.ledger.read().toArrow().to_pylist()
    metrics = [
        record[name] for name in ("raw", "valid", "dedup", "dup_removed", "dup_rate")
    ]
    assert (record["status"], metrics) == ("success", [5, 4, 3, 1, 0.25])
    assert record["input_path"] == f"{tmp_path}/raw/dt={day(0)}"
    assert record["output_path"] == f"{tmp_path}/curated/dt={day(0)}"
    assert record["elapsed_seconds"] > 0
    (ingested_at,) = set(values(lake.curated.read(), "ingested_at"))
    assert started_at <= ingested_at <= record["written_at"] <= datetime.now(UTC)


@pytest.mark.parametrize("versioned", [False, True])
def test_reruns_are_skipped_unless_forced(spark, tmp_path, versioned):
    lake = Lake.at(spark, str(tmp_path), versioned=versioned)
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2, 2, "click")])
    assert steps(run_days(lake, TODAY)[day(0)]) == ("success", "success")

    original_files = list_parquet_files(tmp_path / "curated") | list_parquet_files(
        tmp_path / "metrics"
    )
    write_raw_file(tmp_path, 0, [make_event(3, 3, "purchase")])
    for _ in range(2):
        assert steps(run_days(lake, TODAY)[day(0)]) == ("skipped", "skipped")
    assert (
        list_parquet_files(tmp_path / "curated")
        | list_parquet_files(tmp_path / "metrics")
        == original_files
    )
    assert (
        values(latest_records(lake.ledger.read()), "effective_status")
        == ["success"] * 3
    )

    assert steps(run_days(lake, TODAY, force=True)[day(0)]) == ("success", "success")
    assert values(lake.daily_metrics.read().drop("dt")) == [("2026-02-02", 1, 1)]
    assert values(lake.events_by_type.read().drop("dt")) == [
        ("2026-02-02", "purchase", 1)
    ]


@pytest.mark.parametrize("records", [[make_event(None)], []])
def test_rerun_without_valid_events_clears_partition_and_zeroes_metrics(
    lake, tmp_path, records
):
    write_raw_file(tmp_path, 0, [make_event(1)])
    write_raw_file(tmp_path, 1, [make_event(2, on=1)])
    run_days(lake, [day(0), day(1)])
    write_raw_file(tmp_path, 0, records)
    run_days(lake, [day(0), day(1)], force=TODAY)
    assert values(lake.curated.read(), "event_id") == [2]
    assert values(lake.daily_metrics.read(TODAY), "total_events", "dau") == [(0, 0)]
    assert values(lake.events_by_type.read(), "dt") == [day(1)]
    assert steps(run_days(lake, TODAY)[day(0)]) == ("skipped", "skipped")


@pytest.mark.parametrize(
    ("table", "redone"),
    [
        ("curated", ("success", "success")),
        ("metrics/daily_metrics", ("skipped", "success")),
        ("metrics/events_by_type", ("skipped", "success")),
    ],
)
def test_partition_without_success_marker_is_rebuilt(lake, tmp_path, table, redone):
    write_raw_file(tmp_path, 0, [make_event(1)])
    run_days(lake, TODAY)
    (tmp_path / table / f"dt={day(0)}" / "_SUCCESS").unlink()
    assert steps(run_days(lake, TODAY)[day(0)]) == redone
    assert values(lake.daily_metrics.read(), "total_events") == [1]


@pytest.mark.parametrize("job", [ingest_days, aggregate_days, run_days])
def test_missing_input_raises_after_other_partitions_complete(
    lake, tmp_path, frame, job
):
    write_raw_file(tmp_path, 0, [make_event(1)])
    lake.curated.append(frame([make_event(1)]))
    with pytest.raises(MissingInputError) as exc_info:
        job(lake, [day(0), day(1)])
    assert exc_info.value.days == [day(1)]
    ledger_df = lake.ledger.read()
    assert set(values(ledger_df, "dt", "status")) == {
        (day(0), "success"),
        (day(1), "failed"),
    }
    assert f"dt={day(1)}" in values(ledger_df.filter("status = 'failed'"), "error")[0]
    assert day(1) not in lake.curated.days() | lake.daily_metrics.days()


def test_error_is_recorded_for_step_and_pipeline_then_reraised(lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    with pytest.raises(OSError, match="no space"):
        run_days(
            replace(
                lake, curated=mock_failing_table(lake.curated, OSError("no space"))
            ),
            TODAY,
        )
    assert values(
        lake.ledger.read().filter("elapsed_seconds > 0"), "job", "status", "error"
    ) == [
        ("ingest", "failed", "OSError: no space"),
        ("pipeline", "failed", "OSError: no space"),
    ]


def test_backfill_isolates_large_partitions_and_batches_small_ones_within_size_limit():
    max_small_bytes = 2 * ingest.BUSY_BYTES - 1
    sizes = {day(offset): max_small_bytes for offset in range(12)} | {
        day(3): max_small_bytes + 1
    }
    batches = list(ingest.plan_backfill_batches([*sizes, day(20)], sizes, cores=2))
    expected = [[3], [0, 1, 2, 4, 5, 6, 7, 8, 9], [10, 11, 20]]
    assert batches == [list(map(day, offsets)) for offsets in expected]


@pytest.mark.parametrize("from_table", [False, True])
@pytest.mark.parametrize("busy_bytes", [0, 2**30], ids=["a pass per day", "one pass"])
def test_write_failure_is_isolated_to_its_partition(
    lake, tmp_path, monkeypatch, busy_bytes, from_table
):
    def failing_overwrite(rows, days, **options):
        if day(1) in days:
            raise OSError("no space")
        return lake.curated.overwrite(rows, days, **options)

    monkeypatch.setattr(ingest, "BUSY_BYTES", busy_bytes)
    days = [day(offset) for offset in range(3)]
    for offset in range(3):
        write_raw_file(tmp_path, offset, [make_event(offset, on=offset)] * 2)
    if from_table:
        lake = replace(lake, raw=DayView(lake.raw.read(), "table"))
    with pytest.raises(OSError, match="no space"):
        ingest_days(
            replace(
                lake, curated=Mock(wraps=lake.curated, overwrite=failing_overwrite)
            ),
            days,
        )
    assert values(lake.ledger.read(), "dt", "status") == list(
        zip(days, ["success", "failed", "success"], strict=True)
    )

    records = ingest_days(lake, days)
    assert [records[dt]["status"] for dt in days] == ["skipped", "success", "skipped"]
    assert values(lake.curated.read(), "event_id") == [0, 1, 2]


def test_batch_elapsed_time_is_split_across_partitions(lake, tmp_path):
    for offset in range(4):
        write_raw_file(tmp_path, offset, [make_event(1, on=offset)])
    started_at = datetime.now(UTC)
    records = ingest_days(lake, map(day, range(4))).values()
    total_seconds = sum(record["elapsed_seconds"] for record in records)
    assert 0 < total_seconds <= (datetime.now(UTC) - started_at).total_seconds()
    batch_stats = values(lake.ledger.read(), "pass_seconds", "pass_days")
    assert batch_stats == [(pytest.approx(total_seconds), 4)] * 4


def test_run_daily_resolves_date_from_clock_and_reports_step_metrics(lake, tmp_path):
    write_raw_file(
        tmp_path,
        0,
        [
            make_event(1),
            make_event(1),
            make_event(2, 2),
            make_event(3),
            make_event(None),
        ],
    )
    record = run_daily(
        lake, "yesterday", clock=lambda: epoch_to_datetime(day_start_epoch(1))
    )
    metric_names = ["raw", "valid", "dedup", "dup_rate", "total_events", "dau"]
    assert [record[name] for name in metric_names] == [5, 4, 3, 0.25, 3, 2]
    assert values(lake.ledger.read().filter("job = 'pipeline'"), *metric_names) == [
        (5, 4, 3, 0.25, 3, 2)
    ]
    with pytest.raises(MissingInputError, match=str(day(1))):
        run_daily(lake, clock=lambda: epoch_to_datetime(day_start_epoch(1)))


def test_aggregation_records_metrics_and_both_output_paths(lake, tmp_path, frame):
    lake.curated.append(frame([make_event(1), make_event(2)]))
    aggregate_days(lake, TODAY)
    ((total_events, dau, output_paths),) = values(
        lake.ledger.read(), "total_events", "dau", "output_path"
    )
    assert (total_events, dau) == (2, 1)
    assert output_paths.split(",") == [
        f"{tmp_path}/metrics/{table}/dt={day(0)}"
        for table in ("daily_metrics", "events_by_type")
    ]


def test_ledger_failure_does_not_mask_original_error(lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    ledger = Mock(
        spark=lake.spark, append=Mock(side_effect=RuntimeError("ledger is down"))
    )
    failing_lake = replace(
        lake,
        curated=mock_failing_table(lake.curated, OSError("no space")),
        ledger=ledger,
    )
    with pytest.raises(OSError, match="no space"):
        ingest_days(failing_lake, TODAY)


def test_stale_metrics_from_interrupted_backfill_are_rebuilt_without_force(
    lake, tmp_path
):
    write_raw_file(tmp_path, 0, [make_event(1)])
    run_days(lake, TODAY)
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2)])
    with pytest.raises(OSError, match="stop"):
        failing_lake = replace(
            lake, daily_metrics=mock_failing_table(lake.daily_metrics, OSError("stop"))
        )
        run_days(failing_lake, TODAY, force=True)
    assert steps(run_days(lake, TODAY)[day(0)]) == ("skipped", "success")
    assert values(lake.daily_metrics.read(), "total_events") == [2]


@pytest.mark.parametrize("versioned", [False, True])
def test_stale_metrics_are_detected_without_ingest_ledger_record(
    spark, tmp_path, versioned
):
    lake = Lake.at(spark, str(tmp_path), versioned=versioned)
    write_raw_file(tmp_path, 0, [make_event(1)])
    run_days(lake, TODAY)
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2)])
    ingest_days(replace(lake, ledger=Mock(spark=spark)), TODAY, force=True)
    assert values(reconcile_metrics(lake, TODAY).drop("dt")) == [
        ("total_events", 1, 2),
        ("view_events", 1, 2),
    ]

    reopened_lake = Lake.at(spark, str(tmp_path))
    assert aggregate_days(reopened_lake, TODAY)[day(0)]["status"] == "success"
    assert reconcile_metrics(lake, TODAY).isEmpty()


def test_refresh_rebuilds_stale_partition_once_despite_future_ledger_timestamp(
    lake, frame
):
    lake.curated.append(frame([make_event(1), make_event(2, on=1)]))
    history = [(1, 0, "ingest", 30000), (2, 1, "ingest", 0), (3, 1, "aggregate", 0)]
    records = (
        {
            "record_id": record_id,
            "dt": day(offset),
            "job": job,
            "written_at": epoch_to_datetime(day_start_epoch(written_offset)),
        }
        for record_id, offset, job, written_offset in history
    )
    lake.ledger.append(
        frame((record | {"status": "success"} for record in records), LEDGER_SCHEMA)
    )
    assert set(refresh_stale_days(lake)) == lake.daily_metrics.days() == {day(0)}
    assert refresh_stale_days(lake) == {}


def test_quality_gate_passes_at_threshold_and_blocks_above_it(lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(n) for n in (*range(7), None, None, None)])
    write_raw_file(
        tmp_path, 1, [make_event(n, on=1) for n in (*range(6), None, None, None)]
    )
    write_raw_file(tmp_path, 2, [make_event(n, on=2) for n in (*range(8), 0)])
    policy = IngestPolicy(
        gate=QualityGate(max_invalid_share=0.3, max_duplicate_share=0.1)
    )
    runs = run_days(lake, map(day, range(3)), policy=policy)
    assert [runs[day(offset)]["status"] for offset in range(3)] == [
        "success",
        "held",
        "held",
    ]
    assert values(lake.ledger.read().filter("job = 'ingest'"), "dt", "verdict") == [
        (day(0), "passed"),
        (day(1), "too_many_invalid"),
        (day(2), "too_many_duplicates"),
    ]
    assert lake.curated.days() == lake.daily_metrics.days() == {day(0)}


def test_backfill_blocked_by_quality_gate_preserves_published_partition(lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    ingest_days(lake, TODAY)
    write_raw_file(tmp_path, 0, [make_event(2), make_event(None)])
    ingest_days(lake, TODAY, force=True, policy=IngestPolicy(gate=QualityGate()))
    assert values(lake.curated.read(), "event_id") == [1]


def test_event_type_normalization_only_trims_spaces_and_lowercases_ascii(
    lake, tmp_path
):
    event_types = [" Like ", "like\t", "li\N{KELVIN SIGN}e", "view"]
    write_raw_file(
        tmp_path,
        0,
        [
            make_event(event_id, kind=event_type)
            for event_id, event_type in enumerate(event_types)
        ],
    )
    ingest_days(lake, TODAY, policy=IngestPolicy(["like"], tidy_types=True))
    assert values(lake.curated.read(), "event_id", "event_type") == [(0, "like")]
