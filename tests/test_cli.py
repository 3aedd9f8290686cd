"""Tests for the command-line interface."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from daybook import commands
from daybook.cli import execute, main, parse_args
from daybook.functions.rules import EVENT_TYPES
from tests.support import (
    list_parquet_files,
    day,
    write_raw_file,
    make_event,
    to_json_line,
    values,
)


@pytest.fixture
def command(spark, tmp_path):
    return lambda line: execute(
        spark, parse_args([*line.split(), "--root", str(tmp_path)])
    )


def test_dt_accepts_single_dates_and_ranges():
    options = parse_args(
        "run --root lake --dt 2026-02-02..2026-02-04 2026-02-09".split()
    )
    assert options.days == {day(0), day(1), day(2), day(7)}


@pytest.mark.parametrize(
    ("option", "numbers"),
    [("", [2]), ("--dt today", [2]), ("--dt 2026-02-02..yesterday", [0, 1])],
)
def test_relative_dates_resolve_in_utc(option, numbers):
    pacific_evening = datetime.fromisoformat("2026-02-03T19:00:00-08:00")
    options = parse_args(f"run --root lake {option}".split(), lambda: pacific_evening)
    assert options.days == set(map(day, numbers))


def test_main_sets_utc_timezone_and_shuffle_partitions(spark, lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    conf_keys = ["spark.sql.session.timeZone", "spark.sql.shuffle.partitions"]
    original_conf = {key: spark.conf.get(key) for key in conf_keys}
    try:
        assert (
            main(
                f"ingest --root {tmp_path} --dt 2026-02-02 --shuffle-partitions 3".split()
            )
            == 0
        )
        assert [spark.conf.get(key) for key in conf_keys] == ["UTC", "3"]
    finally:
        spark.conf.unset("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    assert values(lake.curated.read(), "event_id") == [1]


def test_reports_print_all_rows(command, tmp_path, capsys):
    def count_printed_rows():
        return sum("2026" in row for row in capsys.readouterr().out.splitlines())

    for offset in range(7):
        write_raw_file(
            tmp_path,
            offset,
            [make_event(n, kind=kind, on=offset) for n, kind in enumerate(EVENT_TYPES)],
        )
    command("ingest --dt 2026-02-02..2026-02-08")
    assert (command("check --dt 2026-02-02..2026-02-08"), count_printed_rows()) == (
        1,
        7 * 5,
    )
    assert (command("aggregate --dt 2026-02-02..2026-02-08"), count_printed_rows()) == (
        0,
        7 + 21,
    )


def test_later_commands_reuse_event_types_configured_at_ingest(command, lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1, kind="signup")])
    write_raw_file(tmp_path, 1, [make_event(2, kind="signup")])
    write_raw_file(
        tmp_path / "late",
        0,
        [make_event(3, kind="Signup "), make_event(4, kind="click")],
    )
    command("ingest --dt 2026-02-02 --types view signup --tidy-types")
    assert (
        command(f"merge --input {tmp_path}/late/raw")
        == command("refile --dt 2026-02-03")
        == 0
    )
    assert values(lake.events_by_type.read(), "event_type", "events") == [("signup", 3)]
    assert (
        command("run --dt 2026-02-02 --force") == command("stream daily-metrics") == 0
    )
    assert values(lake.curated.read(), "event_id") == [1, 2, 3]
    stream_job = commands.STREAMS["daily-metrics"](
        lake, f"{tmp_path}/streams/daily-metrics"
    )
    assert values(stream_job.table.read([day(0)]), "total_events") == [1]


def test_schema_evolution_repair_retention_and_erasure_end_to_end(
    command, spark, tmp_path, capsys
):
    def to_json_with_props(record):
        return to_json_line(record)[:-1] + ', "props": {"screen": "home"}}'

    for offset in (0, 9):
        wrong_key_line = to_json_with_props(make_event(3, 777, on=offset)).replace(
            "user_id", "uid"
        )
        write_raw_file(
            tmp_path,
            offset,
            [
                to_json_with_props(make_event(1, 555, on=offset)),
                to_json_with_props(make_event("2", 555, on=offset)),
                wrong_key_line,
            ],
        )
    spark.range(555, 556).toDF("user_id").write.parquet(str(tmp_path / "leavers"))
    dt_option = "--dt 2026-02-02 2026-02-11"
    assert command("add-fields screen=props.screen") == command(f"run {dt_option}") == 0
    assert command(f"repair {dt_option} --keys user_id=uid") == 0
    assert values(spark.read.parquet(f"{tmp_path}/curated"), "screen") == ["home"] * 6

    for step in (
        f"quarantine {dt_option}",
        f"derive {dt_option}",
        "expire --keep-days 9",
    ):
        assert command(step) == 0
    assert capsys.readouterr().out.endswith(f"\n{tmp_path}/curated/dt={day(0)}\n")
    assert command(f"erase --input {tmp_path}/leavers") == 0
    for file in list_parquet_files(tmp_path) - list_parquet_files(tmp_path / "leavers"):
        for row in pq.read_table(file).to_pylist():
            assert row.get("user_id") != 555 and "555" not in row.get("line_text", "")
    assert not any("555" in file.read_text() for file in tmp_path.rglob("*.jsonl"))
    curated_df = spark.read.parquet(f"{tmp_path}/curated")
    assert values(curated_df, "user_id", "screen") == [(777, "home")] * 2
    assert values(
        spark.read.parquet(f"{tmp_path}/metrics/daily_metrics"), "total_events"
    ) == [1, 3]


@pytest.mark.parametrize("text", ["2026-02-30", "tomorrow", "2026-02-04..2026-02-02"])
def test_dt_rejects_invalid_values(text):
    with pytest.raises(SystemExit):
        parse_args(["run", "--root", "lake", "--dt", text])


def test_run_prints_metrics_with_event_types_by_descending_count(
    command, tmp_path, capsys
):
    write_raw_file(
        tmp_path, 0, [make_event(1, kind="click"), make_event(2), make_event(3, 2)]
    )
    assert command("run --dt 2026-02-02") == 0
    printed_rows = [
        row for row in capsys.readouterr().out.replace(" ", "").split() if "2026" in row
    ]
    assert printed_rows == [
        "|2026-02-02|3|2|",
        "|2026-02-02|view|2|1|",
        "|2026-02-02|click|1|2|",
    ]


def test_steps_can_run_individually(command, lake, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2, kind="Share")])
    assert (
        command("ingest --dt 2026-02-02") == command("aggregate --dt 2026-02-02") == 0
    )
    assert values(lake.daily_metrics.read(), "total_events") == [1]
    assert (
        command("ingest --dt 2026-02-02 --force --types view share --tidy-types") == 0
    )
    assert command("check --dt 2026-02-02") == 1
    assert command("refresh") == command("compact --dt 2026-02-02") == 0
    assert command("check --dt 2026-02-02") == 0
    assert values(lake.daily_metrics.read(), "total_events") == [2]


def test_run_exits_nonzero_on_missing_input_or_quality_gate_failure(command, tmp_path):
    assert command("run --dt 2026-02-02") == 1
    write_raw_file(tmp_path, 0, [make_event(1), make_event(None)])
    assert command("run --dt 2026-02-02 --gate 0.2 0.2") == 1


def test_status_lists_pending_steps(command, tmp_path, capsys):
    write_raw_file(tmp_path, 0, [make_event(1)])
    command("ingest --dt 2026-02-02..2026-02-03")
    assert command("status --dt 2026-02-02..2026-02-03") == 1
    assert [
        row for row in capsys.readouterr().out.replace(" ", "").split() if "2026" in row
    ] == [
        "|2026-02-02|aggregate|never_run|true|",
        "|2026-02-03|ingest|failed|false|",
        "|2026-02-03|aggregate|never_run|false|",
    ]
    command("aggregate --dt 2026-02-02")
    assert command("status --dt 2026-02-02") == 0


def test_score_requires_derived_tables(command, spark, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1, 7)])
    command("ingest --dt 2026-02-02")
    assert command("score purchase --dt 2026-02-02") == 1
    assert (
        command("derive --dt 2026-02-02")
        == command("score purchase --dt 2026-02-02")
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/scores/purchased"), "user_id") == [7]


def test_corrections_keep_metrics_in_sync(command, lake, tmp_path):
    def read_totals():
        return values(lake.daily_metrics.read([day(0)]), "total_events", "dau")

    write_raw_file(tmp_path, 0, [make_event(1, 1)])
    write_raw_file(tmp_path, 1, [make_event(2, 2)])
    write_raw_file(tmp_path / "late", 0, [make_event(3, 2)])
    lake.spark.range(2, 3).toDF("user_id").write.parquet(str(tmp_path / "leavers"))
    command("run --dt 2026-02-02..2026-02-03")
    assert (command("refile --dt 2026-02-03"), read_totals()) == (0, [(2, 2)])
    assert (command(f"merge --input {tmp_path}/late/raw"), read_totals()) == (
        0,
        [(3, 2)],
    )
    assert (command(f"erase --input {tmp_path}/leavers"), read_totals()) == (
        0,
        [(1, 1)],
    )


def test_versioned_lake_rejects_in_place_changes(command, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    assert command("ingest --dt 2026-02-02 --versioned") == 0
    assert command("compact --dt 2026-02-02") == 1


def test_erase_removes_users_from_older_versions(command, spark, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1, 7), make_event(2, 8)])
    spark.range(7, 8).toDF("user_id").write.parquet(str(tmp_path / "leavers"))
    for step in ("run --versioned", "run --force"):
        assert command(f"{step} --dt 2026-02-02") == 0
    assert (
        command(f"erase --input {tmp_path}/leavers")
        == command("check --dt 2026-02-02")
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/curated"), "user_id") == [8, 8]


def test_unversioned_lake_rejects_versioned_flag(command, tmp_path):
    write_raw_file(tmp_path, 0, [make_event(1)])
    assert command("ingest --dt 2026-02-02") == 0
    assert command("ingest --dt 2026-02-02 --force --versioned") == 1
    assert not (tmp_path / "curated" / "_manifests").exists()


def test_unused_lists_only_superseded_directories(command, tmp_path, capsys):
    write_raw_file(tmp_path, 0, [make_event(1)])
    command("ingest --dt 2026-02-02 --versioned")
    (first_version,) = (tmp_path / "curated").glob("version=*/dt=*")
    command("ingest --dt 2026-02-02 --force")
    assert (command("unused curated"), command("unused raw")) == (0, 1)
    assert capsys.readouterr().out.split() == [str(first_version)]


def test_quarantine_and_audit_import_write_under_lake_root(command, spark, tmp_path):
    # The malformed line is synthetic test data.
    write_raw_file(tmp_path, 0, [make_event(1), make_event(2, kind="share"), "{broken"])
    audit_file = tmp_path / "audit" / f"dt={day(0)}" / "ingest.json"
    audit_file.parent.mkdir(parents=True)
    audit_file.write_text(json.dumps({"status": "success"}))
    assert command("quarantine --dt 2026-02-02..2026-02-03") == 0
    assert command(f"import-audit --input {tmp_path}/audit") == 0

    def read_column(subdir, column):
        return values(spark.read.parquet(f"{tmp_path}/{subdir}"), column)

    assert read_column("quarantine/accepted", "event_id") == [1]
    assert read_column("quarantine/rejected", "event_id") == [None, 2]
    assert read_column("quarantine/lines", "line_text") == ["{broken"]
    assert read_column("audit_history/*/*", "status") == ["success"]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("rolling_active_users", "dau", [2]),
        ("day_completeness", "final_events", [2] * 6),
        ("json_schema_drift", "records", [1, 2, 3, 3, 3, 3]),
        ("layer_reconciliation", "curated_complete", [True]),
        ("ledger_latest", "status", ["success"] * 3),
    ],
)
def test_queries_read_every_lake_layer(
    command, spark, tmp_path, name, column, expected
):
    write_raw_file(tmp_path, 0, [make_event(1, 1), make_event(2, 2), make_event(None)])
    command("run --dt 2026-02-02")
    assert command(f"query {name} --output {tmp_path}/result") == 0
    assert values(spark.read.parquet(f"{tmp_path}/result"), column) == expected


@pytest.mark.parametrize("name", commands.STREAMS)
def test_every_stream_runs_on_raw_layer(command, lake, tmp_path, name):
    write_raw_file(tmp_path, 0, [make_event(1), make_event(None)])
    lake.curated.declare([day(0)], complete=[day(0)])
    assert command(f"stream {name} --batch-bytes 1000000") == 0
    stream_job = commands.STREAMS[name](lake, f"{tmp_path}/streams/{name}")
    assert not stream_job.table.read().isEmpty()
