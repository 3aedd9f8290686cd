"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MONDAY = date(2026, 2, 2)
NAN = float("nan")
INF = float("inf")


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local Spark session with a large UTC offset to expose time zone dependence."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int) -> date:
    """Return the date ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(number)


def day_start_epoch(number: int) -> float:
    """Return midnight UTC on ``day(number)`` in epoch seconds."""
    return datetime.combine(day(number), datetime.min.time(), UTC).timestamp()


def epoch_to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def make_event(event_id, user=1, kind="view", *, on=0, at=0.0, **overrides) -> dict:
    """Build an event ``at`` seconds into ``day(on)``. ``overrides`` replace the valid defaults."""
    return {
        "dt": day(on),
        "event_id": event_id,
        "user_id": user,
        "event_type": kind,
        "event_ts": day_start_epoch(on) + at,
        "event_date": day(on).isoformat(),
        "landed_at": epoch_to_datetime(day_start_epoch(on) + at),
        "ingested_at": epoch_to_datetime(day_start_epoch(on + 1)),
    } | overrides


def to_json_line(record: Mapping) -> str:
    """Serialize an event in the producer's JSON format."""
    fields = ("event_id", "user_id", "event_type", "event_ts", "event_date")
    return json.dumps({name: record[name] for name in fields})


def write_raw_file(root: Path, on: int, records: Iterable[Mapping | str]) -> None:
    """Overwrite a date partition's raw JSONL file with ``records`` (events or raw lines)."""
    partition_dir = root / "raw" / f"dt={day(on)}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else to_json_line(record)
        for record in records
    )
    (partition_dir / "events.jsonl").write_text("".join(f"{line}\n" for line in lines))


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars for a single column."""
    table = df.select(*columns or df.columns).toArrow()
    rows = _to_sorted_rows(table)
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def list_parquet_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. File names are unique to the write that created them."""
    return set(Path(directory).rglob("*.parquet"))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    # Import lazily: processes that only start a session may not have DuckDB on their path.
    import duckdb

    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as sorted tuples."""
    return _to_sorted_rows(run_sql(data_dir, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats may differ by rounding error, except in ``*_ts`` columns, which must match exactly.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    tolerances = [0 if name.endswith("_ts") else 1e-9 for name in actual.column_names]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted, tolerance: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=tolerance)
    return found == wanted


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
