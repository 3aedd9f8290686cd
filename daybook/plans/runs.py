"""Pipeline run scenarios: end-to-end, on-demand, scheduled, restarted and concurrent runs."""

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import SECONDS_PER_HOUR, day_start_epoch
from daybook.jobs.audit import MissingInputError, RunContext
from daybook.jobs.overlap import simulate_concurrent_ingest
from daybook.jobs.run import run_days
from daybook.jobs.schedule import replay_scheduled_runs
from daybook.operators.metrics import (
    daily_totals,
    zero_fill_days,
    join_status_and_metrics,
)
from daybook.plans import sql, staging
from daybook.schemas import AGGREGATE, FAILED, INGEST, SUCCESS, PIPELINE
from daybook.sources.dataset import load
from daybook.sources.day_table import DayTable
from daybook.sources.days import DayView

# The UTC hour at which the scheduler starts each day's run.
START_HOUR = 23

RUN_DAYS_END_TO_END_SQL = f"""
SELECT dt::VARCHAR AS event_date, 'success' AS status, count(event_id) AS total_events,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE event_type = 'view') AS view_events,
       count(*) FILTER (WHERE event_type = 'click') AS click_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events
FROM (SELECT DISTINCT dt FROM raw_lines) LEFT JOIN {sql.kept(sql.PARSED_LINES)} USING (dt)
GROUP BY dt
"""


def run_days_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all days from raw JSON lines; return run status joined with both metrics tables."""
    lake = staging.json_lake(spark, data_dir)
    run_days(lake, lake.raw.days())
    runs_df = lake.ledger.read().filter(F.col("job") == PIPELINE)
    return join_status_and_metrics(
        runs_df, lake.daily_metrics.read(), lake.events_by_type.read()
    )


RUN_REQUESTED_DAYS_SQL = f"""
WITH requested AS (SELECT dt, bool_or(forced) AS forced FROM run_requests GROUP BY dt),
runnable AS (
    SELECT dt, forced OR NOT {sql.is_complete("curated")} AS rebuilt,
           {sql.is_complete("daily_metrics")} AND {sql.is_complete("events_by_type")} AS has_metrics
    FROM requested WHERE dt IN {sql.RAW_DAYS}
), afterwards AS (
    FROM {sql.kept("raw_events")} WHERE dt IN (SELECT dt FROM runnable WHERE rebuilt)
    UNION ALL SELECT {sql.EVENT_COLUMNS} FROM curated_store
    WHERE dt IN (SELECT dt FROM runnable WHERE NOT rebuilt)
)
SELECT dt, 'success' AS status, rebuilt AS downstream_force,
       if(rebuilt, 'success', 'skipped') AS ingest_status,
       if(rebuilt OR NOT has_metrics, 'success', 'skipped') AS aggregate_status, total_events, dau
FROM runnable JOIN {sql.totals("afterwards", "runnable")} USING (dt)
UNION ALL BY NAME SELECT dt, 'failed' AS status FROM requested WHERE dt NOT IN {sql.RAW_DAYS}
"""


def run_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process run requests against the existing lake and return each day's status and totals."""
    lake = staging.restored_lake(spark, data_dir)
    requests_df = (
        load(spark, data_dir, "run_requests").groupBy("dt").agg(F.bool_or("forced"))
    )
    force_by_day = dict(requests_df.collect())
    # Days without input are reported below, from their audit records.
    with suppress(MissingInputError):
        run_days(
            lake, force_by_day, force=[day for day in force_by_day if force_by_day[day]]
        )

    runnable_days = lake.raw.days().intersection(force_by_day)
    runs_df = lake.ledger.read().filter(F.col("job") == PIPELINE)
    return runs_df.select(
        "dt",
        "status",
        F.when(F.col("status") == SUCCESS, F.col("forced")).alias("downstream_force"),
        "ingest_status",
        "aggregate_status",
    ).join(
        zero_fill_days(daily_totals(lake.curated.read(runnable_days)), runnable_days),
        "dt",
        "left",
    )


class _InjectedFailure(RuntimeError):
    """Raised to fail the first attempt of the restart simulation."""


class _FaultInjectingTable(DayTable):
    """A table that fails after writing its data but before marking the partitions complete."""

    def declare(self, days: Collection[date], complete: Collection[date]) -> None:
        raise _InjectedFailure(f"stopped before completing {self.path}")


RESTART_AFTER_STOP_SQL = f"""
WITH metrics AS {sql.totals(sql.kept("raw_events"), sql.RAW_DAYS)}
SELECT dt, 1 AS attempt, 'success' AS ingest_status, 'failed' AS aggregate_status,
       NULL::BIGINT AS total_events, NULL::BIGINT AS dau FROM metrics
UNION ALL SELECT dt, 2, 'skipped', 'success', total_events, dau FROM metrics
UNION ALL SELECT dt, 3, 'skipped', 'skipped', total_events, dau FROM metrics
"""


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure during aggregation, rerun twice and report each attempt."""
    lake = staging.new_lake(spark, data_dir)
    days = lake.raw.days()
    failing_table = _FaultInjectingTable(
        spark, lake.events_by_type.path, lake.events_by_type.schema
    )
    with suppress(_InjectedFailure):
        run_days(replace(lake, events_by_type=failing_table), days, run=RunContext("1"))
    run_days(lake, days, run=RunContext("2"))
    run_days(lake, days, run=RunContext("3"))

    status_cols = [
        F.max(F.when(F.col("job") == job, F.col("status"))).alias(f"{job}_status")
        for job in (INGEST, AGGREGATE)
    ]
    has_metrics = F.col("aggregate_status") != FAILED
    return (
        lake.ledger.read()
        .groupBy("dt", F.col("run_id").cast("int").alias("attempt"))
        .agg(*status_cols)
        .join(lake.daily_metrics.read().drop("event_date"), "dt", "left")
        .withColumns(
            {name: F.when(has_metrics, F.col(name)) for name in ("total_events", "dau")}
        )
    )


_LANDED_BEFORE_START = f"""(
    FROM raw_events WHERE epoch_us(landed_at) <= epoch_us(dt + INTERVAL {START_HOUR} HOUR)
)"""

SCHEDULED_DAILY_RUNS_SQL = f"""
WITH starts AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM raw_events
), figures AS (
    SELECT dt, count(*) AS raw, count(*) FILTER (WHERE {sql.IS_VALID}) AS valid
    FROM {_LANDED_BEFORE_START} GROUP BY dt
)
SELECT dt, if(raw IS NULL, 'failed', 'success') AS status, raw, valid, total_events AS dedup,
       if(valid = 0, 0, (valid - dedup) / valid)::DOUBLE AS dup_rate, total_events, dau
FROM starts LEFT JOIN figures USING (dt)
LEFT JOIN {sql.totals(sql.kept(_LANDED_BEFORE_START), "figures")} USING (dt)
"""


def scheduled_daily_runs(
    spark: SparkSession, data_dir: str, hour: int = START_HOUR
) -> DataFrame:
    """Simulate a daily run at the given UTC hour, using only records that had arrived by then."""
    lake = staging.new_lake(spark, data_dir)
    ordinals = [day.toordinal() for day in lake.raw.days()]
    date_range = map(
        date.fromordinal, range(min(ordinals, default=1), max(ordinals, default=0) + 1)
    )
    start_times = [datetime.combine(day, time(hour), UTC) for day in date_range]
    # Runs without input are reported below, from their audit records.
    with suppress(MissingInputError):
        replay_scheduled_runs(lake, load(spark, data_dir, "raw_events"), start_times)

    runs_df = lake.ledger.read().filter(F.col("job") == PIPELINE)
    runs_df = runs_df.select("dt", "status", "raw", "valid", "dedup", "dup_rate")
    return runs_df.join(lake.daily_metrics.read().drop("event_date"), "dt", "left")


OVERLAPPING_RUNS_SAME_DAY_SQL = f"""
WITH days AS (SELECT dt FROM raw_events UNION SELECT dt FROM curated_store)
SELECT dt, earlier.total_events AS events_before, scheduled.total_events AS scheduled_events,
       backfill.total_events AS backfill_events, true AS always_whole, true AS ends_current
FROM {sql.totals("curated_store", "days")} earlier
LEFT JOIN {sql.totals(sql.kept(_LANDED_BEFORE_START), sql.RAW_DAYS)} scheduled USING (dt)
LEFT JOIN {sql.totals(sql.kept("raw_events"), sql.RAW_DAYS)} backfill USING (dt)
"""


def overlapping_runs_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled ingest and a forced backfill concurrently on the same versioned partitions.

    The scheduled run sees only records that arrived by its start, so the two write different rows.
    See :func:`~daybook.jobs.overlap.simulate_concurrent_ingest` for the result.
    """
    lake = staging.new_lake(spark, data_dir, versioned=True)
    staging.store_curated(spark, data_dir, lake.curated)
    start_time = F.timestamp_seconds(day_start_epoch() + START_HOUR * SECONDS_PER_HOUR)
    on_time_df = lake.raw.read().filter(F.col("landed_at") <= start_time)
    return simulate_concurrent_ingest(
        lake, DayView(on_time_df, "on_time", lake.raw.days())
    )
