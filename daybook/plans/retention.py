"""Data deletion: user erasure requests, bot removal and retention enforcement."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.frames import create_dates_df, run_concurrently
from daybook.functions.times import lookup_by_day
from daybook.jobs.aggregate import aggregate_days
from daybook.jobs.derive import DerivedTables
from daybook.jobs.erasure import (
    Layer,
    erase_from_layers,
    erase_users,
    find_user_records,
)
from daybook.jobs.expiry import expire_days
from daybook.operators.audience import user_days
from daybook.operators.behavior import find_bursts
from daybook.operators.metrics import daily_totals
from daybook.plans import sql, staging
from daybook.plans.behavior import BURST_USERS_SQL
from daybook.plans.tables import USER_DAILY_ACTIVITY_SQL
from daybook.schemas import USER_DAY_SCHEMA
from daybook.sources.dataset import TABLES, load
from daybook.sources.files import HadoopFileSystem
from daybook.sources.layout import rebalance_by_day

# These accounts are shared by many people, so their bursts do not indicate bot activity.
SHARED_ACCOUNT_IDS = (1,)

RETENTION_DAYS = 30

ERASE_REQUESTED_USERS_SQL = rf"""
WITH records AS (
    SELECT 'raw_events' AS layer, dt, user_id, user_id AS named FROM raw_events
    UNION ALL SELECT 'late_events', dt, user_id, user_id FROM late_events
    UNION ALL SELECT 'curated_store', dt, user_id, user_id FROM curated_store
    UNION ALL SELECT 'raw_lines', dt, user_id, TRY_CAST(if(r IS NULL,
        regexp_extract(line_text, '^\s*\[?\{{[^{{]*?"user(_id|Id)": ?"?(-?\d+)', 2),
        regexp_extract(coalesce(r ->> 'user_id', r ->> 'userId'), '^-?\d+$')) AS BIGINT)
    FROM {sql.PARSED_RECORDS}
)
SELECT layer, dt, count(requested) AS erased_records, count(*) - count(requested) AS kept_records,
       count(DISTINCT user_id) FILTER (WHERE requested IS NULL) AS kept_users,
       0::BIGINT AS requested_left
FROM records
LEFT JOIN (SELECT DISTINCT user_id AS requested FROM erasure_requests) ON requested = named
GROUP BY layer, dt
"""


def erase_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested users from all four layers, then reread each to count remaining rows."""
    lake = staging.json_lake(spark, data_dir)
    requests_df = load(spark, data_dir, "erasure_requests")

    def stage_table(name: str) -> Layer:
        table = staging.new_table(spark, name, TABLES[name])
        table.append(rebalance_by_day(load(spark, data_dir, name)))
        return table

    def erase_and_report(name: str, layer: Layer) -> DataFrame:
        audit_records = erase_from_layers({name: layer}, requests_df, lake.ledger)[name]
        erased_count = lookup_by_day(
            {day: record["changed_rows"] for day, record in audit_records.items()}
        )
        remaining_df = (
            find_user_records(layer, requests_df).groupBy("dt").agg(F.sum("records"))
        )
        return (
            create_dates_df(spark, audit_records)
            .join(
                daily_totals(layer.read()).toDF("dt", "kept_records", "kept_users"),
                "dt",
                "full",
            )
            .join(remaining_df.toDF("dt", "requested_left"), "dt", "left")
            .withColumns({"layer": F.lit(name), "erased_records": erased_count})
        )

    reports = run_concurrently(
        spark,
        lambda: erase_and_report("raw_lines", lake.raw),
        lambda: erase_and_report("raw_events", stage_table("raw_events")),
        lambda: erase_and_report("late_events", stage_table("late_events")),
        lambda: erase_and_report("curated_store", stage_table("curated_store")),
    )
    count_cols = ["erased_records", "kept_records", "kept_users", "requested_left"]
    return (
        reduce(DataFrame.unionByName, reports)
        .select("layer", "dt", *count_cols)
        .fillna(0)
    )


ERASE_SCRIPT_USERS_SQL = f"""
WITH scripts AS (
    SELECT user_id AS script FROM ({BURST_USERS_SQL}) WHERE user_id NOT IN {list(SHARED_ACCOUNT_IDS)}
)
SELECT dt::VARCHAR AS event_date, count(script) AS erased_events,
       count(*) FILTER (WHERE script IS NULL) AS total_events,
       count(DISTINCT user_id) FILTER (WHERE script IS NULL) AS dau
FROM curated_store LEFT JOIN scripts ON script = user_id
GROUP BY dt HAVING erased_events > 0
"""


def erase_script_users(
    spark: SparkSession,
    data_dir: str,
    events_per_minute: int = 30,
    exempt_user_ids: Sequence[int] = SHARED_ACCOUNT_IDS,
) -> DataFrame:
    """Erase users with event bursts, except ``exempt_user_ids``, and recompute affected metrics."""
    lake = staging.new_lake(spark, data_dir)
    staging.store_curated(spark, data_dir, lake.curated)
    bots_df = find_bursts(lake.curated.read(), events_per_minute)
    erased_by_day = erase_users(
        lake.plain_curated, bots_df.filter(~F.col("user_id").isin(*exempt_user_ids))
    )
    aggregate_days(lake, erased_by_day, force=True)
    return lake.daily_metrics.read().select(
        "event_date",
        lookup_by_day(erased_by_day).alias("erased_events"),
        "total_events",
        "dau",
    )


EXPIRE_OLD_DAYS_SQL = f"""
SELECT dt, user_id, expired, * EXCLUDE (dt, user_id, expired),
       if(expired, 0, total_events) AS events_left
FROM (SELECT *, dt <= max(dt) OVER () - {RETENTION_DAYS} AS expired FROM ({USER_DAILY_ACTIVITY_SQL}))
"""


def expire_old_days(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Roll up expired partitions per user, drop their events and return all daily user activity."""
    lake = staging.new_lake(spark, data_dir)
    days = staging.store_curated(spark, data_dir, lake.curated)
    expired_days = expire_days(
        lake, retention_days, drop=HadoopFileSystem(spark, lake.root).discard
    )

    key_cols = ["dt", "user_id"]
    remaining_df = (
        lake.curated.read(expired_days)
        .groupBy(key_cols)
        .agg(F.count("*").alias("events_left"))
    )
    expired_df = (
        DerivedTables(lake)
        .user_days.read()
        .join(remaining_df, key_cols, "left")
        .fillna({"events_left": 0})
    )
    retained_df = user_days(lake.curated.read(days - expired_days.keys()))
    activity_df = expired_df.selectExpr("*", "true AS expired").unionByName(
        retained_df.selectExpr("*", "false AS expired", "total_events AS events_left")
    )
    return activity_df.select(
        *key_cols, "expired", *USER_DAY_SCHEMA.names[len(key_cols) :], "events_left"
    )
