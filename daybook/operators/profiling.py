"""Profiling reports on the data received from producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import (
    FAST_PATH_FIELDS,
    has_invalid_escape,
    has_syntax_error,
    is_blank,
    is_fast_path_record,
    json_type,
    parse_top_level_values,
)
from daybook.functions.rules import EVENT_TYPES, normalize_event_type
from daybook.functions.times import DAY, day_start_epoch
from daybook.schemas import RECORD_SCHEMA

# As epoch seconds this is beyond the year 5000; as epoch milliseconds it is in 1973.
MIN_EPOCH_MILLIS = 1e11

# An array schema also parses a single object, and variants preserve each value's original type.
_NUMERIC_FIELDS = (
    "array<struct<event_id: variant, user_id: variant, event_ts: variant>>"
)
_PROBLEMS = [None, "wrong_type", "malformed"]
_FINE, _WRONG_TYPE, _MALFORMED = range(len(_PROBLEMS))


def problem_lines(lines: DataFrame) -> DataFrame:
    """Return lines that permissive parsing turns into nulls, labeled 'malformed' or 'wrong_type'."""
    text = F.col("line_text")
    max_severity = F.aggregate(
        F.from_json(F.when(~has_invalid_escape(text), text), _NUMERIC_FIELDS),
        F.lit(_FINE),
        lambda acc, record: F.greatest(acc, _severity(record, text)),
    )
    problem = F.get(F.lit(_PROBLEMS), F.coalesce(max_severity, F.lit(_MALFORMED)))
    candidates = lines.filter(~is_fast_path_record(text) & ~is_blank(text))
    return candidates.withColumn("problem", problem).dropna(subset="problem")


def _severity(record: Column, text: Column) -> Column:
    def has_valid_id_type(value: Column) -> Column:
        return value.isNull() | F.schema_of_variant(value).isin("BIGINT", "VOID")

    event_id = record["event_id"]
    user_id = record["user_id"]
    event_ts = record["event_ts"]
    has_missing_field = event_id.isNull() | user_id.isNull() | event_ts.isNull()
    is_malformed = record.isNull() | (has_missing_field & has_syntax_error(text))
    is_number_or_null = json_type(F.schema_of_variant(event_ts)).isin("number", "null")
    has_valid_ts_type = is_number_or_null | (event_ts.cast("string") == "NaN")
    has_valid_types = (
        has_valid_id_type(event_id) & has_valid_id_type(user_id) & has_valid_ts_type
    )
    return (
        F.when(is_malformed, _MALFORMED)
        .when(has_valid_types, _FINE)
        .otherwise(_WRONG_TYPE)
    )


def field_usage(lines: DataFrame) -> DataFrame:
    """Return the record count and first and last day seen per top-level key and JSON type."""
    text = F.col("line_text")
    is_fast_path = F.col("is_usual")
    members = F.col("record").try_cast("map<string, variant>")
    parsed = (
        lines.withColumn("is_usual", is_fast_path_record(text))
        .withColumn(
            "record",
            F.explode_outer(F.when(~is_fast_path, parse_top_level_values(text))),
        )
        .select("dt", "is_usual", F.explode_outer(members))
        .filter(is_fast_path | F.isnotnull("key"))
        .withColumn("sql_type", F.schema_of_variant("value"))
    )
    # Fast-path records skip parsing. Each arrives as one row and is expanded to its known fields.
    fast_path_types = F.create_map(
        *(F.lit(item) for name, kind, _ in FAST_PATH_FIELDS for item in (name, kind))
    )
    fields = F.when(is_fast_path, fast_path_types).otherwise(
        F.create_map("key", json_type(F.col("sql_type")))
    )
    return (
        parsed.select("dt", F.explode(fields).alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(F.count("*").alias("records"), *_first_and_last_day())
        .withColumn("in_schema", F.col("field_name").isin(RECORD_SCHEMA.names))
    )


def unknown_types(
    raw: DataFrame, allowed_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Report usage of each unknown event type and the allowed type it normalizes to, if any."""
    normalized_type = normalize_event_type()
    return (
        raw.filter(~F.col("event_type").isin(*allowed_types))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            *_first_and_last_day(),
        )
        .withColumn(
            "looks_like", F.when(normalized_type.isin(*allowed_types), normalized_type)
        )
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Return row, null and distinct counts and the top value's frequency per day and column.

    Grouping sets count the values of all columns in one scan, each in its own type. A task holds
    every distinct value of its rows in memory, so read large tables with ``load_in_small_tasks``.
    """
    names = [F.when(F.grouping(column) == 0, column) for column in columns]
    value_counts = df.groupingSets(
        [["dt", column] for column in columns], "dt", *columns
    ).agg(F.coalesce(*names).alias("column_name"), F.count("*").alias("rows"))
    is_not_null = F.coalesce(
        *(F.when(F.isnotnull(column), True) for column in columns), F.lit(False)
    )
    return value_counts.groupBy("dt", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("rows"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_values"),
        F.max(F.when(is_not_null, F.col("rows")).otherwise(0)).alias("top_count"),
    )


def check_clocks(events: DataFrame) -> DataFrame:
    """Classify ``event_ts`` relative to ``dt`` and count events and users per day and category."""
    event_ts = F.col("event_ts")
    day_start = day_start_epoch()
    category = (
        F.when(F.isnan(event_ts) | (F.abs(event_ts) == float("inf")), "not_finite")
        .when(event_ts <= 0, "not_positive")
        .when((event_ts >= day_start) & (event_ts < day_start + DAY), "in_day")
        .when(event_ts >= MIN_EPOCH_MILLIS, "milliseconds")
        .when(event_ts < day_start, "before_day")
        .otherwise("after_day")
    )
    return events.groupBy("dt", category.alias("verdict")).agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
    )


def _first_and_last_day() -> list[Column]:
    return [F.min("dt").alias("first_day"), F.max("dt").alias("last_day")]
