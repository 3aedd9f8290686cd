"""Reparse raw lines, repairing common producer errors."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import (
    is_fast_path_record,
    json_type,
    member,
    get_string_at_path,
    parse_top_level_values,
)
from daybook.schemas import RECORD_SCHEMA

# Fallback keys to read when a field is missing.
KEY_ALIASES = {"event_id": ("EVENT_ID",), "user_id": ("userId",)}

_INTEGER = r"-?(?:0|[1-9]\d*)"
_NUMBER = rf"{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"


def repaired_records(
    lines: DataFrame,
    key_aliases: Mapping[str, Collection[str]] = KEY_ALIASES,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and repair the records of all non-fast-path lines, without validating them.

    Accepts ``key_aliases``, ids that are quoted or end in ``.0``, and quoted timestamps.
    Whitespace is not trimmed, and malformed lines are still dropped.
    """
    text, record = F.col("line_text"), F.col("record")
    parsed = lines.filter(~is_fast_path_record(text)).withColumn(
        "values", parse_top_level_values(text)
    )
    only_objects = F.forall("values", lambda value: _json_type_of(value) == "object")
    records = parsed.withColumn(
        "record", F.explode(F.when(only_objects, F.col("values")))
    )
    raw_fields = {
        name: F.coalesce(
            *(member(record, key) for key in (name, *key_aliases.get(name, ())))
        )
        for name in RECORD_SCHEMA.names
    }
    return records.withColumns(raw_fields).select(
        "dt",
        *(_as_id(F.col(name), text).alias(name) for name in ("event_id", "user_id")),
        F.col("event_type").cast("string"),
        _as_time(F.col("event_ts")).alias("event_ts"),
        F.col("event_date").cast("string"),
        *(
            get_string_at_path(record, path).alias(name)
            for name, path in (extra_fields or {}).items()
        ),
    )


def _json_type_of(value: Column) -> Column:
    return json_type(F.schema_of_variant(value))


def _as_id(value: Column, line: Column) -> Column:
    digits = value.cast("string")
    sql_type = F.schema_of_variant(value)
    # 7.0 and 7.00 are indistinguishable once parsed, so check the literal in the raw line.
    ends_in_dot_zero = F.regexp_like(
        line, F.concat(F.lit(r":\s*"), digits, F.lit(r"\.0\s*[,}]"))
    )
    is_exact = sql_type.isin("BIGINT", "STRING") | (
        sql_type.startswith("DECIMAL") & ends_in_dot_zero
    )
    return F.when(digits.rlike(rf"\A{_INTEGER}\z") & is_exact, digits.try_cast("long"))


def _as_time(value: Column) -> Column:
    text = value.cast("string")
    is_quoted = (_json_type_of(value) == "string") & text.rlike(
        rf"\A(?:{_NUMBER}|NaN)\z"
    )
    return F.when(
        (_json_type_of(value) == "number") | is_quoted, text.try_cast("double")
    )
