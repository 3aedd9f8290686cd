"""Find and remove a user's records in unparsed JSON lines.

Erasure must match more broadly than ingest: a record also belongs to a user if the id is quoted,
uses the key ``userId``, or can be extracted from a truncated or malformed line. Ids in nested
values are ignored. Each line is one record, unless it is a well-formed array of objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import (
    split_array_elements,
    is_object_array,
    is_fast_path_record,
    strip_nested_objects,
)
from daybook.operators.lookup import matching

_USER_KEYS = ("user_id", "userId")
_USER_ID_PATTERN = rf'[{{,]\s*"(?:{"|".join(_USER_KEYS)})"\s*:\s*"?(-?\d++)(?![.\w])'


def user_mentions(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per ``user_id`` found, with its record's ``element`` index."""
    text, record = F.col("line_text"), F.col("record")
    parsed = F.from_json(record, ", ".join(f"{key} string" for key in _USER_KEYS))
    regex_ids = F.regexp_extract_all(
        strip_nested_objects(record), F.lit(_USER_ID_PATTERN)
    )
    ids = F.when(
        F.col("is_usual"), F.regexp_extract_all(record, F.lit(_USER_ID_PATTERN))
    ).otherwise(F.array_union(regex_ids, F.array(*(parsed[key] for key in _USER_KEYS))))
    flagged = lines.withColumn("is_usual", is_fast_path_record(text))
    records = flagged.select(
        "*", F.posexplode(_split_records(text)).alias("element", "record")
    )
    mentions = records.withColumn("id", F.explode(ids)).filter(
        F.col("id").rlike(r"\A-?\d+\z")
    )
    return mentions.select(
        *lines.columns, "element", F.col("id").try_cast("long").alias("user_id")
    )


def find_elements_to_erase(
    lines: DataFrame, users: DataFrame, user_count: int
) -> DataFrame:
    """Return the element indices and record count to erase per ``dt``, ``file`` and ``line_text``."""
    with_ids = lines.select(
        "dt", "file", "line_text", F.monotonically_increasing_id().alias("row")
    )
    matches = matching(user_mentions(with_ids), users, ["user_id"], user_count)
    return matches.groupBy("dt", "file", "line_text").agg(
        F.array_sort(F.collect_set("element")).alias("elements"),
        F.count_distinct("row", "element").alias("records"),
    )


def remove_elements(lines: DataFrame, to_erase: DataFrame) -> DataFrame:
    """Remove the records found by :func:`find_elements_to_erase`.

    The remaining elements of an array keep their original text.
    """
    text = F.col("line_text")
    erase_indices = F.col("elements")
    remaining = F.filter(
        _split_records(text), lambda _, i: ~F.array_contains(erase_indices, i)
    )
    new_text = F.concat(
        F.lit("["), F.nullif(F.array_join(remaining, ", "), F.lit("")), F.lit("]")
    )
    joined = lines.join(
        to_erase.select("line_text", "elements").distinct(), "line_text", "left"
    )
    rewritten = joined.withColumn(
        "line_text", F.when(erase_indices.isNull(), text).otherwise(new_text)
    )
    return rewritten.dropna(subset="line_text").select(lines.columns)


def _split_records(text: Column) -> Column:
    return F.when(is_object_array(text), split_array_elements(text)).otherwise(
        F.array(text)
    )
