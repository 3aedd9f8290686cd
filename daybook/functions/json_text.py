"""Expressions that inspect JSON text without imposing a schema on its values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_INTEGER = r"-?(?:0|[1-9]\d{0,17})"
_PLAIN_STRING = r'"[\w -]{0,64}"'

# Matches a string (possibly unterminated), a bracket, or a run of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^"\[\]{}]++'

# When parsing strings rather than files, Spark accepts some non-ASCII characters as hex digits.
_INVALID_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u(?![0-9a-fA-F]{4})"

# (name, JSON type, value pattern) for each field, in the order producers normally write them.
FAST_PATH_FIELDS = (
    ("event_id", "number", _JSON_INTEGER),
    ("user_id", "number", _JSON_INTEGER),
    ("event_type", "string", _PLAIN_STRING),
    ("event_ts", "number", _JSON_INTEGER + r"(?:\.\d{1,18})?"),
    ("event_date", "string", _PLAIN_STRING),
)


def is_fast_path_record(text: Column) -> Column:
    """Return whether the text is an object with exactly the ``FAST_PATH_FIELDS``.

    Nearly every line matches, and the regex is much faster than parsing the JSON.
    """
    fields_pattern = ", ?".join(
        f'"{name}": ?{pattern}' for name, _, pattern in FAST_PATH_FIELDS
    )
    return text.rlike(rf"\A\{{{fields_pattern}\}}\z")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_JSON_WHITESPACE}\z")


def has_syntax_error(text: Column) -> Column:
    """Return whether an object or array of objects is malformed, without reading any fields.

    If an error occurs in a field that Spark reads, it nulls that field and may continue parsing.
    """
    return F.from_json(text, "array<struct<>>").isNull()


def has_invalid_escape(text: Column) -> Column:
    """Return whether a Unicode escape lacks its four hex digits, making the line malformed."""
    return text.contains("\\u") & text.rlike(_INVALID_ESCAPE)


def parse_top_level_values(text: Column) -> Column:
    """Parse a JSON array or a single JSON value into an array of variants.

    Returns null for malformed text. Unlike ``parse_json``, ``from_json`` accepts an unquoted NaN,
    matching the raw reader.
    """
    array_text = F.when(_starts_with_array(text), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    return F.from_json(F.when(~has_invalid_escape(text), array_text), "array<variant>")


def member(value: Column, key: str) -> Column:
    """Return the variant at this exact key of an object, or null if the key is missing."""
    return F.try_variant_get(value, f"$['{key}']", "variant")


def get_string_at_path(value: Column, key_path: str) -> Column:
    """Extract the value at a dot-separated path from a variant, as a string."""
    json_path = "".join(f"['{key}']" for key in key_path.split(".") if key)
    return F.try_variant_get(value, f"${json_path}", "string")


def json_type(sql_type: Column) -> Column:
    """Map a ``schema_of_variant`` type to its JSON type name. Missing values map to "null"."""
    return (
        F.when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object. Never null."""
    json_types = F.transform(
        parse_top_level_values(text),
        lambda value: json_type(F.schema_of_variant(value)),
    )
    return json_types.eqNullSafe(F.array(F.lit("object"))) & ~_starts_with_array(text)


def is_object_array(text: Column) -> Column:
    """Return whether the text is a complete JSON array containing only objects."""
    json_types = F.transform(
        parse_top_level_values(text),
        lambda value: json_type(F.schema_of_variant(value)),
    )
    return _starts_with_array(text) & F.forall(
        json_types, lambda type_name: type_name == "object"
    )


def split_array_elements(text: Column) -> Column:
    """Return the original text of each object in a line that satisfies :func:`is_object_array`."""

    def replace_token(token: Column, depth: Column) -> Column:
        return (
            F.when((token == "}") & (depth == 1), "}\n")
            .when((token == "{") | (depth > 0), token)
            .otherwise("")
        )

    return F.array_remove(F.split(_replace_tokens(text, replace_token), "\n"), "")


def strip_nested_objects(text: Column) -> Column:
    """Remove the contents of nested objects from JSON text, which may be malformed."""
    return _replace_tokens(
        text, lambda token, depth: F.when(depth > 1, "").otherwise(token)
    )


def _replace_tokens(
    text: Column, replace_token: Callable[[Column, Column], Column]
) -> Column:
    """Rewrite each token with ``replace_token``, given the object nesting depth before it."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token == "{", 1).when(token == "}", -1).otherwise(
            0
        )
        updated_text = F.concat(acc["text"], replace_token(token, acc["depth"]))
        return F.struct(depth.alias("depth"), updated_text.alias("text"))

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial_state, append_token
    )["text"]


def _starts_with_array(text: Column) -> Column:
    return text.rlike(rf"\A{_JSON_WHITESPACE}\[")
