"""Column expressions for tokenizing text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing a-z separately is a fast path that skips the Unicode category checks for most characters.
_WORD_PATTERN = r"[a-z[\p{L}\p{M}\p{N}]]+"


def split_on_whitespace(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace. Null text gives an empty array."""
    return _extract_matches(text, r"\S+")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def hash_words(text: Column) -> Column:
    """Return a 64-bit hash per alphanumeric token, ignoring case, punctuation and whitespace."""
    return F.transform(
        _extract_matches(F.lower(text), _WORD_PATTERN), lambda word: F.xxhash64(word)
    )


def has_words(text: Column) -> Column:
    """Return whether :func:`hash_words` would find at least one token."""
    return text.rlike(_WORD_PATTERN)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
