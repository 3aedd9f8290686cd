"""Keyed, format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is ranked among all valid values of the same format, and a keyed
Feistel network maps that rank to another. Card numbers and dates therefore stay valid, equal values
get the same pseudonym in every document, distinct values never collide, and no lookup table is
needed. Anyone with the secret can reverse the mapping.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256, shake_256
from math import isqrt, prod
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import iter_chunk_slices

_FEISTEL_ROUNDS = 10

# Supported date range, and valid IPv4 octet values keyed by digit count.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)`` using a Feistel network with cycle walking."""

    key: bytes
    size: int

    def apply(self, number: int, inverse: bool = False) -> int:
        """Apply the permutation, or its inverse, to ``number``."""
        base = isqrt(self.size - 1) + 1
        while True:
            left, right = divmod(number, base)
            for round_index in range(_FEISTEL_ROUNDS):
                if inverse:
                    left, right = (
                        right - self._noise(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % base, left
                else:
                    left, right = right, (left + self._noise(round_index, right)) % base
            if (number := left * base + right) < self.size:
                return number

    def _noise(self, round_index: int, half_block: int) -> int:
        stream = shake_256(b"%b/%d/%d" % (self.key, round_index, half_block))
        return int.from_bytes(stream.digest(self.size.bit_length() // 8 + 9))


@dataclass(frozen=True)
class Cipher:
    """Shifts a value ``step`` positions along a keyed cycle over all values of the same format.

    Unlike the underlying permutation, the cycle has no fixed points.
    """

    key: bytes
    step: int = 1

    def fields[T](
        self, tweak: str, values: Sequence[T], domains: Sequence[Sequence[T]]
    ) -> list[T]:
        """Encrypt values within their domains. Raise ValueError if one is outside its domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        size = prod(map(len, domains))
        permutation = Permutation(self.key + f"{tweak}/{size}".encode(), size)
        rank = permutation.apply(
            (permutation.apply(rank) + self.step) % size, inverse=True
        )
        encrypted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            encrypted.append(domain[index])
        return encrypted[::-1]

    def symbols(self, tweak: str, value: str) -> str:
        """Encrypt a string, mapping digits to digits and letters to letters of the same case."""
        alphabets = [
            (
                digits
                if char.isdigit()
                else ascii_lowercase if char.islower() else ascii_uppercase
            )
            for char in value
        ]
        return "".join(self.fields(tweak, value, alphabets))


def _pseudonymize_card(value: str, cipher: Cipher) -> str:
    number = _extract_alphanumeric(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        raise ValueError("wrong check digit")
    payload = number[0] + cipher.symbols(f"card {number[0]}", number[1:-1])
    return _apply_format(payload + _luhn_check_digit(payload), value)


def _pseudonymize_iban(value: str, cipher: Cipher) -> str:
    country = value[:2]
    check_digits = value[2:4]
    account = _extract_alphanumeric(value[4:])
    if _iban_check_digits(country, account) != check_digits:
        raise ValueError("wrong check digits")
    account = cipher.symbols(f"iban {country}", account)
    return _apply_format(
        country + _iban_check_digits(country, account) + account, value
    )


def _pseudonymize_ssn(value: str, cipher: Cipher) -> str:
    fields = [int(field) for field in value.split("-")]
    return "{:03}-{:02}-{:04}".format(*cipher.fields("ssn", fields, _SSN_FIELDS))


def _pseudonymize_phone(value: str, cipher: Cipher) -> str:
    number = _extract_alphanumeric(value)
    is_international = value.startswith("+") and number[0] != "1"
    prefix_len = 2 if is_international else len(number) - 10
    if not 8 <= len(number) <= 15:
        raise ValueError("wrong length")
    tweak = f"phone {number[:prefix_len] if is_international else 1}"
    return _apply_format(
        number[:prefix_len] + cipher.symbols(tweak, number[prefix_len:]), value
    )


def _pseudonymize_ip_address(value: str, cipher: Cipher) -> str:
    octets = value.split(".")
    domains = [_OCTET_RANGES[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.fields("ip", [int(octet) for octet in octets], domains))
    )


def _pseudonymize_date(value: str, cipher: Cipher) -> str:
    separator = re.search(r"\D", value)[0]
    field_order = {"-": "year month day", ".": "day month year", "/": "month day year"}[
        separator
    ].split()
    parsed_date = date(**dict(zip(field_order, map(int, value.split(separator)))))
    encrypted_date = date.fromordinal(
        *cipher.fields("date", [parsed_date.toordinal()], [_DATE_ORDINALS])
    )
    return separator.join(
        f"{getattr(encrypted_date, field):02}" for field in field_order
    )


def _pseudonymize_email(value: str, cipher: Cipher) -> str:
    local_part, domain = value.split("@")
    encrypted = cipher.symbols(
        f"email {domain.lower()}", _extract_alphanumeric(local_part)
    )
    return f"{_apply_format(encrypted, local_part)}@{domain}"


# Maps each PII kind to its regex and its pseudonymizer, which raises ValueError on invalid values.
PII_FORMATS: dict[str, tuple[str, Callable[[str, Cipher], str]]] = {
    "email": (
        r"[^\W_][\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        r"|\+[2-9](?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
}

_ANY_FORMAT = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
_PII_PATTERN = re.compile(
    rf"(?<![^\W_])(?<!\d\.)(?:{_ANY_FORMAT})(?:(?![^\W_]|\.\d)|(?=T\d))", re.ASCII
)

_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def pseudonymize(docs: DataFrame, secret: str, undo: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and add or replace ``pii_spans`` (kind, start, end per match).

    Pseudonyms preserve length and punctuation, so the spans (0-based character offsets) apply to
    both the input and the output text. Card numbers keep their first digit, phone numbers and IBANs
    their country code, and email addresses their domain. Set ``undo`` to restore the originals.

    Rows are processed independently and without truncation. Null and empty texts pass through with
    no spans. All rows, including duplicates, and all other columns are preserved. Empty input gives
    empty output.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cipher = Cipher(sha256(secret.encode()).digest(), -1 if undo else 1)

    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts)
        )
        results = (
            [rewrite(text, cipher) if text else None for text in chunk]
            for chunk in chunks
        )
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    # Every PII format contains a digit or "@", so other texts don't need to leave the JVM.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    result = F.col("pii_spans")
    return docs.withColumn("pii_spans", pseudonymize_udf(candidate_text)).withColumns(
        {
            "text": F.coalesce(result.text, "text"),
            "pii_spans": F.coalesce(result.spans, F.array()),
        }
    )


def rewrite(text: str, cipher: Cipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace valid PII values in ``text`` and return the new text with the replaced spans."""
    segments, spans, last_end = [], [], 0
    for match, pseudonym in _iter_pii_replacements(text, cipher):
        segments += [text[last_end : match.start()], pseudonym]
        spans.append((match.lastgroup, *match.span()))
        last_end = match.end()
    return "".join(segments) + text[last_end:], spans


def _iter_pii_replacements(text: str, cipher: Cipher) -> Iterator[tuple[re.Match, str]]:
    for match in _PII_PATTERN.finditer(text):
        try:
            pseudonym = PII_FORMATS[match.lastgroup][1](match[0], cipher)
        except ValueError:
            continue
        yield match, pseudonym


def _extract_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_format(chars: str, template: str) -> str:
    """Replace the alphanumeric characters of ``template`` with ``chars``, in order."""
    replacements = iter(chars)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"
