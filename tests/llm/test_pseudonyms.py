"""Test that pseudonymization is format-preserving, deterministic and reversible."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.pseudonyms import Cipher, Permutation, pseudonymize, rewrite
from tests.support import values

# All keys and personal data in this file are synthetic or published test values.
FORWARD = Cipher(b"test key")
BACKWARD = Cipher(b"test key", -1)
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("ip_address", "192.0.2.44"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Jo.81+x@mail7.example.com"),
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1001])
def test_feistel_network_is_invertible_permutation(size):
    permutation = Permutation(b"test key", size)
    permuted = [permutation.apply(value) for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [permutation.apply(value, inverse=True) for value in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize("kind, value", PII_VALUES)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"Voilà: {value}."
    pseudonymized, spans = rewrite(text, FORWARD)
    assert spans == [(kind, 7, 7 + len(value))]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert rewrite(pseudonymized, BACKWARD) == (text, spans)
    assert rewrite(text, Cipher(b"other key"))[0] != pseudonymized


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-45-6789",
        "2023-02-29",
        "256.1.1.1",
        "version 1.2.3.4.5",
        "3.4111111111111111",
        "id4111111111111111",
        "License, Version 2.0. @home",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite(text, FORWARD) == (text, [])


def test_pseudonym_is_consistent_across_formats():
    def get_pseudonym_digits(text: str) -> list[str]:
        return re.findall(r"\d+", rewrite(text, FORWARD)[0])

    assert (
        "".join(get_pseudonym_digits("4111 1111 1111 1111"))
        == get_pseudonym_digits("4111111111111111")[0]
    )
    assert (
        get_pseudonym_digits("1999-12-31") == get_pseudonym_digits("31.12.1999")[::-1]
    )
    assert get_pseudonym_digits("+1 (202) 555-0143")[1:] == get_pseudonym_digits(
        "202-555-0143"
    )


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.sampled_from(PII_VALUES), max_size=4),
    st.sampled_from([" ", ", ", "\n", " and "]),
)
def test_detects_all_adjacent_values(pii_values, separator):
    text = separator.join(value for _, value in pii_values)
    pseudonymized, spans = rewrite(text, FORWARD)
    assert [(kind, text[start:end]) for kind, start, end in spans] == pii_values
    assert rewrite(pseudonymized, BACKWARD)[0] == text


def test_pseudonyms_match_across_documents_and_edge_case_rows_are_unchanged(table):
    long_text = "word 1 " * 300_000 + "a" * 100_000 + " 192.0.2.44"
    rows = [(1, "at 192.0.2.44")] * 2 + [
        (2, long_text),
        (3, None),
        (4, ""),
        (None, "x"),
    ]
    docs_df = table(
        (row + ("clash",) for row in rows), "doc_id long, text string, pii_spans string"
    )
    pseudonymized_df = pseudonymize(docs_df, "test secret")

    rows_by_id = {row.doc_id: row for row in pseudonymized_df.collect()}
    assert rows_by_id[1].text[3:] == rows_by_id[2].text[-10:] != "192.0.2.44"
    assert [tuple(span) for span in rows_by_id[1].pii_spans] == [("ip_address", 3, 13)]
    assert [tuple(rows_by_id[n])[1:] for n in (3, 4, None)] == [
        (None, []),
        ("", []),
        ("x", []),
    ]
    restored_df = pseudonymize(pseudonymized_df, "test secret", undo=True)
    assert values(restored_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert values(pseudonymize(table([]), "test secret")) == []
