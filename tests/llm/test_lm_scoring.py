"""Test context-tree weighting against its recursive definition and the unigram baseline against SQL."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import duckdb
import pytest

from daybook.llm.lm_scoring import score_texts
from daybook.llm.queries import UNIGRAM_BASELINE_SQL
from tests.llm.texts import generate_text
from tests.support import assert_same_table, values

DOCUMENT_SCHEMA = "doc_id long, text string, held_out boolean"


def get_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix, preceding bytes reversed, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bit


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Return the context-tree weighted probability of (remaining context, bit) observations."""
    estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_recursive_definition(table, depth):
    rng = Random(16)
    texts = [generate_text(rng, 4, "abé") for _ in range(8)] + [
        None,
        "",
        "ABA aba",
        "unseen ☃",
        "b",
    ]
    rows = [(doc_id, text, doc_id % 3 == 2) for doc_id, text in enumerate(texts)]
    trees = defaultdict(list)
    for _, text, held_out in rows:
        for prefix, context, bit in () if held_out else get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    train_probs = {
        prefix: weighted(observations) for prefix, observations in trees.items()
    }

    def compute_log_prob(text: str | None) -> float:
        return sum(
            math.log10(
                weighted([*trees[prefix], (context, bit)]) / train_probs.get(prefix, 1)
            )
            for prefix, context, bit in get_bit_contexts(text, depth)
        )

    actual = values(score_texts(table(rows, DOCUMENT_SCHEMA), depth), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(
        list(map(compute_log_prob, texts)), rel=1e-9
    )


def test_baseline_matches_sql_regardless_of_block_size(table):
    rng = Random(17)
    texts = [
        None,
        "",
        " \t",
        "END end",
        "É é\xa0é\x0bx\x1cy",
        "w " * 1_500_000 + "last",
    ]
    texts += [generate_text(rng, rng.randrange(50), "abAB") for _ in range(200)]
    docs_df = table(
        ((n, text, n % 5 == 1) for n, text in enumerate(texts)), DOCUMENT_SCHEMA
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(UNIGRAM_BASELINE_SQL).to_arrow_table()

    results = [
        score_texts(docs_df, block_bytes=size).toArrow() for size in (10**9, 10**5)
    ]
    for result in results:
        assert_same_table(result.select(expected.column_names), expected)
    assert_same_table(*results)


def test_in_distribution_held_out_text_has_lower_bits_per_byte(table):
    rng = Random(18)
    rows = [(n, generate_text(rng, 50, "abcd"), False) for n in range(300)]
    rows += [
        (-1, generate_text(rng, 200, "abcd"), True),
        (-2, generate_text(rng, 200, "abcdefgh"), True),
    ]
    scores = dict(
        values(score_texts(table(rows, DOCUMENT_SCHEMA)), "doc_id", "bits_per_byte")
    )
    assert 1.9 < scores[-1] < 2.4 and scores[-2] > 6


def test_handles_edge_case_rows_and_empty_training_set(table):
    rows = [(None, "ab", True, "x"), (1, None, True, "x"), (1, None, True, None)]
    scored_df = score_texts(table(rows, f"{DOCUMENT_SCHEMA}, block string"))
    assert values(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "bits_per_byte"
    ) == [
        (None, 2, 0, 0, pytest.approx(8)),
        *[(1, 1, 0, 0, pytest.approx(8))] * 2,
    ]
    assert values(
        score_texts(table([(1, "a", None)], DOCUMENT_SCHEMA)), "train_tokens"
    ) == [2]
    assert values(score_texts(table([], DOCUMENT_SCHEMA))) == []
