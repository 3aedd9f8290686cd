"""Test SimHash grouping against a reference fingerprint and brute-force pairwise comparison."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from daybook.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from daybook.llm.trie_join import find_spanning_edges
from tests.llm.texts import (
    label_components_pairwise,
    label_connected_components,
    generate_text,
    replace_words,
)
from tests.support import values


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    "max_bits, subtree_rows", [(4, 16_384), (4, 32), (0, 32), (9, 64)]
)
def test_trie_join_components_match_brute_force(table, max_bits, subtree_rows):
    rng, simhashes = Random(max_bits), [0, 1, 2**63, 2**64 - 1]
    for size in [600, 100, *[4] * 150]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, 2, max_bits, max_bits + 1])
            )
            cluster.append(
                rng.choice(cluster[:20]) ^ sum(1 << bit for bit in flipped_bits)
            )
        simhashes += cluster
    simhashes = rng.sample(sorted(set(simhashes)), len(set(simhashes)))
    nodes_df = table(enumerate(map(signed, simhashes)), "node long, fingerprint long")

    edges = values(find_spanning_edges(nodes_df, max_bits, subtree_rows))
    nodes = range(len(simhashes))
    expected = label_components_pairwise(
        nodes, lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= max_bits
    )
    assert label_connected_components(nodes, edges) == expected
    assert all(node > parent for node, parent in edges)


def test_dense_cluster_yields_linear_edge_count(table):
    simhashes = {1 << i | 1 << j for i in range(63) for j in range(63)}
    edges_df = find_spanning_edges(
        table(enumerate(simhashes), "node long, fingerprint long"), max_bits=4
    )
    assert len(simhashes) - 1 <= edges_df.count() < 5 * len(simhashes)


def test_groups_and_deduplicates_texts_including_edge_cases(table):
    rng = Random(2)
    base_text = generate_text(rng, 900)
    long_text = generate_text(rng, 80_000)
    texts = [
        None,
        "",
        " \t\x0b\n",
        "One",
        "one",
        "a b c",
        "A\x0cb\r\nC",
        "É é",
        "é é",
        "a\xa0b c",
    ]
    texts += [
        long_text,
        f"{long_text} more",
        generate_text(rng, 900),
        *[base_text] * 600,
    ]
    texts += [
        replace_words(rng, base_text, rng.sample(range(900), 1 + count))
        for count in range(30)
    ]
    rows = [(doc_id - 3, text, "clash") for doc_id, text in enumerate(texts)]
    docs_df = table(
        [*rows, rows[5], (None, base_text, None)],
        "doc_id long, text string, node string",
    )

    simhash_by_text = {text: fingerprint(text) for text in set(texts)}
    simhashes = {doc_id: simhash_by_text[text] for doc_id, text, _ in rows}
    groups = label_components_pairwise(
        list(simhashes), lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, signed(simhashes[doc_id]), groups[doc_id]) for doc_id in simhashes
    ]
    assert values(find_near_duplicate_groups(docs_df)) == expected
    assert len(set(groups.values())) < len(set(simhashes.values()))

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(values(deduplicated_df, "doc_id")) == {None, *groups.values()}


def test_handles_empty_input(table):
    assert values(find_near_duplicate_groups(table([]))) == []
