"""Test that data mixes meet their targets exactly and distribute blocks like a global shuffle."""

from collections import Counter
from math import comb
from random import Random

import numpy as np
import pytest

from daybook.llm.mixing import (
    MixConfig,
    SplittingTree,
    compute_capped_targets,
    assign_cyclic_weights,
    sample_hypergeometric,
    plan_mix,
)
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, source string, size string"
SMALL_RECIPE = MixConfig(block_words=16, shard_blocks=40)


def make_numbered_corpus() -> list[tuple]:
    """Build documents in which each word encodes its document ID and position."""
    rng = Random(15)
    sources = rng.choices(["big", "Zed", "é", None, "tiny"], [60, 15, 15, 10, 1], k=300)
    return [
        (
            doc_id,
            " \n".join(f"{doc_id}:{n}" for n in range(rng.randrange(90))),
            source,
            "",
        )
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 60, 930], [5, 2, 1], MixConfig()) == [
        30,
        180,
        790,
    ]
    assert compute_capped_targets([500, 300, 0], [1, 3, 9], MixConfig()) == [
        200,
        600,
        0,
    ]
    assert compute_capped_targets([10, 10], [1, 0], MixConfig(total_words=100)) == [
        30,
        0,
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 0, 3, 2])
    frequencies = Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(20_000)
    )
    for sample, frequency in frequencies.items():
        probability = np.prod([comb(*pair) for pair in zip(counts, sample)]) / comb(
            10, 4
        )
        assert sum(sample) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=0.012
        )


def test_shard_ranges_are_contiguous_at_trillion_word_scale():
    sizes = [9 * 10**12, 10**12, 5]
    tree = SplittingTree(sizes, [7 * 10**12, 3 * 10**12, 15], MixConfig())
    for shard in (0, 1234, tree.shards // 2 - 1):
        offsets, quotas = tree.share(shard)
        assert list(offsets + quotas) == list(tree.share(shard + 1)[0])
        assert quotas.sum() in (2047, 2048) and quotas[0] / 2048 == pytest.approx(
            0.7, abs=0.05
        )
    assert list(sum(tree.share(tree.shards - 1))) == list(tree.quotas)


def test_mix_meets_targets_and_upsamples_evenly(table):
    rows = make_numbered_corpus()
    docs_df = table(rows, DOCUMENT_SCHEMA)
    weights = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert weights == {"Zed": 5, "big": 2, "tiny": 1, "é": 5, None: 2}
    mix = plan_mix(docs_df, weights, SMALL_RECIPE)

    segments = mix.texts(docs_df).collect()
    word_counts = Counter(word for segment in segments for word in segment.text.split())
    usage = {row.doc_id: row for row in mix.usage().collect()}
    for source in weights:
        source_rows = [row for row in rows if row[2] == source]
        repeat_counts = [
            word_counts[word] for _, text, *_ in source_rows for word in text.split()
        ]
        assert sum(repeat_counts) == round(usage[source_rows[0][0]].target)
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)
        assert usage[source_rows[0][0]].source_size == len(repeat_counts)
    for doc_id, text, *_ in rows:
        assert usage[doc_id].taken == sum(word_counts[word] for word in text.split())

    shards = {segment.shard for segment in segments}
    assert len(shards) > 10
    for shard in shards:
        shard_rows = [segment for segment in segments if segment.shard == shard]
        assert [row.position for row in shard_rows] == sorted(
            {row.position for row in shard_rows}
        )
        assert len({row.source for row in shard_rows}) >= 3


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(table):
    rows = make_numbered_corpus()
    weights = {"big": 1, None: 1}
    baseline = values(
        plan_mix(table(rows, DOCUMENT_SCHEMA), weights, SMALL_RECIPE).pieces
    )
    assert baseline == values(
        plan_mix(
            table(rows[::-1], DOCUMENT_SCHEMA).repartition(5), weights, SMALL_RECIPE
        ).pieces
    )
    reseeded_config = MixConfig(block_words=16, shard_blocks=40, seed=1)
    assert baseline != values(
        plan_mix(table(rows, DOCUMENT_SCHEMA), weights, reseeded_config).pieces
    )


def test_handles_edge_case_rows(table):
    rows = [(1, None, "a"), (2, " ", "b"), (3, "w " * 200_000, "b"), (4, "x", None)]
    docs_df = table(
        (row + ("clash",) for row in [*rows, rows[3], (None, "y", "a")]),
        DOCUMENT_SCHEMA,
    )
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert values(mix.usage(), "doc_id", "size", "source_size", "target", "taken") == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 200_000, 199_998.0, 0),
        (3, 200_000, 200_000, 199_998.0, 199_998),
        (4, 1, 1, 3.0, 3),
    ]
    assert Counter(" ".join(values(mix.texts(docs_df), "text")).split()) == {
        "w": 199_998,
        "x": 3,
    }


def test_handles_empty_input(table):
    docs_df = table([], DOCUMENT_SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert values(mix.usage()) == values(mix.texts(docs_df)) == []
