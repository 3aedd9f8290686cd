"""Test nearest-neighbor search against brute-force results."""

import numpy as np
import pytest

from daybook.llm.kdtree import KdTree
from daybook.llm.neighbors import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbors,
)
from tests.support import INF, NAN, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_reference_values():
    for probability, dof, expected in [
        (0.95, 1, 3.841),
        (0.95, 16, 26.296),
        (0.99, 7, 18.475),
    ]:
        assert chi_square_quantile(probability, dof) == pytest.approx(
            expected, abs=1e-3
        )


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(2000, 3)).round(1), np.ones((300, 3))])
    tree = KdTree(points, 16)
    query = np.array([0.3, -1.0, 2.0])
    batches = list(tree.nearest_first(points, query, 4))
    assert sorted(np.concatenate([rows for rows, _ in batches])) == list(
        range(len(points))
    )
    actual_distances = np.concatenate([np.sort(distances) for _, distances in batches])
    assert actual_distances == pytest.approx(
        np.sort(np.square(points - query).sum(axis=1))
    )
    assert all(
        row in tree.members[leaf] for row, leaf in enumerate(tree.leaves_of(points))
    )


@pytest.mark.parametrize("spread", [0.05, 10], ids=["clustered", "even"])
@pytest.mark.parametrize("cell_rows", [16_384, 200], ids=["one cell", "many cells"])
def test_search_has_high_recall_and_exact_scores(table, spread, cell_rows):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(40, 48))[rng.integers(40, size=3000)]
    embeddings = (embeddings + rng.normal(0, spread, embeddings.shape)) * rng.uniform(
        0.1, 9, (3000, 1)
    )
    vectors_df = table(enumerate(embeddings.tolist()), VECTOR_SCHEMA)
    config = SearchConfig(cell_rows=cell_rows)
    actual = values(
        find_nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 20 = 0"), config)
    )

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 6)
    ]
    assert all(
        score == pytest.approx(similarities[q, v], rel=1e-12)
        for q, _, v, score in actual
    )
    assert (
        np.mean([v in np.argsort(-similarities[q])[:5] for q, _, v, _ in actual])
        >= 0.93
    )


def test_breaks_ties_among_many_duplicate_vectors_by_lowest_id(table):
    rng = np.random.default_rng(2)
    embeddings = [
        [1.0, 2, 3] if n % 3 == 0 else rng.normal(size=3).tolist() for n in range(3000)
    ]
    vectors_df = table(enumerate(embeddings), VECTOR_SCHEMA)
    result_df = find_nearest_neighbors(
        vectors_df,
        vectors_df.filter("vec_id IN (6, 2997)"),
        SearchConfig(cell_rows=100),
    )
    ranked_ids = [vec_id for _, _, vec_id, _ in values(result_df)]
    assert ranked_ids == [0, 3, 9, 12, 15] + [0, 3, 6, 9, 12]


def test_handles_edge_case_rows(table):
    invalid_embeddings = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (3, [-1.0, 0.0, 0.0]),
        (None, [1.0]),
    ]
    rows += enumerate(invalid_embeddings, 10)
    vectors_df = table((row + (0.5,) for row in rows), f"{VECTOR_SCHEMA}, score double")
    assert values(find_nearest_neighbors(vectors_df, vectors_df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -1.0),
    ]


def test_returns_no_neighbors_without_candidates(table):
    empty_df = table([], VECTOR_SCHEMA)
    single_df = table([(1, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert values(find_nearest_neighbors(vectors_df, queries_df)) == []
