"""Check connected components and outlier trimming against iterative reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from daybook.operators.components import connected_components
from daybook.operators.outliers import trim_outlier_users
from daybook.schemas import LONG, schema
from tests.support import day, make_event, values


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(5)
    edges = [
        *pairwise(range(-70, 0)),
        *pairwise(rng.sample(range(1000, 1150), 150)),
        *((2500, leaf) for leaf in range(2000, 3000) if leaf != 2500),
        *(rng.sample(range(5000, 5200), 2) for _ in range(120)),
        *[(2**63 - 1, -(2**63))] * 2,
    ]
    rows = ({"node": max(edge), "parent": min(edge)} for edge in edges)
    actual_df = connected_components(frame(rows, schema(node=LONG, parent=LONG)))
    assert values(actual_df) == label_connected_components(edges)


def trim_outliers(counts, max_stddevs):
    while True:
        n, total, sum_of_squares = (
            len(counts),
            sum(counts),
            sum(count**2 for count in counts),
        )
        threshold = max_stddevs**2 * (n * sum_of_squares - total**2)
        inliers = [
            count for count in counts if max(0, n * count - total) ** 2 <= threshold
        ]
        if inliers == counts:
            return inliers
        counts = inliers


@pytest.mark.parametrize(
    ("users_by_count", "deviations"),
    [
        ({1: 200, 2: 50, 12: 1, 60: 1, 900: 1}, 6),
        ({1: 36, 8: 1}, 6),
        ({1: 37, 8: 1}, 6),
        ({3: 5}, 6),
        ({1: 30, 2: 9, 3: 8, 5: 2, 9: 3, 10: 4, 25: 1, 70: 1}, 2),
    ],
    ids=[
        "masked outliers",
        "at the limit",
        "just over it",
        "all equal",
        "several stable counts",
    ],
)
def test_single_pass_trimming_matches_iterative_trimming(
    frame, users_by_count, deviations
):
    counts = list(Counter(users_by_count).elements())
    user_ids = [user_id for user_id, count in enumerate(counts) for _ in range(count)]
    actual_df = trim_outlier_users(
        frame(make_event(n, user_id) for n, user_id in enumerate(user_ids)), deviations
    )
    inliers = trim_outliers(counts, deviations)
    removed_totals = (len(counts) - len(inliers), sum(counts) - sum(inliers))
    assert values(actual_df) == [(day(0), len(inliers), sum(inliers), *removed_totals)]
