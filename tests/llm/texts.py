"""Synthetic text generators and reference algorithms for operator tests."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random


def words(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words of 4 to 8 letters, which rarely repeat with the default alphabet."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Return the output of :func:`words` as a space-separated string."""
    return " ".join(words(rng, count, alphabet))


def replace_words(rng: Random, text: str, positions: Iterable[int]) -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = words(rng, 1, "qrstuvwxyz")[0]
    return " ".join(tokens)


def label_connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[Sequence[T]]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: T) -> T:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def label_components_pairwise[T: Hashable](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Run :func:`label_connected_components` on the edges found by testing every pair of nodes."""
    return label_connected_components(
        nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair))
    )
