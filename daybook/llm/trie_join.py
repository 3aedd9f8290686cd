"""Hamming distance self-join of 64-bit fingerprints by traversing pairs of binary trie nodes.

A node pair is pruned as soon as its prefixes differ in too many bits. Allowing the full error
budget at the root would prune very little in the upper levels, so the bits are treated as a ring
of ``max_bits + 1`` blocks. For any two fingerprints within the budget, there is a starting block
such that the first j blocks contain fewer than j errors, for every j (Qin and Xiao, "Pigeonring",
2018). One trie per starting block, traversed with a budget that grows with depth, therefore finds
every matching pair.

Each trie is partitioned into subtrees for Spark. A fingerprint is assigned to one subtree (as a
resident, the build side) and replicated to others reachable within the budget (as a visitor, the
probe side). Partition boundaries come from a sample, which affects only load balance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import Batches, streaming_cogroup
from daybook.llm.simhash import FINGERPRINT_BITS

SUBTREE_ROWS = 16_384

# Cap on sampled fingerprints. Above roughly 500 million input rows, subtrees grow instead.
MAX_SAMPLE_SIZE = 1_000_000

_SAMPLE_PER_SUBTREE = 32
_PAIRS_PER_STEP = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, subtree_rows: int = SUBTREE_ROWS
) -> DataFrame:
    """Return edges (``node`` > ``parent``) spanning the connected components of pairs within ``max_bits``.

    ``fingerprints`` must have one row per ``fingerprint``, with its id in ``node``. Each task emits
    a spanning forest of its matching pairs, so dense clusters produce few edges.
    """
    if not 0 <= max_bits < FINGERPRINT_BITS:
        raise ValueError(f"max_bits must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint", F.col("node").cast("long"))
    sample_modulus = max(
        subtree_rows // _SAMPLE_PER_SUBTREE, fingerprints.count() // MAX_SAMPLE_SIZE + 1
    )
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    sample = (
        sample.select("fingerprint").limit(MAX_SAMPLE_SIZE).toArrow()["fingerprint"]
    )
    rotations = [
        FINGERPRINT_BITS * block // (max_bits + 1) for block in range(max_bits + 1)
    ]
    partitioners = {
        rotation: _TriePartitioner(np.sort(_rotate_left(_to_uint64(sample), rotation)))
        for rotation in rotations
    }
    budget = (
        np.maximum(np.arange(FINGERPRINT_BITS + 1) * (max_bits + 1) - 1, 0)
        // FINGERPRINT_BITS
    )

    routed_df = fingerprints.mapInArrow(
        partial(_route_to_subtrees, partitioners, budget),
        "subtree long, bits long, node long, resides boolean",
    )
    return streaming_cogroup(
        routed_df.filter("resides").drop("resides"),
        routed_df.filter("NOT resides").drop("resides"),
        "subtree",
        len(partitioners)
        * max(partitioner.leaves for partitioner in partitioners.values()),
        partial(_join_subtree, budget),
        "node long, parent long",
    )


class _TriePartitioner:
    """Partitions the fingerprint space by prefix, with a bounded number of samples per trie leaf."""

    def __init__(self, sample: np.ndarray) -> None:
        nodes, children = [(0, 0, sample)], []
        for prefix, depth, node_sample in nodes:
            is_leaf = len(node_sample) <= _SAMPLE_PER_SUBTREE
            children.append(0 if is_leaf else len(nodes))
            if not is_leaf:
                right_prefix = prefix | 1 << (FINGERPRINT_BITS - 1 - depth)
                split = np.searchsorted(node_sample, np.uint64(right_prefix))
                nodes += [
                    (prefix, depth + 1, node_sample[:split]),
                    (right_prefix, depth + 1, node_sample[split:]),
                ]
        self.prefix = np.array([prefix for prefix, _, _ in nodes], np.uint64)
        self.depth = np.array([depth for _, depth, _ in nodes])
        self.child = np.array(children)
        self.leaves = children.count(0)
        # Leaves have fewer samples than any internal node, so they get the lowest ranks.
        self.size_rank = np.argsort(
            np.argsort([len(node_sample) for *_, node_sample in nodes], kind="stable")
        )

    def reach(
        self, bits: np.ndarray, budget: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices into ``bits`` and the leaves reachable within the budget, level by level."""
        rows = np.arange(len(bits))
        nodes = np.zeros(len(bits), np.int64)
        while len(rows):
            in_budget = _is_within_budget(
                bits[rows] ^ self.prefix[nodes], self.depth[nodes], budget
            )
            is_leaf = self.child[nodes] == 0
            yield rows[in_budget & is_leaf], nodes[in_budget & is_leaf]
            rows = np.tile(rows[in_budget & ~is_leaf], 2)
            nodes = _expand_children(self.child[nodes[in_budget & ~is_leaf]])


class _Trie:
    """A path-compressed trie in which each node covers a range of sorted, distinct fingerprints."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        bits = _to_uint64(rows["bits"])
        order = np.argsort(bits)
        self.bits = bits[order]
        self.ids = rows["node"].to_numpy()[order]
        levels, num_nodes = [], 1
        first = np.array([0])
        last = np.array([len(order) - 1])
        while len(first):
            depth = _leading_zeros(self.bits[first] ^ self.bits[last])
            is_internal = depth < FINGERPRINT_BITS
            levels.append(
                (first, last, depth, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            shift = (FINGERPRINT_BITS - 1 - depth[is_internal]).astype(np.uint64)
            split = np.searchsorted(
                self.bits, self.bits[last[is_internal]] >> shift << shift
            )
            first = np.column_stack([first[is_internal], split]).ravel()
            last = np.column_stack([split - 1, last[is_internal]]).ravel()
            num_nodes += len(first)
        self.first, self.last, self.depth, self.child = map(
            np.concatenate, zip(*levels)
        )
        self.prefix = self.bits[self.first]


class _UnionFind:
    """Disjoint sets of indices, each rooted at its smallest index."""

    def __init__(self, roots: np.ndarray) -> None:
        self.roots = roots
        self._runs = np.cumsum(np.diff(roots, prepend=-1) != 0)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of indices."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
            self._runs = np.cumsum(np.diff(self.roots, prepend=-1) != 0)

    def set_of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each index range's common root, or NaN (never compares equal) if it has none."""
        return np.where(
            self._runs[first] == self._runs[last], self.roots[first], np.nan
        )


def _route_to_subtrees(
    crowns: dict[int, _TriePartitioner], budget: np.ndarray, batches: Batches
) -> Batches:
    """Route fingerprints to subtrees, replicating only from the smaller of two subtrees to the larger."""
    for batch in batches:
        for trie_idx, (rotation, partitioner) in enumerate(crowns.items()):
            bits = _rotate_left(_to_uint64(batch["fingerprint"]), rotation)
            primary_leaf = np.empty(len(bits), np.int64)
            for rows, leaves in partitioner.reach(bits, np.zeros_like(budget)):
                primary_leaf[rows] = leaves
            for rows, leaves in partitioner.reach(bits, budget):
                should_route = (
                    partitioner.size_rank[leaves]
                    >= partitioner.size_rank[primary_leaf[rows]]
                )
                rows = rows[should_route]
                leaves = leaves[should_route]
                yield pa.record_batch(
                    {
                        "subtree": partitioner.size_rank[leaves] * len(crowns)
                        + trie_idx,
                        "bits": bits[rows].view(np.int64),
                        "node": batch["node"].take(rows),
                        "resides": leaves == primary_leaf[rows],
                    }
                )


def _join_subtree(
    budget: np.ndarray, residents: pa.Table, visitors: Batches
) -> Batches:
    """Self-join a subtree, then probe it with a trie built from each batch of ``visitors``."""
    if not (build_size := len(residents)):
        return
    build_trie = _Trie(residents)
    union_find = _UnionFind(np.arange(build_size))
    left_children = build_trie.child[build_trie.depth < FINGERPRINT_BITS]
    _union_close_pairs(
        build_trie,
        build_trie,
        0,
        (left_children, left_children + 1),
        budget,
        union_find,
    )
    for batch in visitors:
        probe_trie = _Trie(batch)
        union_find = _UnionFind(
            np.concatenate(
                [union_find.roots[:build_size], build_size + np.arange(len(batch))]
            )
        )
        _union_close_pairs(
            build_trie,
            probe_trie,
            build_size,
            (np.array([0]), np.array([0])),
            budget,
            union_find,
        )
        probe_roots = union_find.roots[build_size:]
        yield _build_edge_batch(
            probe_trie.ids[probe_roots < build_size],
            build_trie.ids[probe_roots[probe_roots < build_size]],
        )
    yield _build_edge_batch(
        build_trie.ids, build_trie.ids[union_find.roots[:build_size]]
    )


def _union_close_pairs(
    left: _Trie,
    right: _Trie,
    offset: int,
    start_pairs: tuple[np.ndarray, np.ndarray],
    budget: np.ndarray,
    union_find: _UnionFind,
) -> None:
    """Union all fingerprint pairs within the budget under the nodes in ``start_pairs``.

    Entries for ``right`` start at ``offset`` in ``union_find``. The traversal is depth-first, in
    batches of bounded size, and skips node pairs whose fingerprints are already all in one set.
    """
    stack = [start_pairs]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _PAIRS_PER_STEP:
            stack += zip(np.array_split(left_nodes, 2), np.array_split(right_nodes, 2))
            continue
        depth = np.minimum(left.depth[left_nodes], right.depth[right_nodes])
        in_budget = _is_within_budget(
            left.prefix[left_nodes] ^ right.prefix[right_nodes], depth, budget
        )
        left_nodes = left_nodes[in_budget]
        right_nodes = right_nodes[in_budget]
        depth = depth[in_budget]
        first = right.first[right_nodes] + offset
        last = right.last[right_nodes] + offset
        union_find.unite(
            left.first[left_nodes[depth == FINGERPRINT_BITS]],
            first[depth == FINGERPRINT_BITS],
        )
        is_unmerged = union_find.set_of(
            left.first[left_nodes], left.last[left_nodes]
        ) != union_find.set_of(first, last)
        if is_unmerged.any():
            left_nodes = left_nodes[is_unmerged]
            right_nodes = right_nodes[is_unmerged]
            expand_left = left.depth[left_nodes] <= right.depth[right_nodes]
            next_left = _expand_children(left.child[left_nodes[expand_left]]), np.tile(
                left_nodes[~expand_left], 2
            )
            next_right = np.tile(right_nodes[expand_left], 2), _expand_children(
                right.child[right_nodes[~expand_left]]
            )
            stack.append((np.concatenate(next_left), np.concatenate(next_right)))


def _build_edge_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    src, dst = src[src != dst], dst[src != dst]
    return pa.record_batch(
        {"node": np.maximum(src, dst), "parent": np.minimum(src, dst)}
    )


def _is_within_budget(
    diff_bits: np.ndarray, depth: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Check whether the Hamming distance over the first ``depth`` bits is at most ``budget[depth]``."""
    return (
        np.bitwise_count(diff_bits >> (FINGERPRINT_BITS - depth).astype(np.uint64))
        <= budget[depth]
    )


def _expand_children(left_children: np.ndarray) -> np.ndarray:
    return np.concatenate([left_children, left_children + 1])


def _leading_zeros(bits: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> np.uint64(shift)
    return FINGERPRINT_BITS - np.bitwise_count(bits).astype(np.int64)


def _rotate_left(bits: np.ndarray, rotation: int) -> np.ndarray:
    return bits << np.uint64(rotation) | bits >> np.uint64(FINGERPRINT_BITS - rotation)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
