"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes.

A byte is encoded as eight binary decisions, each with its own context tree over the preceding
bytes, most recent first. Every node computes a Krichevsky-Trofimov (KT) estimate from its counts
and weights it against its children by how well each explains the training text. A prediction is
the mixture over all depths under these weights.

The ``gram`` column packs an n-gram into a long: the context, most recent byte highest, followed by
the next byte. The subtrees below the two most recent bytes are independent and are weighted by
separate tasks. Only the top two levels, at most 65,536 rows, are weighted on the driver.
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import get_bytes_and_offsets
from daybook.llm.steps import stored

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads its initial context.
BOUNDARY = 0xFF

# With at most four bytes of context, a subtree has at most 2^24 n-grams.
DEPTHS = range(2, 5)

_BITS = range(8)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram for every byte and end of text, and the n-gram count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    pad_positions = np.repeat(offsets, depth)
    padded = np.insert(data, pad_positions, BOUNDARY)
    packed = np.zeros((len(padded) - depth, 8), np.uint8)
    packed[:, 0] = padded[depth:]
    for i in range(depth):
        packed[:, i + 1] = padded[i : i + len(packed)]
    # Only the first boundary byte after a text is predicted; the rest are padding.
    pad_rows = (pad_positions + np.arange(len(pad_positions))).reshape(-1, depth)[
        1:, 1:
    ] - depth
    return np.delete(packed.view("<i8").ravel(), pad_rows.ravel()), np.diff(offsets) + 1


def compute_ngram_log_probs(counts: DataFrame, depth: int, num_tasks: int) -> DataFrame:
    """Return each ``gram`` with the ``log10`` probability of its last byte given its context.

    ``counts`` must have one row per n-gram to score, with its training ``count``, which may be 0.
    """
    subtree_key = F.shiftright("gram", 8 * (depth - 1))
    fields = ", ".join(
        f"{name}{bit} double" for name in ("chance", "evidence") for bit in _BITS
    )

    def compute_subtree_weights(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        ngrams = table["gram"].to_numpy()
        ngram_counts = table["count"].to_numpy()
        columns = {"gram": ngrams, "count": ngram_counts}
        for bit in _BITS:
            columns[f"chance{bit}"], _, columns[f"evidence{bit}"] = (
                _compute_context_weights(ngrams, ngram_counts, bit, depth - 1)
            )
        return pa.table(columns)

    subtrees = counts.withColumn(
        "task", F.pmod(F.xxhash64(subtree_key), F.lit(num_tasks))
    ).groupBy("task")
    subtrees = subtrees.applyInArrow(
        compute_subtree_weights, f"gram long, count long, {fields}"
    )
    pair = F.shiftleft(F.shiftright("gram", 8 * depth), 8) + F.col("gram").bitwiseAND(
        0xFF
    )
    subtrees = stored(subtrees, "subtrees").withColumn("pair", pair)

    top_weights = F.broadcast(
        counts.sparkSession.createDataFrame(_compute_top_level_weights(subtrees))
    )
    log_probs = [
        F.log10(F.expr(f"shallow{bit} + onward{bit} * chance{bit}")) for bit in _BITS
    ]
    return subtrees.join(top_weights, "pair").select(
        "gram", reduce(add, log_probs).alias("log10")
    )


def _compute_top_level_weights(subtrees: DataFrame) -> pa.Table:
    """Return the contribution of depths 0-1 and residual weight per (last, next) byte ``pair``."""
    sums = [
        F.sum(name).alias(name)
        for name in ("count", *(f"evidence{bit}" for bit in _BITS))
    ]
    totals = subtrees.groupBy("pair").agg(*sums).toArrow().sort_by("pair")
    pairs = totals["pair"].to_numpy()
    counts = totals["count"].to_numpy()
    columns = {"pair": pairs}
    for bit in _BITS:
        child_evidence = totals[f"evidence{bit}"].to_numpy()
        columns[f"shallow{bit}"], columns[f"onward{bit}"], _ = _compute_context_weights(
            pairs, counts, bit, 2, child_evidence
        )
    return pa.table(columns)


def _compute_context_weights(
    ngrams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    num_levels: int,
    evidence: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight one bit's context trees bottom-up from the full contexts, over ``num_levels`` depths.

    Evidence is the log of a node's weighted probability. It is stored on only one of the node's
    n-grams, so summing over n-grams gives the log of the product over nodes. If ``evidence`` is
    None, the deepest nodes are leaves. Returns, per n-gram, these levels' contribution to the
    bit's probability, the residual weight for deeper levels, and the top level's evidence.
    """
    is_set = (ngrams >> (7 - bit) & 1).astype(bool)
    prefix_bits = (ngrams & 0xFF) >> (8 - bit)
    prob = np.zeros(len(ngrams))
    residual_weight = np.ones(len(ngrams))
    for level in range(1, num_levels + 1):
        node_keys = ngrams >> (8 * level) << 8 | prefix_bits
        _, first_idx, node = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        ones = np.bincount(node, counts * is_set)
        zeros = np.bincount(node, counts * ~is_set)
        log_kt = _kt_log_prob(zeros, ones)
        if evidence is None:
            log_weighted = log_kt
            stop_prob = np.ones(len(log_kt))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(node, evidence))
            log_weighted = log_total - math.log(2)
            stop_prob = np.exp(log_kt - log_total)
        estimate = (np.where(is_set, ones[node], zeros[node]) + 0.5) / (
            ones + zeros + 1
        )[node]
        prob = stop_prob[node] * estimate + (1 - stop_prob[node]) * prob
        residual_weight *= 1 - stop_prob[node]
        evidence = np.zeros(len(ngrams))
        evidence[first_idx] = log_weighted
    return prob, residual_weight, evidence


def _kt_log_prob(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    values, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.array(
        [math.lgamma(x) for x in values]
    )[inverse]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
