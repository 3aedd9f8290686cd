"""Approximate nearest neighbor search by cosine similarity, using Gaussian random projections.

Implements SRS (Sun et al., 2014). For unit vectors at distance d, the squared distance under
m Gaussian projections is d^2 times a chi-square variable with m degrees of freedom. The search
reads candidates from a kd-tree in order of projected distance and computes their exact cosine
similarity. It terminates early once any vector closer than the current k-th best would already
have been seen, with the configured confidence.

The top of the tree is fitted on a bounded sample and partitions the rows into cells, and each task
builds its own local tree. A query searches its home cell first, then only the cells that the
early-termination test can't prune. Pruning depends on the data: few cells are searched if neighbors
are well separated from the rest, and nearly all if vectors are uniform in many dimensions.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import Batches, expand_group_indices, streaming_cogroup
from daybook.llm.kdtree import KdTree
from daybook.llm.steps import stored

# Maximum number of projected vectors used to fit the top of the tree.
MAX_SAMPLE_SIZE = 200_000

_SAMPLE_PER_CELL = 32
_LEAF_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """Top-``k`` search settings. ``confidence`` is the minimum probability of finding each true neighbor."""

    k: int = 5
    confidence: float = 0.95
    projections: int = 16
    cell_rows: int = 16_384
    seed: int = 0


def find_nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top k: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in
    double precision, ties are broken by lowest id, and a query never matches its own id. Rows with
    a null id are skipped, as are vectors that are null, zero or contain a null or non-finite
    element. Shorter vectors are zero-padded, and duplicate rows count once. Other columns are
    ignored, and a query without candidates produces no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    combined = vectors.withColumn("rows", F.lit(1)).union(
        queries.withColumn("rows", F.lit(0))
    )
    num_vectors, num_dims = combined.agg(
        F.sum("rows"), F.max(F.size("embedding"))
    ).first()
    space = _RandomProjection(config, num_dims or 1)
    partitioner = _CellPartitioner(space, vectors, num_vectors or 0)
    index = vectors.mapInArrow(
        partitioner.place, "task long, vec_id long, embedding array<double>"
    )

    def search_top_k(
        routed_queries: DataFrame, *previous_results: DataFrame
    ) -> DataFrame:
        result_schema = "query_id long, vec_id long, score double"
        search_cell = partial(_search_cell, space)
        candidates = streaming_cogroup(
            index,
            routed_queries,
            "task",
            int(partitioner.parts.sum()),
            search_cell,
            result_schema,
        )
        for previous in previous_results:
            candidates = candidates.unionByName(previous.drop("rank"))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window))
        return ranked.filter(F.col("rank") <= config.k).distinct()

    query_schema = "task long, vec_id long, embedding array<double>, floor double"
    home_queries = queries.withColumn("floor", F.lit(-math.inf)).mapInArrow(
        partitioner.place, query_schema
    )
    home_results = stored(search_top_k(home_queries), "first-neighbors")
    min_scores = home_results.filter(F.col("rank") == config.k).select(
        "query_id", "score"
    )
    bounded_queries = queries.join(min_scores.toDF("vec_id", "floor"), "vec_id", "left")
    fanout_queries = bounded_queries.fillna({"floor": -math.inf}).mapInArrow(
        partitioner.send_around, query_schema
    )
    return search_top_k(fanout_queries, home_results).select(
        "query_id", "rank", "vec_id", "score"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom."""

    def cdf(x: float) -> float:
        half_x = x / 2
        powers = np.arange(1000 + 2 * dof) + dof / 2
        return sum(
            math.exp(n * math.log(half_x) - half_x - math.lgamma(n + 1)) for n in powers
        )

    low, high = 0.0, 3.0 * dof + 100
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class _RandomProjection:
    """Gaussian random projection and its early-termination bound."""

    def __init__(self, config: SearchConfig, num_dims: int) -> None:
        self.search = config
        self.axes = np.random.default_rng(config.seed).normal(
            size=(num_dims, config.projections)
        )
        self.quantile = chi_square_quantile(config.confidence, config.projections)

    def units(self, embeddings: pa.Array) -> np.ndarray:
        """Convert embeddings to a matrix of zero-padded, L2-normalized rows."""
        matrix = np.zeros((len(embeddings), len(self.axes)))
        indices = expand_group_indices(pc.list_value_length(embeddings).to_numpy())
        matrix[indices] = pc.list_flatten(embeddings).to_numpy()
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors, with rounding that is independent of position in the batch."""
        return np.einsum("ij,jk->ik", unit_vectors, self.axes)

    def reach(self, cosine: np.ndarray | float) -> np.ndarray | float:
        """Return the upper confidence bound on squared projected distance for this similarity."""
        return self.quantile * (2 - 2 * cosine + 1e-12)


class _CellPartitioner:
    """Top-level kd-tree. Oversized cells (e.g. of identical vectors) are split across tasks."""

    def __init__(self, space: _RandomProjection, vectors: DataFrame, rows: int) -> None:
        self.space = space
        cell_rows = space.search.cell_rows
        sample_modulus = max(
            cell_rows // _SAMPLE_PER_CELL // 2, rows // MAX_SAMPLE_SIZE + 1
        )
        sample = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(sample_modulus)) == 0
        )
        sample = sample.mapInArrow(self._points, "vec_id long, point array<double>")
        sample = sample.orderBy("vec_id").limit(MAX_SAMPLE_SIZE).toArrow()["point"]
        points = (
            pc.list_flatten(sample).to_numpy().reshape(-1, space.search.projections)
        )
        self.tree = KdTree(points, _SAMPLE_PER_CELL)
        self.parts = np.zeros(len(self.tree.child), np.int64)
        for leaf, members in self.tree.members.items():
            self.parts[leaf] = len(members) * sample_modulus // cell_rows + 1
        self.first_task = np.cumsum(self.parts) - self.parts

    def place(self, batches: Batches) -> Batches:
        """Assign each row to its home task."""
        for batch in batches:
            yield batch.add_column(
                0, "task", self._tasks(batch, self._projected(batch))
            )

    def send_around(self, batches: Batches) -> Batches:
        """Fan out each query to the other tasks that may hold a match scoring above its ``floor``."""
        for batch in batches:
            points = self._projected(batch)
            home_tasks = self._tasks(batch, points)
            squared_radii = self.space.reach(batch["floor"].to_numpy())
            for leaf, row_indices in self.tree.leaves_near(points, squared_radii):
                for task in self.first_task[leaf] + np.arange(self.parts[leaf]):
                    routed_queries = batch.take(
                        row_indices[home_tasks[row_indices] != task]
                    )
                    yield routed_queries.add_column(
                        0, "task", np.full(len(routed_queries), task)
                    )

    def _points(self, batches: Batches) -> Batches:
        for batch in batches:
            points = pa.array(list(self._projected(batch)), pa.list_(pa.float64()))
            yield pa.record_batch({"vec_id": batch["vec_id"], "point": points})

    def _projected(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.space.project(self.space.units(batch["embedding"]))

    def _tasks(self, batch: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        leaves = self.tree.leaves_of(points)
        id_hashes = batch["vec_id"].to_numpy() * 0x2545F4914F6CDD1D >> 32
        return self.first_task[leaves] + id_hashes % self.parts[leaves]


def _search_cell(
    space: _RandomProjection, rows: pa.Table, visitors: Batches
) -> Batches:
    """Build a kd-tree over one task's vectors and search it for each query in ``visitors``."""
    if not len(rows):
        return
    k = space.search.k
    ids, unit_vectors = _deduplicate_candidates(
        rows["vec_id"].to_numpy(), space.units(rows["embedding"]), k
    )
    points = space.project(unit_vectors)
    tree = KdTree(points, _LEAF_SIZE)

    def search_query(
        query_id: int,
        query_vector: np.ndarray,
        query_point: np.ndarray,
        min_score: float,
    ) -> tuple:
        neighbor_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for indices, distances in tree.nearest_first(points, query_point, _LEAF_SIZE):
            candidates = indices[
                (distances <= space.reach(min_score)) & (ids[indices] != query_id)
            ]
            cosines = np.einsum("ij,j->i", unit_vectors[candidates], query_vector)
            neighbor_ids = np.append(
                neighbor_ids, ids[candidates[cosines >= min_score]]
            )
            scores = np.append(scores, cosines[cosines >= min_score])
            top_k = np.lexsort((neighbor_ids, -scores))[:k]
            neighbor_ids = neighbor_ids[top_k]
            scores = scores[top_k]
            min_score = scores[-1] if len(top_k) == k else min_score
            if distances.max() > space.reach(min_score):
                break
        return np.full(len(neighbor_ids), query_id), neighbor_ids, scores

    for batch in visitors:
        query_vectors = space.units(batch["embedding"])
        query_args = (
            batch["vec_id"].to_numpy(),
            query_vectors,
            space.project(query_vectors),
            batch["floor"].to_numpy(),
        )
        result_columns = map(np.concatenate, zip(*map(search_query, *query_args)))
        yield pa.record_batch(list(result_columns), ["query_id", "vec_id", "score"])


def _deduplicate_candidates(
    ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate by id, then keep the k + 1 lowest ids per distinct vector.

    Higher ids always lose the tie-break, so they can never reach the top k.
    """
    ids, first_indices = np.unique(ids, return_index=True)
    unit_vectors = unit_vectors[first_indices]
    row_bytes = unit_vectors.view(np.dtype((np.void, unit_vectors[0].nbytes))).ravel()
    _, group_ids, group_sizes = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    keep_indices = np.argsort(group_ids, kind="stable")[
        expand_group_indices(group_sizes)[1] <= k
    ]
    return ids[keep_indices], unit_vectors[keep_indices]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return typed_vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
