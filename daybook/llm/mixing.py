"""Weighted mixing of sources into shards that are each an unbiased sample of the full mix.

Each source's documents are concatenated in random order and split into blocks of words. Its target
word count determines its block quota. A binary tree over the shards distributes the quotas: each
node splits its own between its children with one multivariate hypergeometric draw. This gives the
same distribution as a global shuffle and meets the quotas exactly. Each shard takes its range of
every source's keyed block permutation and shuffles those blocks locally.

Every draw is seeded by its position in the tree, so tasks compute their shards independently and
results are deterministic across reruns and retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.frames import create_small_df
from daybook.llm.batches import Batches, expand_group_indices
from daybook.llm.steps import stored
from daybook.llm.text import split_on_whitespace
from daybook.schemas import DOUBLE, LONG, STRING, schema

# Capped because every task holds per-source statistics in memory.
MAX_SOURCES = 100_000

type Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings. ``total_words`` defaults to the combined size of the sources."""

    total_words: int | None = None
    max_repeats: int = 3
    block_words: int = 1024
    shard_blocks: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document segments to the shards of a mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, and the source's ``source_size`` and
    ``target``, with all sizes in words. ``pieces`` has one row per segment: its ``shard``, its
    ``position`` (ascending within the shard), and the number of ``words`` taken from ``doc_id``
    starting at ``first_word`` (0-based).
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with ``taken``, their sampled word count including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            {"taken": 0}
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the segments with ``source`` and ``text``, partitioned by shard and sorted."""
        fields = F.struct("shard", "position", "first_word", "words")
        doc_segments = self.pieces.groupBy("doc_id").agg(
            F.collect_list(fields).alias("pieces")
        )
        joined = docs.select("doc_id", "source", "text").join(doc_segments, "doc_id")
        joined = joined.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
        )
        segments = F.transform(
            "pieces",
            lambda segment: segment.withField(
                "text",
                F.array_join(
                    F.slice("tokens", segment.first_word + 1, segment.words), ""
                ),
            ),
        )
        texts = joined.select("doc_id", "source", F.inline(segments)).repartition(
            "shard"
        )
        key_cols = ["shard", "position"]
        return texts.dropDuplicates(key_cols).sortWithinPartitions(key_cols)


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of the sources in ``weights``, where a None key selects the null source.

    Each source contributes its target, rounded to a whole word. No word is repeated until all words
    in its source have been sampled once. Null and blank texts have size 0, duplicate rows count
    once, and rows with a null ID are dropped. Long texts span multiple blocks. Other columns are
    ignored, and empty input returns an empty mix.
    """
    if len(weights) > MAX_SOURCES or any(weight < 0 for weight in weights.values()):
        raise ValueError(f"give at most {MAX_SOURCES} weights, none of them negative")
    sizes = stored(_compute_doc_sizes(docs, weights), "sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    totals = sorted(totals.collect(), key=lambda row: _source_sort_key(row.source))
    source_sizes = [row.words for row in totals]
    targets = compute_capped_targets(
        source_sizes, [weights[row.source] for row in totals], config
    )
    streams = [
        {
            "source": row.source,
            "source_size": row.words,
            "target": float(target),
            "stream": stream_id,
            "piles": isqrt(row.docs),
        }
        for stream_id, (row, target) in enumerate(zip(totals, targets, strict=True))
    ]
    stream_schema = schema(
        source=STRING, source_size=LONG, target=DOUBLE, stream=LONG, piles=LONG
    )
    streams = F.broadcast(create_small_df(docs.sparkSession, streams, stream_schema))
    documents = sizes.join(streams, sizes.source.eqNullSafe(streams.source)).drop(
        streams.source
    )

    tree = SplittingTree(source_sizes, [round(target) for target in targets], config)
    # Materialize the draws, or Spark estimates their size from the small shard count and may
    # broadcast them.
    draws = stored(tree.draws(docs.sparkSession), "draws")
    segments = _intersect_sampled_blocks(
        _assign_word_offsets(documents, config.seed), draws, config
    )
    return MixPlan(documents.drop("stream", "piles"), segments)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, null last."""
    sources = [
        row.source for row in docs.select("source").distinct().take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    return dict(zip(sorted(sources, key=_source_sort_key), cycle(pattern)))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[Fraction]:
    """Allocate words by weight, capping sources at ``max_repeats`` and redistributing the excess."""
    remaining = Fraction(
        sum(sizes) if config.total_words is None else config.total_words
    )
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        uncapped_target = remaining * active_weights[i] / remaining_weight
        targets[i] = min(uncapped_target, Fraction(config.max_repeats * sizes[i]))
        remaining = remaining - targets[i]
        remaining_weight = remaining_weight - active_weights[i]
    return targets


def sample_hypergeometric(
    counts: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``num_draws`` items without replacement and return the count per category.

    Takes a Bernoulli sample, then corrects the small surplus or deficit with uniformly chosen
    items. All subsets remain equally likely, even for populations too large for NumPy's sampler.
    """
    sampled = rng.binomial(counts, num_draws / counts.sum())
    surplus = int(sampled.sum()) - num_draws
    pool = sampled if surplus > 0 else counts - sampled
    correction_indices = rng.choice(int(pool.sum()), abs(surplus), replace=False)
    categories = np.searchsorted(np.cumsum(pool), correction_indices, "right")
    return sampled - np.sign(surplus) * np.bincount(categories, minlength=len(counts))


class SplittingTree:
    """Assigns blocks to shards, given source ``sizes`` and ``targets`` in words.

    Each source's blocks are drawn in epochs. Every epoch reshuffles the full blocks and ends with
    the trailing partial block. The final draw is truncated to meet the target exactly.
    """

    def __init__(
        self, sizes: Sequence[int], targets: Sequence[int], config: MixConfig
    ) -> None:
        self.recipe = config
        self.sizes = np.array(sizes, np.int64)
        self.amounts = np.array(targets, np.int64)
        self.blocks = -(-self.sizes // config.block_words)
        epochs, remainder = np.divmod(self.amounts, np.maximum(self.sizes, 1))
        self.quotas = epochs * self.blocks - (-remainder // config.block_words)
        self.shards = -(-int(self.quotas.sum()) // config.shard_blocks)

    def draws(self, spark: SparkSession) -> DataFrame:
        """Return the ``stream``, ``block`` and ``length`` drawn for each ``shard`` and ``slot``."""

        def sample_shards(batches: Batches) -> Batches:
            for batch in batches:
                yield from map(self._deal, batch["id"].to_pylist())

        num_partitions = max(spark.sparkContext.defaultParallelism, self.shards // 1000)
        return spark.range(self.shards, numPartitions=num_partitions).mapInArrow(
            sample_shards, "shard long, slot long, stream long, block long, length long"
        )

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree to ``shard`` and return its draw offset and block quota per source."""
        low, high = 0, self.shards
        offsets = np.zeros_like(self.quotas)
        quotas = self.quotas
        while high - low > 1:
            middle = (low + high) // 2
            left_total = int(quotas.sum()) * (middle - low) // (high - low)
            left_quotas = sample_hypergeometric(
                quotas, left_total, self._random(low, high)
            )
            if shard < middle:
                high, quotas = middle, left_quotas
            else:
                low = middle
                offsets = offsets + left_quotas
                quotas = quotas - left_quotas
        return offsets, quotas

    def _deal(self, shard: int) -> pa.RecordBatch:
        offsets, quotas = self.share(shard)
        stream, draw_index = expand_group_indices(quotas)
        size = self.sizes[stream]
        block_words = self.recipe.block_words
        epoch, index = np.divmod(offsets[stream] + draw_index, self.blocks[stream])
        is_full = index < size // block_words
        key = _splitmix64(
            _splitmix64(_splitmix64(np.full_like(stream, self.recipe.seed)) + stream)
            + epoch
        )
        block = index.copy()
        block[is_full] = _permute_indices(
            index[is_full], (size // block_words)[is_full], key[is_full]
        )
        remaining = (
            np.minimum(size, self.amounts[stream] - epoch * size) - index * block_words
        )
        return pa.record_batch(
            {
                "shard": np.full_like(stream, shard),
                "slot": self._random(shard, shard + 1).permutation(len(stream)),
                "stream": stream,
                "block": block,
                "length": np.minimum(block_words, remaining),
            }
        )

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.recipe.seed, low, high])


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _compute_doc_sizes(docs: DataFrame, weights: Weights) -> DataFrame:
    sources = [{"name": name} for name in weights]
    sources = create_small_df(docs.sparkSession, sources, schema(name=STRING))
    word_count = F.size(split_on_whitespace(F.col("text"))).cast("long")
    sizes = docs.select("doc_id", "source", word_count.alias("size")).dropna(
        subset="doc_id"
    )
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    return sizes.join(F.broadcast(sources), join_condition, "left_semi").distinct()


def _assign_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset in its source's stream.

    The cumulative sum runs in two levels: across hash buckets (``pile``) and within them. For a
    source with n documents, each window has about sqrt(n) rows, so no source goes to a single task.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = documents.filter("size > 0").select(
        "doc_id", "stream", "size", F.pmod(doc_hash, F.col("piles")).alias("pile")
    )
    buckets = bucketed.groupBy("stream", "pile").agg(F.sum("size").alias("size"))
    stream_window = Window.partitionBy("stream").orderBy("pile")
    buckets = buckets.withColumn(
        "base", F.sum("size").over(stream_window) - F.col("size")
    ).drop("size")
    bucket_window = Window.partitionBy("stream", "pile").orderBy(
        doc_hash, "doc_id", "size"
    )
    start = F.col("base") + F.sum("size").over(bucket_window) - F.col("size")
    return bucketed.join(buckets, ["stream", "pile"]).withColumn("start", start)


def _intersect_sampled_blocks(
    doc_offsets: DataFrame, draws: DataFrame, config: MixConfig
) -> DataFrame:
    """Intersect the documents' word ranges with the sampled blocks."""
    block_words = config.block_words
    block_ids = F.expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    joined = doc_offsets.withColumn("block", F.explode(block_ids)).join(
        draws, ["stream", "block"]
    )
    block_start = F.col("block") * block_words
    begin = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + F.col("length"))
    return joined.filter(begin < end).select(
        "shard",
        (F.col("slot") * block_words + begin - block_start).alias("position"),
        "doc_id",
        (begin - F.col("start")).cast("int").alias("first_word"),
        (end - begin).cast("int").alias("words"),
    )


def _permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Permute each index within ``range(size)`` using a keyed Feistel network and cycle walking."""
    radices = np.sqrt(sizes).astype(np.int64) + 1
    indices, pending = indices.copy(), np.arange(len(indices))
    while len(pending):
        radix = radices[pending]
        left, right = np.divmod(indices[pending], radix)
        for round_no in range(6):
            left, right = (
                right,
                (left + _splitmix64(keys[pending] + right * 8 + round_no) % radix)
                % radix,
            )
        indices[pending] = left * radix + right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> np.uint64(31)).view(np.int64)
