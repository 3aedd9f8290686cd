"""Detect benchmark contamination in training documents, allowing for word substitutions.

Texts are compared word by word, ignoring case, punctuation and whitespace. A document overlaps an
item if they share a span of ``min_words`` words with at most ``max_swaps`` substitutions.
Shorter items must match in full; see :class:`OverlapRule`.

Candidates are found with spaced seeds (Ma, Tromp and Li, 2002): a mask hashes some word positions
and skips the others, and the masks are chosen so that at least one avoids every substitution. Each
hit determines a document-item alignment, which is then verified word by word. Everything runs
in the JVM, and only hits and the documents that contain them are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.steps import stored
from daybook.llm.text import hash_words
from daybook.operators.lookup import prefilter_by_keys, anti_join_batch
from daybook.operators.skew import HotKeys


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds and seed masks, validated so that no overlap can be missed.

    An item shorter than ``min_words`` must match in full, with at most one substitution. Below
    ``min_item_words`` a fuzzy match is indistinguishable from chance, so the match must be exact.
    """

    min_words: int = 13
    max_swaps: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    short_mask: str = "1111"

    def __post_init__(self) -> None:
        swaps = combinations(range(self.min_words), self.max_swaps)
        if not all(self._is_seeded(self.min_words, positions) for positions in swaps):
            raise ValueError("the masks can miss an overlap with this many swaps")
        swaps = combinations(range(self.min_item_words), self.short_swaps)
        if not all(
            self._is_seeded(self.min_item_words, positions) for positions in swaps
        ):
            raise ValueError(
                "no mask fits beside a swap in the shortest item that may have one"
            )

    @property
    def short_swaps(self) -> int:
        """Substitutions allowed for items with a length in ``[min_item_words, min_words)``."""
        return min(1, self.max_swaps)

    def masks_for(self, num_words: int) -> tuple[str, ...]:
        """Return the seed masks for an item with ``num_words`` words."""
        if num_words >= self.min_words:
            return self.masks
        return (
            self.short_mask if num_words >= self.min_item_words else "1" * num_words,
        )

    def _is_seeded(self, num_words: int, swap_positions: tuple[int, ...]) -> bool:
        return any(
            all(
                start + offset not in swap_positions
                for offset in _get_mask_offsets(mask)
            )
            for mask in self.masks_for(num_words)
            for start in range(num_words - len(mask) + 1)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the longest overlap for each alignment of a document with a ``benchmark`` item.

    The output has ``doc_id``, ``item_id``, the zero-based ``first_word`` in the document and the
    length in ``words``. Items with identical words are deduplicated to their lowest id. Rows with
    a null id or text are ignored, and duplicate rows count once. Texts are never truncated, and
    ties in length go to the last overlap. Other columns are ignored, and the result is empty if
    either input is empty. Every item with at least one word is included in the search.
    """
    words = F.col("words")
    items = (
        _tokenize(benchmark, "item_id")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = stored(items.filter(F.size(words) > 0), "items")
    length = F.least(F.size(words), F.lit(rule.min_words))
    lengths = {
        rule.min_words,
        *(row[0] for row in items.select(length).distinct().collect()),
    }
    masks = sorted(
        {mask for num_words in lengths for mask in rule.masks_for(num_words)}
    )
    mask_conditions = {
        mask: length.isin([n for n in lengths if mask in rule.masks_for(n)])
        for mask in masks
    }
    item_seeds = stored(
        _generate_seeds(items, mask_conditions).withColumnRenamed(
            "start", "item_start"
        ),
        "seeds",
    )

    doc_seeds = _generate_seeds(
        _tokenize(docs, "doc_id"), dict.fromkeys(masks, F.lit(True))
    )
    candidate_seeds = prefilter_by_keys(
        doc_seeds, item_seeds, ["seed"], item_seeds.count()
    )
    hits = _skew_join(stored(candidate_seeds, "hits"), item_seeds, "seed")
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = stored(
        hits.select("doc_id", "item_id", shift).distinct(), "alignments"
    )

    candidate_docs = prefilter_by_keys(
        docs.select("doc_id", "text"), alignments, ["doc_id"], alignments.count()
    )
    aligned = _skew_join(
        alignments, items.withColumnRenamed("words", "item"), "item_id"
    )
    return _verified(
        aligned.join(_tokenize(candidate_docs, "doc_id"), "doc_id"), rule
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched item count and longest overlap for each row."""
    overlaps = find_overlaps(docs, benchmark, rule).groupBy("doc_id")
    overlaps = overlaps.agg(
        F.count_distinct("item_id").alias("items"),
        F.max("words").alias("overlap_words"),
    )
    flagged = docs.select("doc_id").join(overlaps, "doc_id", "left")
    return flagged.select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        "items",
        "overlap_words",
    ).fillna({"items": 0, "overlap_words": 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, preserving all columns."""
    contaminated_ids = stored(
        find_overlaps(docs, benchmark, rule).select("doc_id").distinct(), "leaking"
    )
    return anti_join_batch(docs, contaminated_ids, ["doc_id"], contaminated_ids.count())


def _tokenize(df: DataFrame, key: str) -> DataFrame:
    return (
        df.select(key, "text")
        .dropna()
        .select(key, hash_words(F.col("text")).alias("words"))
    )


def _generate_seeds(df: DataFrame, mask_conditions: dict[str, Column]) -> DataFrame:
    """Explode ``words`` into one ``seed`` per applicable mask and valid ``start`` position."""
    words, start = F.col("words"), F.col("start")
    seeds = [
        F.when(
            condition & (start + len(mask) <= F.size(words)),
            F.xxhash64(
                F.lit(mask_idx),
                *(F.get(words, start + offset) for offset in _get_mask_offsets(mask))
            ),
        )
        for mask_idx, (mask, condition) in enumerate(mask_conditions.items())
    ]
    exploded = df.withColumn("start", F.explode(F.sequence(F.lit(0), F.size(words))))
    return (
        exploded.withColumn("seed", F.explode(F.array(*seeds)))
        .drop("words")
        .dropna(subset="seed")
    )


def _skew_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, handling skew from passages that many documents quote."""
    return HotKeys.of(large_df.groupBy(key).count(), [key]).join(
        large_df, small_df, by="doc_id"
    )


def _verified(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each ``item`` to ``words`` at its ``shift`` and keep overlaps that meet ``rule``."""
    item = F.col("item")
    shift = F.col("shift")
    boundaries = F.col("fences")
    start_sentinel = F.greatest(-shift, F.lit(0)) - 1
    end_sentinel = F.least(F.size(item), F.size("words") - shift)
    # Boundaries are the item's mismatch positions, plus sentinels just outside the aligned range.
    with_boundaries = aligned.withColumn(
        "fences",
        F.filter(
            F.sequence(start_sentinel, end_sentinel),
            lambda pos: ~(F.get(item, pos) == F.get("words", pos + shift)).eqNullSafe(
                True
            ),
        ),
    )
    max_swaps = F.when(F.size(item) >= rule.min_words, rule.max_swaps)
    max_swaps = max_swaps.when(
        F.size(item) >= rule.min_item_words, rule.short_swaps
    ).otherwise(0)

    def build_span(pos: Column, idx: Column) -> Column:
        end = F.coalesce(
            F.get(boundaries, idx + max_swaps + 1), F.element_at(boundaries, -1)
        )
        return F.struct(
            (end - pos - 1).alias("words"), (pos + shift + 1).alias("first_word")
        )

    longest_spans = with_boundaries.select(
        "doc_id",
        "item_id",
        F.least(F.size(item), F.lit(rule.min_words)).alias("needed"),
        F.inline(F.array(F.array_max(F.transform(boundaries, build_span)))).alias(
            "length", "first_word"
        ),
    )
    return longest_spans.filter(F.col("length") >= F.col("needed")).select(
        "doc_id", "item_id", "first_word", F.col("length").alias("words")
    )
