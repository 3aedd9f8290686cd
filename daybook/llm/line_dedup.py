"""Exact and near-duplicate line removal across a corpus.

Lines are compared by their words, ignoring case, punctuation and whitespace. Two lines match if
their edit similarity, 1 - word edits / words in the longer line, is at least ``min_similarity``.
Matches form a graph, and only the first occurrence in each connected component (a group) is kept,
ordered by ``doc_id`` and line number.

Candidate pairs come from prefix filtering. One edit changes at most two of a line's word bigrams,
so under a global n-gram ordering the prefixes of two matching lines share an n-gram (Xiao et al.,
"Ed-Join", 2008). Lines are bucketed by their prefix n-grams, ordered rarest first to keep the
buckets small.

In hot buckets, only neighbors in sort order are paired initially. All candidates are verified in
one pass unless their total word count exceeds that of the corpus. In that case one candidate is
verified per line and then one per pair of groups, which merges any large cluster of
near-duplicates. Only the remaining cross-group candidates are then verified exhaustively, giving
the same result as an all-pairs comparison. Large shuffles run one slice at a time, and everything
runs in the JVM.
"""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.rarity import FrequencySketch
from daybook.llm.steps import (
    Workspace,
    ensure_min_shuffle_partitions,
    build_slice_predicates,
    stored,
    materialize_components,
)
from daybook.llm.text import has_words, hash_words
from daybook.operators.lookup import filtered
from daybook.operators.skew import HotKeys

# Sample 1 in N documents to estimate n-gram frequencies, and 1 in N lines to detect hot buckets.
# Sampling only affects where two lines are paired, never whether a match is found.
_DOCS_PER_SAMPLE = 32
_LINES_PER_SAMPLE = 8

# Minimum estimated line count of a hot bucket. Only the largest qualify, as the list is broadcast.
_BUSY_LINES = 24
_MAX_BUSY_BUCKETS = 500_000

# Maximum join tasks per bucket. Each needs a replica of the lines outside its largest group.
_MAX_COPIES = 16

# Each shuffle handles at most 1/_SLICES of all bucket entries, subject to a minimum slice size.
_SLICES = 8
_MIN_SLICE_ENTRIES = 1_000_000

# Approximate hash table entries per task when self-joining cold buckets (about 25 MB).
_TASK_ENTRIES = 200_000

# Maximum number of intermediate line tables. Each is released once it has been deduplicated.
_LINE_TABLES = 4

# Aligning this many words of a pair uses as much disk as shuffling one bucket entry.
_WORDS_PER_ENTRY = 3

# Fields of the ``line`` struct, which serves as the line ID.
_ADDRESS = ["doc_id", "line_no"]

# Content fingerprint: two hashes that together identify a sequence of words.
_WORDING = ["digest", "second_digest"]

# Long columns holding a line's bitmap sketch, in which each word sets one bit.
_SKETCH = [f"sketch_{i}" for i in range(4)]

# Boundaries that split the word hash space into equal ranges, one per sketch column.
_SKETCH_BOUNDS = [-(1 << 62), 0, 1 << 62]

# Columns of a bucket entry, including the n-gram's prefix position and the previous bucket.
_OUTLINE = ["line", "words", "place", "previous", *_SKETCH]

# Chunk size in words. Aligning chunks independently accepts very long matches in linear time.
_STRETCH = 2000

# This small chunk size accepts most matches of any length, unless words have shifted far.
_SHORT_STRETCH = 16

_MILLION = 1_000_000


@dataclass(frozen=True, kw_only=True)
class SimilarityConfig:
    """Similarity threshold for treating two lines as duplicates."""

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self._millionths <= _MILLION:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def _millionths(self) -> int:
        return round(self.min_similarity * _MILLION)

    def allowed_edits(self, max_len: Column) -> Column:
        """Return the maximum word edit distance of a match, given the longer line's word count."""
        return _int_divide(
            max_len.cast("long") * (_MILLION - self._millionths), F.lit(_MILLION)
        )

    @property
    def gram_words(self) -> int:
        """N-gram size: 2, or 1 if the threshold is too low to guarantee a shared bigram."""
        return 2 if 2 * self._millionths >= _MILLION else 1

    def leading_grams(self, length: Column) -> Column:
        """Return the prefix length, in n-grams, for a line of ``length`` words.

        This is one more than the number of its n-grams that a matching line can lack. A longer
        matching line allows more edits, but each extra word uses one of them.
        """
        for_shorter = self.gram_words * self.allowed_edits(length) + 1
        for_longer = self.allowed_edits(self.gram_words * (length + 1))
        allows_edits = self.allowed_edits(length + 1) > 0
        return F.when(allows_edits, F.greatest(for_shorter, for_longer)).otherwise(0)

    def is_candidate(self, one: Column, other: Column) -> Column:
        """Return whether two lines pass the length and sketch filters."""
        max_edits = self.allowed_edits(F.greatest(one.words, other.words))
        return (F.abs(one.words - other.words) <= max_edits) & (
            _sketch_distance_lower_bound(one, other) <= max_edits
        )

    def may_meet_first(self, one: Column, other: Column) -> Column:
        """Return whether the n-gram at ``place`` can be the first that two matching lines share."""
        max_len = F.greatest(one.words, other.words)
        remaining = F.least(one.words - one.place, other.words - other.place)
        is_new = (one.place == 0) | ~one.previous.eqNullSafe(other.previous)
        return is_new & (
            remaining >= max_len - self.gram_words * self.allowed_edits(max_len)
        )


def dedup_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove :func:`repeated_lines` from ``text`` and record the count in ``lines_removed``.

    All rows and other columns are preserved, but an existing ``lines_removed`` is overwritten.
    Null text stays null, and text with all lines removed becomes an empty string. Empty input
    returns an empty DataFrame.
    """
    removals = repeated_lines(docs, likeness).groupBy("doc_id")
    removals = removals.agg(F.collect_set("line_no").alias("lines_removed"))
    docs = docs.drop("lines_removed")
    line_numbers = F.col("lines_removed")
    text = F.col("text")
    return docs.join(removals, "doc_id", "left").withColumns(
        {
            "text": F.when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
            "lines_removed": F.coalesce(F.array_size(line_numbers), F.lit(0)),
        }
    )


def repeated_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return duplicate lines as ``doc_id``, ``line_no`` (0-based) and the retained ``original``.

    Lines without a letter or digit and documents with a null ID are ignored. Duplicate rows count
    as one document. Lines are compared in full, regardless of length.
    """
    docs = docs.select("doc_id", "text").dropna()
    with Workspace() as tables:
        occurrences, fingerprints, unique_lines = _build_line_index(
            docs, likeness, tables
        )
        grouped = _with_group(
            fingerprints, _groups(docs, unique_lines, likeness, tables)
        )
        recurring = grouped.filter(
            (F.col("count") > 1) | (F.col("group") != F.col("line"))
        )
        originals = recurring.select(*_WORDING, F.col("group").alias("original"))
        duplicates = HotKeys.of(fingerprints, _WORDING).join(
            occurrences, originals, by="line"
        )
        duplicates = duplicates.filter(F.col("line") != F.col("original"))
        return stored(duplicates.select("line.*", "original"), "repeated-lines")


def _lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return exploded.select(F.struct("doc_id", "line_no").alias("line"), "text")


def _hash_line_words(docs: DataFrame) -> DataFrame:
    lines_with_words = _lines(docs).filter(has_words(F.col("text")))
    return lines_with_words.select("line", hash_words(F.col("text")).alias("hashes"))


def _build_line_index(
    docs: DataFrame, likeness: SimilarityConfig, tables: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Index lines by content fingerprint.

    Returns the fingerprint of every line, the first occurrence and count of each fingerprint, and
    the signatures of those first occurrences that have at least one bucket.
    """
    line = F.struct(*_ADDRESS).alias("line")
    with Workspace() as scratch:
        sample = scratch.stored(
            _hash_line_words(_sample_by_hash(docs, "doc_id", _DOCS_PER_SAMPLE)),
            "sample",
        )
        frequencies = FrequencySketch.of(sample)
        num_entries = _DOCS_PER_SAMPLE * _sum_column(
            sample, likeness.leading_grams(F.size("hashes"))
        )

    slices = []
    for predicate in build_slice_predicates(
        "doc_id", min(num_entries / _MIN_SLICE_ENTRIES, _LINE_TABLES)
    ):
        scratch = tables.enter_context(Workspace())
        lines = scratch.stored(
            _compute_line_signatures(docs.filter(predicate), frequencies, likeness),
            "lines",
        )
        slices.append((lines, predicate, scratch))
    occurrences = reduce(
        DataFrame.union, (lines.select(line, *_WORDING) for lines, *_ in slices)
    )
    occurrences = tables.stored(occurrences, "occurrences")
    fingerprints = occurrences.groupBy(_WORDING).agg(
        F.min("line").alias("line"), F.count("*").alias("count")
    )
    fingerprints = tables.stored(fingerprints, "wordings")

    def dedup_slice(
        lines: DataFrame, predicate: Column, scratch: Workspace
    ) -> DataFrame:
        deduped = lines.join(
            fingerprints.select("line.*").filter(predicate), _ADDRESS, "semi"
        )
        deduped = deduped.filter(F.size("buckets") > 0).select(
            line, "words", *_SKETCH, "buckets"
        )
        with scratch:
            return tables.stored(deduped, "firsts")

    return (
        occurrences,
        fingerprints,
        reduce(DataFrame.union, (dedup_slice(*args) for args in slices)),
    )


def _compute_line_signatures(
    docs: DataFrame, frequencies: FrequencySketch, likeness: SimilarityConfig
) -> DataFrame:
    """Compute each line's fingerprint, word count, sketch and ``buckets`` of its rarest n-grams."""
    lines = frequencies.with_grams(_hash_line_words(docs), likeness.gram_words)
    length = F.size("hashes")
    lines = lines.withColumn(
        "marks", F.sort_array(F.concat("hashes", F.lit(_SKETCH_BOUNDS)))
    )
    ends = [F.array_position("marks", bound).cast("int") for bound in _SKETCH_BOUNDS]
    spans = zip(_SKETCH, pairwise([F.lit(0), *ends, F.size("marks") + 1]), strict=True)
    signature = F.struct(
        F.xxhash64("hashes").alias("digest"),
        F.xxhash64(length, "hashes").alias("second_digest"),
        length.alias("words"),
        *(
            F.slice("marks", start + 1, end - start - 1).alias(name)
            for name, (start, end) in spans
        ),
        F.slice("grams", 1, likeness.leading_grams(length)).alias("buckets"),
    )
    # Force codegen: Spark interprets any expression it can inline into a higher-order function.
    lines = lines.select("line.*", F.inline(F.array(signature)))
    set_bit = (
        f"bits | array({', '.join(f'1L << {bit}' for bit in range(64))})[word & 63]"
    )
    sketch = {
        name: F.expr(f"aggregate({name}, 0L, (bits, word) -> {set_bit})")
        for name in _SKETCH
    }
    buckets = F.array_distinct(F.transform("buckets", lambda ngram: F.hash(ngram)))
    return lines.withColumns(sketch | {"buckets": buckets})


def _sample_by_hash(df: DataFrame, key: str, modulus: int) -> DataFrame:
    return df.filter(F.pmod(F.xxhash64(key), F.lit(modulus)) == 0)


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _sketch_distance_lower_bound(one: Column, other: Column) -> Column:
    """Lower-bound the edit distance: a bit set in only one sketch implies an unmatched word."""

    def max_matches(line: Column, other_line: Column) -> Column:
        unique_bits = (
            line[name].bitwiseAND(F.bitwise_not(other_line[name])) for name in _SKETCH
        )
        return line.words - sum(map(F.bit_count, unique_bits))

    matches = F.least(max_matches(one, other), max_matches(other, one))
    return F.greatest(one.words, other.words) - matches


def _groups(
    docs: DataFrame, lines: DataFrame, likeness: SimilarityConfig, tables: Workspace
) -> DataFrame:
    """Map each near-duplicate line (``node``) to the first line of its group (``parent``)."""
    one, other = F.col("one"), F.col("other")
    total_entries = _sum_column(lines, F.size("buckets"))
    slice_size = max(total_entries / _SLICES, _MIN_SLICE_ENTRIES)
    hot_buckets = _select_hot_buckets(
        tables.stored(_find_large_buckets(lines), "large"), likeness, total_entries
    )
    hot_keys = HotKeys.of(hot_buckets, ["bucket"])
    cold_entries, hot_entries = (
        _explode_buckets(lines).join(F.broadcast(hot_buckets), "bucket", how)
        for how in ("anti", "semi")
    )
    # Hot bucket entries are on disk twice: as a table and as shuffle files.
    num_hot_slices = 2 * _sum_column(hot_buckets, F.col("count")) / slice_size
    if 0 < num_hot_slices <= 1:
        hot_entries = tables.stored(hot_entries, "busy")

    def pair_all(entries: DataFrame, _: Workspace) -> DataFrame:
        pairs = _paired(entries, entries.hint("shuffle_hash"), ["bucket"])
        pairs = pairs.filter(_is_later(one.line, other.line))
        return _filter_candidate_pairs(
            pairs.filter(likeness.may_meet_first(one, other)), likeness
        )

    def pair_neighbors(entries: DataFrame, _: Workspace) -> DataFrame:
        return _filter_candidate_pairs(
            _pair_sorted_neighbors(entries, hot_keys), likeness
        ).distinct()

    def pair_across_groups(entries: DataFrame, scratch: Workspace) -> DataFrame:
        entries = scratch.stored(_with_group(entries, groups), "entries")
        return _find_cross_group_candidates(
            entries, hot_keys, likeness, slice_size, scratch
        )

    def verify_and_group(pairs: DataFrame) -> DataFrame:
        num_slices = _sum_column(pairs, F.col("words")) / _WORDS_PER_ENTRY / slice_size
        edges = tables.in_slices(
            pairs,
            "one",
            num_slices,
            lambda df, scratch: _verified(df, docs, likeness, scratch),
        )
        return materialize_components(edges)

    with ensure_min_shuffle_partitions(docs.sparkSession, slice_size / _TASK_ENTRIES):
        pairs = tables.in_slices(
            cold_entries, "bucket", total_entries / slice_size, pair_all
        )
    if num_hot_slices:
        pairs = pairs.unionByName(
            tables.in_slices(hot_entries, "bucket", num_hot_slices, pair_neighbors)
        )
    pairs = tables.stored(pairs.distinct(), "candidates")
    if _sum_column(pairs, F.col("words")) <= _sum_column(lines, F.col("words")):
        groups, pairs = verify_and_group(pairs), pairs.limit(0)
    else:
        # Taking each line's earliest candidate keeps trees shallow, so components converge quickly.
        groups = verify_and_group(
            tables.stored(_select_min_per_key(pairs, "other", ["one"]), "earliest")
        )
        pairs = tables.stored(_filter_cross_group_pairs(pairs, groups), "apart")

    if not pairs.isEmpty():
        best_pairs = tables.stored(
            _select_min_per_key(pairs, "edits", ["node", "parent"]), "bridges"
        )
        groups = tables.stored(
            _merge_groups(groups, verify_and_group(best_pairs)), "groups"
        )

    if num_hot_slices:
        pairs = pairs.unionByName(
            tables.in_slices(hot_entries, "bucket", num_hot_slices, pair_across_groups)
        )
    pairs = tables.stored(_filter_cross_group_pairs(pairs, groups).distinct(), "apart")
    return groups if pairs.isEmpty() else _merge_groups(groups, verify_and_group(pairs))


def _explode_buckets(lines: DataFrame) -> DataFrame:
    entries = lines.select("*", F.posexplode("buckets").alias("place", "bucket"))
    previous = F.get("buckets", F.col("place") - 1)
    return entries.withColumn("previous", previous).select("bucket", *_OUTLINE)


def _find_large_buckets(lines: DataFrame) -> DataFrame:
    """Return the largest buckets with their estimated line ``count`` and line length range."""
    sampled = _explode_buckets(
        _sample_by_hash(lines, "line", _LINES_PER_SAMPLE)
    ).groupBy("bucket")
    bucket_stats = sampled.agg(
        (F.count("*") * _LINES_PER_SAMPLE).alias("count"),
        F.min("words").alias("shortest"),
        F.max("words").alias("longest"),
    )
    large_buckets = bucket_stats.filter(F.col("count") >= _BUSY_LINES)
    return large_buckets.orderBy(F.desc("count"), "bucket").limit(_MAX_BUSY_BUCKETS)


def _select_hot_buckets(
    large_buckets: DataFrame, likeness: SimilarityConfig, pair_budget: float
) -> DataFrame:
    """Select the large buckets that need skew handling instead of a direct self-join.

    Lines of very different lengths mostly share a bucket by chance and yield few candidates. Such
    buckets are excluded, smallest first, while their total pair count fits in ``pair_budget``.
    """
    count, longest = F.col("count"), F.col("longest")
    has_similar_lengths = longest - F.col("shortest") <= likeness.allowed_edits(longest)
    by_size = large_buckets.filter(~has_similar_lengths).groupBy(F.floor(F.log2(count)))
    for exponent, num_pairs in sorted(
        by_size.agg(F.sum(F.pow(count, 2) / 2)).collect()
    ):
        pair_budget -= num_pairs
        if pair_budget < 0:
            return large_buckets.filter(has_similar_lengths | (count >= 2**exponent))
    return large_buckets.filter(has_similar_lengths)


def _paired(ones: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """Join on ``key`` into ``one`` and ``other`` structs. A self-join needs only one shuffle."""
    # Flat columns make smaller rows than structs and are much faster to read for each pair.
    struct_cols = [name for name in ("line", "group") if name in ones.columns]
    flattened = {
        f"{name}_{field}": F.col(name)[field]
        for name in struct_cols
        for field in _ADDRESS
    }
    value_cols = ones.drop(*key, *struct_cols).columns

    def build_id_struct(side: str, name: str) -> Column:
        return F.struct(
            *(F.col(f"{side}.{name}_{field}").alias(field) for field in _ADDRESS)
        )

    def build_side_struct(side: str) -> Column:
        id_structs = (build_id_struct(side, name).alias(name) for name in struct_cols)
        return F.struct(*id_structs, *(f"{side}.{name}" for name in value_cols)).alias(
            side
        )

    ones, others = (
        df.withColumns(flattened).drop(*struct_cols) for df in (ones, others)
    )
    pairs = ones.alias("one").join(others.alias("other"), key)
    return pairs.select(build_side_struct("one"), build_side_struct("other"))


def _is_later(one: Column, other: Column) -> Column:
    """Evaluate ``one > other`` for two line IDs without constructing either struct."""
    is_later_in_doc = (one.doc_id == other.doc_id) & (one.line_no > other.line_no)
    return (one.doc_id > other.doc_id) | is_later_in_doc


def _pair_sorted_neighbors(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pair each line (``one``) with two ``other`` lines from the same bucket and salt.

    Among the preceding lines in length order, these are the immediate predecessor and the one with
    the lowest line ID. The first lines of a bucket's salted partitions are paired the same way.
    """

    def with_neighbors(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("one.words", "one.line")
        earliest = F.min("one").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumns(
            {"nearest": F.lag("one").over(window), "earliest": earliest}
        )

    lines = entries.select("bucket", F.struct(*_OUTLINE).alias("one"))
    per_salt = with_neighbors(hot_keys.scatter(lines, "one"), "bucket", "salt")
    neighbors = per_salt.union(
        with_neighbors(per_salt.filter(F.isnull("nearest")), "bucket")
    )
    pairs = neighbors.select(
        "one", F.explode(F.array("nearest", "earliest")).alias("other")
    )
    return pairs.filter("one.line != other.line")


def _find_cross_group_candidates(
    entries: DataFrame,
    hot_keys: HotKeys,
    likeness: SimilarityConfig,
    slice_size: float,
    tables: Workspace,
) -> DataFrame:
    """Find candidate pairs whose lines share a bucket but belong to different groups.

    Every such pair has a line outside the bucket's largest group, so pairs within that group are
    never generated. Each shuffle handles about ``slice_size`` rows, counting every replica of the
    lines outside that group.
    """
    hot_keys = replace(
        hot_keys,
        parts=hot_keys.parts.withColumn("parts", F.least("parts", F.lit(_MAX_COPIES))),
    )
    group_sizes = entries.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.sum("count").alias("lines"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    mixed_buckets = tables.stored(
        hot_keys.with_parts(bucket_stats.filter("outside > 0")), "mixed"
    )

    def find_candidates(bucket_slice: DataFrame, _: Workspace) -> DataFrame:
        in_largest = (F.col("group") == F.col("largest")).alias("inside")
        lines = entries.join(F.broadcast(bucket_slice), "bucket").select(
            *entries.columns, in_largest
        )
        replicated = hot_keys.replicate(lines.filter("NOT inside")).hint("merge")
        pairs = _paired(hot_keys.scatter(lines, "line"), replicated, ["bucket", "salt"])
        one, other = F.col("one"), F.col("other")
        pairs = pairs.filter(one.inside | _is_later(one.group, other.group))
        return _filter_candidate_pairs(
            pairs.filter(likeness.may_meet_first(one, other)), likeness
        )

    num_slices = (
        _sum_column(mixed_buckets, F.expr("lines + outside * parts")) / slice_size
    )
    # Rehash: the entries may already be sliced by bucket, and the same hash would not split them.
    return tables.in_slices(
        mixed_buckets.withColumn("lot", F.hash("bucket")),
        "lot",
        num_slices,
        find_candidates,
    )


def _filter_candidate_pairs(pairs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return possible matches as line ``one``, an earlier line ``other`` and their graph edge."""
    one, other = F.col("one"), F.col("other")
    candidates = pairs.filter(likeness.is_candidate(one, other)).select(
        _sketch_distance_lower_bound(one, other).alias("edits"),
        F.greatest(one.words, other.words).alias("words"),
        *_build_edge_columns(one.line, other.line),
    )
    return candidates.withColumns({"one": F.col("node"), "other": F.col("parent")})


def _build_edge_columns(one: Column, other: Column) -> list[Column]:
    return [F.greatest(one, other).alias("node"), F.least(one, other).alias("parent")]


def _select_min_per_key(pairs: DataFrame, order_col: str, key: list[str]) -> DataFrame:
    """Return the pair with the lowest ``order_col`` value for each key."""
    min_pair = F.min(F.struct(order_col, *pairs.drop(order_col, *key).columns)).alias(
        "pair"
    )
    return pairs.groupBy(key).agg(min_pair).select(*key, "pair.*")


def _filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the pairs that span two groups, with the edge between those groups."""
    pairs = pairs.drop("node", "parent")
    columns = pairs.columns
    for side in ("one", "other"):
        labeled = _with_group(pairs.withColumn("line", F.col(side)), groups)
        pairs = labeled.withColumnRenamed("group", f"{side}_group")
    one = F.col("one_group")
    other = F.col("other_group")
    return pairs.filter(one != other).select(*columns, *_build_edge_columns(one, other))


def _merge_groups(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge each group whose first line is a ``node`` in ``merges`` into its ``parent`` group."""
    relabeled = _with_group(
        groups.select("node", "parent").toDF("member", "line"), merges
    )
    return (
        relabeled.select("member", "group").toDF("node", "parent").unionByName(merges)
    )


def _verified(
    pairs: DataFrame, docs: DataFrame, likeness: SimilarityConfig, tables: Workspace
) -> DataFrame:
    """Verify candidate pairs by edit distance and return the edges of those that match."""
    lines = pairs.select(F.explode(F.array("one", "other")).alias("line"))
    encoded = tables.stored(_encode_words_as_chars(docs, lines), "spelled")
    for side in ("one", "other"):
        pairs = pairs.join(encoded.toDF(side, f"{side}_words"), side)

    one = F.col("one_words")
    other = F.col("other_words")
    max_edits = likeness.allowed_edits(F.greatest(F.length(one), F.length(other)))
    is_match = (
        F.when(
            _chunked_distance_upper_bound(one, other, _SHORT_STRETCH) <= max_edits, True
        )
        .when(_count_unmatched_words(one, other) > max_edits, False)
        .when(
            _passes_bigram_filter(one, other, max_edits),
            _within_edits(one, other, max_edits),
        )
    )
    return pairs.filter(is_match).select("node", "parent")


def _encode_words_as_chars(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Encode each given line as a ``spelling`` string with one character per word.

    Words are hashed to the roughly one million code points above the Basic Multilingual Plane, so
    two different words collide in about one in a million comparisons.
    """
    line_ids = lines.select("line.*")
    count = lines.count()
    texts = _lines(filtered(docs, line_ids, ["doc_id"], count)).select("line.*", "text")
    # Joining on flat columns lets the texts be deduplicated without a second shuffle.
    texts = (
        filtered(texts, line_ids, _ADDRESS, count)
        .join(line_ids, _ADDRESS, "semi")
        .distinct()
    )
    code_points = F.transform(
        hash_words(F.col("text")),
        lambda word_hash: F.lpad(
            F.hex(word_hash.bitwiseAND(0xFFFFF) + 0x10000), 8, "0"
        ),
    )
    encoded = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    return texts.select(F.struct(*_ADDRESS).alias("line"), encoded.alias("spelling"))


def _chunked_distance_upper_bound(
    one: Column, other: Column, chunk_size: int
) -> Column:
    """Upper-bound the edit distance in linear time by aligning each chunk independently."""

    def edit_distance(left: Column, right: Column) -> Column:
        return F.levenshtein(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))

    chunks = (
        F.regexp_extract_all(line, F.lit(f".{{1,{chunk_size}}}"), 0)
        for line in (one, other)
    )
    return F.aggregate(
        F.zip_with(*chunks, edit_distance), F.lit(0), lambda acc, x: acc + x
    )


def _count_unmatched_words(one: Column, other: Column) -> Column:
    """Lower-bound the edit distance. Unlike the sketch, this counts every occurrence of a word."""
    return F.length(F.call_function("translate", one, other, F.lit("")))


def _passes_bigram_filter(one: Column, other: Column, max_edits: Column) -> Column:
    """Return false if very long lines, whose sketches are saturated, share too few bigrams."""
    bigrams = (
        F.regexp_extract_all(line, F.lit("(?=(..))."), 1) for line in (one, other)
    )
    are_short = F.greatest(F.length(one), F.length(other)) <= _STRETCH
    return are_short | (F.size(F.array_except(*bigrams)) <= 2 * max_edits)


def _within_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Return whether the edit distance is at most ``max_edits``.

    The chunked distance is a cheap upper bound, so it is checked first.
    """
    max_len = F.greatest(F.length(one), F.length(other))
    upper_bound = _chunked_distance_upper_bound(one, other, _STRETCH)
    is_within = F.call_function("levenshtein", one, other, max_edits) >= 0
    return ((max_len > _STRETCH) & (upper_bound <= max_edits)) | is_within


def _with_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    # Spark sorts by flat columns much faster than by a struct.
    join_condition = [F.col("line")[name] == F.col("node")[name] for name in _ADDRESS]
    joined = lines.join(groups, join_condition, "left")
    return joined.withColumn("group", F.coalesce("parent", "line")).drop(
        "node", "parent"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    # Passing the lines through a lambda splits the text once instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining)[0]


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor).cast("int")
