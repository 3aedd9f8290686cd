"""Tests for fuzzy line deduplication, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.frames import clone_session
from daybook.llm import line_dedup
from daybook.llm.line_dedup import SimilarityConfig, dedup_lines, repeated_lines
from daybook.llm.rarity import FrequencySketch
from daybook.operators import lookup, skew
from tests.llm.texts import label_components_pairwise, generate_text, replace_words
from tests.support import list_parquet_files, values


def edits(left: tuple[str, ...], right: tuple[str, ...]) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_word != right_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def expected_duplicate_lines(
    docs: list[tuple[int, str]], min_similarity_pct: int = 80
) -> list[tuple]:
    lines = {
        (doc_id, line_no): tokens
        for doc_id, text in docs
        for line_no, line in enumerate(text.split("\n"))
        if (tokens := tuple(re.findall(r"\w+", line.lower())))
    }

    def is_similar(left, right) -> bool:
        left, right = lines[left], lines[right]
        if set(left).isdisjoint(right):
            return False
        return 100 * edits(left, right) <= (100 - min_similarity_pct) * max(
            len(left), len(right)
        )

    components = label_components_pairwise(list(lines), is_similar)
    return sorted(
        (*line, *original) for line, original in components.items() if line != original
    )


@pytest.mark.parametrize("seed, part_rows", [(3, 256), (5, 6)])
def test_duplicate_groups_match_brute_force(table, monkeypatch, seed, part_rows):
    monkeypatch.setattr(skew, "PART_ROWS", part_rows)
    rng, lines = Random(seed), []
    for length, num_variants in [(60, 90), (40, 25), (25, 25), (90, 10), (5, 10)]:
        cluster = [generate_text(rng, length)]
        for _ in range(num_variants):
            cluster.append(
                replace_words(rng, rng.choice(cluster[:4]), [rng.randrange(length)])
            )
        reordered = [" ".join(rng.sample(cluster[0].split(), length)) for _ in range(3)]
        lines += (
            cluster + reordered + [f"{cluster[0].upper()}!", generate_text(rng, length)]
        )
    rng.shuffle(lines)
    docs = [(index - 7, "\n".join(lines[index::30])) for index in range(30)]

    duplicates_df = repeated_lines(table(docs))
    expected = expected_duplicate_lines(docs)
    assert values(duplicates_df, "doc_id", "line_no", "original.*") == expected
    assert 40 < len(expected) < len(lines) - 20


def test_large_cluster_with_same_words_avoids_all_pairs_comparison(table, monkeypatch):
    base = generate_text(Random(0), 60).split()
    variants = [
        [*base[:i], base[j], *base[i + 1 : j], base[i], *base[j + 1 :]]
        for i, j in combinations(range(60), 2)
    ]
    original_verified = line_dedup._verified
    pair_counts = []

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    duplicates_df = repeated_lines(table(enumerate(map(" ".join, variants))))
    assert values(duplicates_df, "original.doc_id") == [0] * (len(variants) - 1)
    assert sum(pair_counts) < 5 * len(variants)


def test_small_candidate_set_is_verified_in_one_pass(table, monkeypatch):
    original_verified = line_dedup._verified
    pairs_per_call = []

    def spy_verified(pairs_df, *args):
        pairs_per_call.append(values(pairs_df, "one.doc_id", "other.doc_id"))
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    rng = Random(14)
    line, prefix, suffix = (generate_text(rng, 20) for _ in range(3))
    docs = [
        line,
        replace_words(rng, line, [3, 11]),
        f"{prefix} {suffix}",
        f"{suffix} {prefix}",
    ]
    assert values(
        repeated_lines(table(enumerate(docs))), "doc_id", "original.doc_id"
    ) == [(1, 0)]
    assert pairs_per_call == [[(1, 0), (3, 2)]]


@pytest.fixture
def meetings(monkeypatch):
    """Record each bucket join's left row count and candidate pair count, excluding self-pairs."""
    original_paired = line_dedup._paired
    join_stats = []

    def spy_paired(left_df, right_df, join_key):
        pairs_df = original_paired(left_df, right_df, join_key)
        join_stats.append(
            (left_df.count(), pairs_df.filter("one.line != other.line").count())
        )
        return pairs_df

    monkeypatch.setattr(line_dedup, "_paired", spy_paired)
    return join_stats


def test_shared_passage_generates_few_candidate_pairs(table, meetings):
    rng = Random(4)
    passage = generate_text(rng, 20)
    docs = [(doc_id, f"{passage} {generate_text(rng, 30)}") for doc_id in range(1000)]
    assert values(repeated_lines(table(docs))) == []
    assert sum(pair_count for _, pair_count in meetings) < len(docs)


def test_slices_split_join_input_and_find_all_duplicates(table, monkeypatch, meetings):
    monkeypatch.setattr(line_dedup, "_MIN_SLICE_ENTRIES", 1)
    rng = Random(6)
    lines = [generate_text(rng, 20) for _ in range(300)]
    lines += [replace_words(rng, line, rng.sample(range(20), 4)) for line in lines[:90]]
    docs = list(enumerate(lines))

    duplicates_df = repeated_lines(table(docs))
    assert values(
        duplicates_df, "doc_id", "line_no", "original.*"
    ) == expected_duplicate_lines(docs)
    entry_counts = [count for count, _ in meetings]
    assert max(entry_counts) < sum(entry_counts) / 5


def test_replicated_hot_buckets_are_shuffled_in_slices(table, monkeypatch):
    monkeypatch.setattr(skew, "PART_ROWS", 4)
    monkeypatch.setattr(line_dedup, "_MIN_SLICE_ENTRIES", 5000)
    original_paired = line_dedup._paired
    shuffle_row_counts = []

    def spy_paired(left_df, right_df, join_key):
        shuffle_row_counts.append(right_df.count())
        return original_paired(left_df, right_df, join_key)

    monkeypatch.setattr(line_dedup, "_paired", spy_paired)
    rng = Random(10)
    lines = [" ".join(rng.choices("abcde", k=15)) for _ in range(230)]
    docs = list(
        enumerate(lines + [replace_words(rng, line, [2, 7, 12]) for line in lines[:20]])
    )

    duplicates_df = repeated_lines(table(docs))
    assert values(
        duplicates_df, "doc_id", "line_no", "original.*"
    ) == expected_duplicate_lines(docs)
    assert max(shuffle_row_counts) < 2 * 5000 < sum(shuffle_row_counts)


def test_bucket_checkpoints_exclude_exact_duplicates_during_search(
    spark, table, monkeypatch
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    original_groups = line_dedup._groups
    index_row_counts = []

    def spy_groups(*args):
        file_metadata = [
            pq.read_metadata(file)
            for file in list_parquet_files(checkpoint_dir) - existing_files
        ]
        index_metadata = [
            meta
            for meta in file_metadata
            if "buckets" in meta.schema.to_arrow_schema().names
        ]
        index_row_counts.append(sum(meta.num_rows for meta in index_metadata))
        return original_groups(*args)

    monkeypatch.setattr(line_dedup, "_groups", spy_groups)
    rng = Random(11)
    existing_files = list_parquet_files(checkpoint_dir)
    lines = [generate_text(rng, 20) for _ in range(50)]
    assert values(repeated_lines(table(enumerate(lines * 3))), "doc_id") == list(
        range(50, 150)
    )
    assert index_row_counts == [len(lines)]


def test_large_intermediate_checkpoints_are_cleaned_up(spark, table):
    rng = Random(8)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    texts = ["\n".join(generate_text(rng, 10) for _ in range(100)) for _ in range(200)]
    existing_files = list_parquet_files(checkpoint_dir)
    duplicates_df = repeated_lines(table(enumerate([*texts, texts[0]])))
    assert (
        sum(
            file.stat().st_size
            for file in list_parquet_files(checkpoint_dir) - existing_files
        )
        < 50_000
    )
    assert values(duplicates_df, "doc_id", "line_no") == [
        (200, line_no) for line_no in range(100)
    ]


def test_large_sketch_sorts_ngrams_by_frequency_without_bloating_plan(
    spark, table, capsys
):
    sketch = FrequencySketch.of(
        spark.range(60_000).selectExpr("array(id, id % 20000, 7, 8) AS hashes")
    )
    hashes_df = table([([7, 8, 300_000, 5],)], "hashes array<long>")
    sketch.with_grams(hashes_df, 2).explain(extended=True)
    assert len(capsys.readouterr().out) < 20_000
    ngrams = sketch.with_grams(hashes_df, 1).first().grams
    assert [ngram % (1 << 32) for ngram in ngrams] == [300_000, 5, 7, 8]


def test_candidate_lines_are_fetched_without_broadcasting_line_keys(spark, capsys):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = session.range(3000).selectExpr(
        "id AS doc_id", r"concat('a\nb c ', id) AS text"
    )
    lines_df = session.range(0, 3000, 3).selectExpr(
        "struct(id AS doc_id, 1 AS line_no) AS line"
    )
    encoded_df = line_dedup._encode_words_as_chars(docs_df, lines_df)
    encoded_df.explain()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) == {
        "block"
    }
    assert values(encoded_df, "line.*") == [(doc_id, 1) for doc_id in range(0, 3000, 3)]


def test_lines_without_shared_bigrams_match_at_low_threshold(table):
    docs_df = table(enumerate(["a b c d e", "v b w d x", "a p q r s"]))
    duplicates_df = repeated_lines(docs_df, SimilarityConfig(min_similarity=0.4))
    assert values(duplicates_df, "doc_id", "original.doc_id") == [(1, 0)]


def test_max_edit_distance_is_20_percent_at_every_length(table):
    rng, docs, expected = Random(7), [], []
    for length in [*range(2, 42), 57, 93, 150]:
        for num_edits in (length // 5, length // 5 + 1):
            evenly_spaced = [index * length // num_edits for index in range(num_edits)]
            for edit_positions in (
                evenly_spaced,
                range(0, 2 * num_edits, 2),
                rng.sample(range(length), num_edits),
            ):
                first, second, third = (generate_text(rng, length) for _ in range(3))
                shortened = [
                    " ".join(
                        word
                        for position, word in enumerate(line.split())
                        if position not in edit_positions
                    )
                    for line in (second, third)
                ]
                substituted = replace_words(rng, first, edit_positions)
                for pair in (
                    [first, substituted],
                    [second, shortened[0]],
                    [shortened[1], third],
                ):
                    expected.append((len(docs), int(5 * num_edits <= length)))
                    docs.append("\n".join(pair))
    assert (
        values(dedup_lines(table(enumerate(docs))), "doc_id", "lines_removed")
        == expected
    )


@pytest.mark.parametrize("percent, broadcast_keys", [(80, 0), (60, 1_000_000)])
def test_small_vocabulary_results_match_brute_force(
    table, monkeypatch, percent, broadcast_keys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = Random(percent)
    vocabulary = "abc" if percent == 80 else "abcdefg"
    docs = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(3, 17)))) for n in range(300)
    ]
    duplicates_df = repeated_lines(
        table(docs), SimilarityConfig(min_similarity=percent / 100)
    )
    expected = expected_duplicate_lines(docs, percent)
    assert values(duplicates_df, "doc_id", "line_no", "original.*") == expected
    assert 20 < len(expected) < 280


def test_rejects_zero_min_similarity():
    with pytest.raises(ValueError, match="above 0"):
        SimilarityConfig(min_similarity=0)


def test_handles_edge_case_rows(table):
    rows = [
        (1, "Keep me.\n\n---\nkeep  ME\nÉté, déjà", "x", 9),
        (2, "ÉTÉ DÉJÀ\n\n---\nmine\r\n", "y", 9),
        (2, "ÉTÉ DÉJÀ\n\n---\nmine\r\n", "y", 9),
        (3, "keep me", None, None),
        (4, None, "z", 9),
        (5, "", "z", 9),
        (None, "keep me", "z", 9),
    ]
    result_df = dedup_lines(
        table(rows, "doc_id long, text string, line string, lines_removed long")
    )
    assert values(result_df, "doc_id", "text", "line", "lines_removed") == [
        (None, "keep me", "z", 0),
        (1, "Keep me.\n\n---\nÉté, déjà", "x", 1),
        (2, "\n---\nmine\r\n", "y", 1),
        (2, "\n---\nmine\r\n", "y", 1),
        (3, "", None, 1),
        (4, None, "z", 0),
        (5, "", "z", 0),
    ]


def test_long_lines_and_texts_are_compared_without_truncation(table):
    rng = Random(1)
    line = generate_text(rng, 70_000)
    multiline_text = "\n".join(generate_text(rng, 4) for _ in range(20_000))
    docs = [
        (1, line),
        (2, replace_words(rng, line, [5, 69_999])),
        (3, f"{multiline_text}\n{multiline_text}"),
    ]
    assert values(dedup_lines(table(docs))) == [
        (1, line, 0),
        (2, "", 1),
        (3, multiline_text, 20_000),
    ]


def test_long_lines_with_few_shared_bigrams_skip_alignment(table, monkeypatch):
    def fail_on_alignment(left, right, max_edits):
        return F.assert_true(F.length(left) + F.length(right) == 0).isNotNull()

    monkeypatch.setattr(line_dedup, "_within_edits", fail_on_alignment)
    rng = Random(12)
    phrases = [generate_text(rng, 2) for _ in range(1100)]
    docs = [
        (doc_id, " ".join(rng.sample(phrases, len(phrases)))) for doc_id in range(6)
    ]
    assert values(repeated_lines(table(docs))) == []


@pytest.fixture
def no_whole_alignment(monkeypatch):
    """Fail the query if it runs a full edit-distance alignment, which takes quadratic time."""

    def fail_on_alignment(left, right, max_edits):
        return F.assert_true(F.length(left) + F.length(right) == 0).isNotNull()

    monkeypatch.setattr(line_dedup, "_within_edits", fail_on_alignment)


def test_lines_with_small_word_shifts_match_in_linear_time(table, no_whole_alignment):
    rng = Random(15)
    first = generate_text(rng, 600)
    second = generate_text(rng, 600)
    shifted = " ".join(second.split()[1:560])
    docs_df = table(
        enumerate([first, replace_words(rng, first, range(0, 600, 5)), second, shifted])
    )
    assert values(repeated_lines(docs_df), "doc_id", "original.doc_id") == [
        (1, 0),
        (3, 2),
    ]


def test_lines_repeating_different_words_are_distinguished_in_linear_time(
    table, no_whole_alignment
):
    rng = Random(16)
    docs = [
        (doc_id, " ".join(["start", *[generate_text(rng, 3)] * 200]))
        for doc_id in range(6)
    ]
    assert values(repeated_lines(table(docs))) == []


def test_lines_with_large_word_shifts_match_up_to_max_edit_distance(table):
    rng, docs = Random(17), []
    for num_edits in (40, 41):
        line = generate_text(rng, 160)
        docs += [line, f"{generate_text(rng, num_edits)} {line}"]
    assert values(
        repeated_lines(table(enumerate(docs))), "doc_id", "original.doc_id"
    ) == [(1, 0)]


def test_few_large_buckets_of_dissimilar_lines_use_single_join(table, meetings):
    rng = Random(18)
    lines = [" ".join(rng.choices("ab", k=rng.randint(6, 40))) for _ in range(160)]
    unrelated = [generate_text(rng, 60) for _ in range(4000)]
    duplicates_df = repeated_lines(table(enumerate(lines + unrelated)))
    expected = expected_duplicate_lines(list(enumerate(lines)))
    assert values(duplicates_df, "doc_id", "line_no", "original.*") == expected
    assert len(meetings) == 1


@pytest.mark.parametrize(
    "spare_pairs, busy", [(0, [1, 2, 3]), (1000, [1, 3]), (1e6, [1])]
)
def test_duplicate_clusters_and_buckets_over_pair_budget_are_hot(
    table, spare_pairs, busy
):
    rows = [(1, 24, 40, 50), (2, 40, 10, 50), (3, 800, 10, 50)]
    large_buckets_df = table(rows, "bucket int, count long, shortest int, longest int")
    assert (
        values(
            line_dedup._select_hot_buckets(
                large_buckets_df, SimilarityConfig(), spare_pairs
            ),
            "bucket",
        )
        == busy
    )


def test_long_lines_match_when_each_edit_changes_two_bigrams(table):
    rng, docs = Random(13), []
    for num_edits in (500, 501):
        line = generate_text(rng, 2500)
        docs += [line, replace_words(rng, line, range(1, 4 * num_edits, 4))]
    assert values(
        repeated_lines(table(enumerate(docs))), "doc_id", "original.doc_id"
    ) == [(1, 0)]


def test_empty_input(table):
    assert values(dedup_lines(table([]))) == []
