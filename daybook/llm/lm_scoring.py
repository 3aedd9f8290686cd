"""Text scoring with count-based language models trained on the corpus itself.

The main model is a byte-level context tree, with a smoothed word unigram model as a baseline. Both
grow with the corpus, so neither is broadcast, and joining every byte to its count would be far too
slow. Instead, the corpus is hash-partitioned into blocks. Each block emits its distinct n-grams and
words once, and these serve as both training counts and join keys for fetching the model entries it
needs. The block's texts are then streamed and scored against that lookup table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    Batches,
    iter_chunk_slices,
    repartition_by_key_index,
    streaming_cogroup,
)
from daybook.llm.context_tree import DEPTHS, compute_ngram_log_probs, extract_ngrams
from daybook.llm.steps import stored

BLOCK_BYTES = 24 << 20

# End-of-text token. Words are lowercased, so none can collide with it.
_END_TOKEN = "END"

_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "word": pa.string(), "count": pa.int64()}
)


def score_texts(
    docs: DataFrame, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on rows where ``held_out`` is not true, then score the full ``text`` of every row.

    ASCII letters are lowercased and null text is treated as empty. The result has ``doc_id``,
    ``held_out`` and:

    - ``score``: log10 probability of the bytes and end marker, given ``depth`` bytes of context;
    - ``bits_per_byte``: the score as a code length per byte, counting the end marker as a byte;
    - ``n_tokens``: number of words plus one end token;
    - ``n_known``: number of those tokens that were seen in training;
    - ``train_tokens``: total number of training tokens;
    - ``base_score``: log10 unigram probability of the tokens, with add-0.5 smoothing.

    Duplicate rows are counted and returned once per occurrence, and IDs may be null. Without
    training text, every byte costs eight bits. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    texts = docs.select(F.col("doc_id").cast("long"), "held_out", "text")
    texts = texts.fillna({"held_out": False, "text": ""})
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_blocks = max(
        total_bytes // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = texts.withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), F.lit(num_blocks))
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_block_terms(depth, batches)

    counts_schema = "gram long, word string, count long, block int"
    by_block = repartition_by_key_index(texts, "block", num_blocks).groupBy("block")
    term_counts = stored(by_block.applyInArrow(count_terms, counts_schema), "tallies")
    ngrams = term_counts.dropna(subset="gram")
    words = term_counts.dropna(subset="word")
    total_count = F.sum("count").alias("count")
    log_probs = compute_ngram_log_probs(
        ngrams.groupBy("gram").agg(total_count), depth, num_blocks
    )
    vocab = stored(
        words.where("count > 0").groupBy("word").agg(total_count), "vocabulary"
    )
    train_tokens, vocab_size = vocab.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    model_entries = ngrams.select("block", "gram").join(log_probs, "gram")
    model_entries = model_entries.unionByName(
        words.select("block", "word").join(vocab, "word"), allowMissingColumns=True
    )
    scores = streaming_cogroup(
        model_entries,
        texts,
        "block",
        num_blocks,
        partial(_score_block, depth, train_tokens + (vocab_size + 1) / 2),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "score double, bits_per_byte double",
    )
    return stored(scores, "scores").withColumn(
        "train_tokens", F.lit(train_tokens).cast("long")
    )


def _count_block_terms(depth: int, batches: Batches) -> Batches:
    """Yield a block's distinct n-grams and words with their counts in its training texts."""
    term_counts = {"gram": [], "word": []}
    for batch in batches:
        block = batch["block"][0]
        for weight, mask in enumerate(
            [batch["held_out"], pc.invert(batch["held_out"])]
        ):
            for chunk in _iter_lowercase_chunks(batch.filter(mask)):
                ngrams, counts = np.unique(
                    extract_ngrams(chunk["text"], depth)[0], return_counts=True
                )
                _accumulate_counts(
                    term_counts["gram"],
                    pa.table({"gram": ngrams, "count": counts * weight}),
                )
                words, counts = pc.value_counts(_tokenize(chunk["text"])[0]).flatten()
                _accumulate_counts(
                    term_counts["word"],
                    pa.table({"word": words, "count": counts.to_numpy() * weight}),
                )
    for partial_counts in term_counts.values():
        merged = pa.concat_tables(
            [_COUNTS_SCHEMA.empty_table(), _merge_counts(partial_counts)],
            promote_options="default",
        )
        yield from merged.append_column(
            "block", pa.repeat(block, len(merged))
        ).to_batches(1 << 16)


def _accumulate_counts(partial_counts: list[pa.Table], new_counts: pa.Table) -> None:
    """Append partial counts, merging in place once unmerged rows outnumber merged rows."""
    partial_counts.append(new_counts)
    if sum(map(len, partial_counts)) > 2 * len(partial_counts[0]):
        partial_counts[:] = [_merge_counts(partial_counts)]


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    key_col = partial_counts[0].column_names[0]
    combined = pa.concat_tables(partial_counts)
    encoded = combined[key_col].combine_chunks().dictionary_encode()
    sums = np.bincount(encoded.indices, combined["count"]).astype(np.int64)
    return pa.table({key_col: encoded.dictionary, "count": sums})


def _score_block(
    depth: int, smoothed_total: float, answers: pa.Table, batches: Batches
) -> Batches:
    ngrams = answers.select(["gram", "log10"]).drop_null()
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    log_probs = ngrams["log10"].to_numpy()
    vocab = answers.select(["word", "count"]).drop_null().combine_chunks()
    for batch in batches:
        for chunk in _iter_lowercase_chunks(batch):
            chunk_ngrams, lengths = extract_ngrams(chunk["text"], depth)
            score = _sum_segments(
                log_probs[ngram_index.get_indexer(chunk_ngrams)], lengths
            )
            tokens, n_tokens = _tokenize(chunk["text"])
            counts = (
                vocab["count"]
                .take(pc.index_in(tokens, vocab["word"]))
                .fill_null(0)
                .to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": n_tokens,
                    "n_known": _sum_segments(np.minimum(counts, 1), n_tokens),
                    "base_score": _sum_segments(
                        np.log10((counts + 0.5) / smoothed_total), n_tokens
                    ),
                    "score": score,
                    "bits_per_byte": -score * np.log2(10) / lengths,
                }
            )


def _iter_lowercase_chunks(batch: pa.RecordBatch) -> Batches:
    """Yield the batch in small chunks with ``text`` lowercased."""
    for chunk_slice in iter_chunk_slices(batch["text"]):
        chunk = batch[chunk_slice]
        yield chunk.drop_columns("text").append_column(
            "text", pc.ascii_lower(chunk["text"])
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens, including each text's end token, and the count per text."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), _END_TOKEN, " ")
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten(), pc.list_value_length(tokens).to_numpy().astype(np.int64)


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
