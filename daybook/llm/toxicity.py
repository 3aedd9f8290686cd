"""Toxicity classifier that learns sentence scores from document labels (multiple-instance learning).

A document is toxic if any of its sentences is, so its score is the noisy-OR of its sentence scores
and a small leak term for toxicity that no sentence explains. Sentences are scored by a logistic
model over word and stem features. Weights are non-negative, so benign padding can't mask abuse.
A sentence with no weighted features scores exactly 0, so length alone can't make a document toxic.

Texts are never truncated, and rows are scored independently. Null and empty texts get the leak score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import iter_chunk_slices, get_bytes_and_offsets
from daybook.llm.sampling import fit_on_executor, sample_labelled_examples

TOXICITY_THRESHOLD = 0.3

# A stem is a prefix of a longer word. It hashes differently from a whole word with the same letters.
_STEM_BYTES = range(4, 9)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 18

# Baseline log-odds of a sentence, before feature weights are added.
_BIAS = -4.0

_MAX_FEATURES = 4000
_TRAINING_STEPS = 400

# Per-feature L1 penalty and its rate of decay with feature strength. A uniform penalty would zero
# out clear insults whenever other features already explain the few labelled documents.
_L1_PENALTY = 2.0
_PENALTY_DECAY = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes, their weights, and the leak hazard."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def hazards(self, sentences: pa.Array) -> np.ndarray:
        """Return each sentence's hazard, -ln(1 - score), which is additive under noisy-OR."""
        sentence_idx, feature_idx = _find_feature_occurrences(sentences, self.features)
        return _hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences))
        )

    def assess(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's ``score`` and the ``spans`` of sentences at or above the threshold."""
        sentences, text_idx = _split_sentences(texts)
        hazards = self.hazards(sentences)
        text_hazards = self.leak + np.bincount(text_idx, hazards, len(texts))

        char_offsets = np.append(0, np.cumsum(pc.utf8_length(sentences).to_numpy()))
        flagged = np.flatnonzero(-np.expm1(-hazards) >= threshold)
        text_starts = char_offsets[np.searchsorted(text_idx, text_idx[flagged])]
        spans = (
            char_offsets[flagged] - text_starts,
            char_offsets[flagged + 1] - text_starts,
            -np.expm1(-hazards[flagged]),
        )
        spans = pa.ListArray.from_arrays(
            np.searchsorted(text_idx[flagged], np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]),
        )
        return pa.StructArray.from_arrays(
            [-np.expm1(-text_hazards), spans], ["score", "spans"]
        )


def train_toxicity_classifier(
    examples: DataFrame, max_docs: int = 20_000, max_bytes: int = 12 << 20
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (1 if toxic), sampling up to ``max_docs`` and ``max_bytes``.

    Rows with nulls are ignored. If there are no toxic examples, every text scores close to 0.
    """
    examples = examples.select("text", (F.col("label").cast("int") == 1).alias("label"))
    return ToxicityModel(
        *fit_on_executor(sample_labelled_examples(examples, max_docs, max_bytes), _fit)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace the ``toxicity`` (0 to 1) and ``toxic_spans`` columns.

    Spans hold the ``start``, ``end`` and ``score`` of each sentence at or above the threshold, with
    zero-based character offsets. All rows and other columns are preserved, including duplicate
    rows. Empty input produces empty output.
    """
    result = F.col("toxicity")
    scored_df = docs.withColumn("toxicity", _build_toxicity_column(model, threshold))
    return scored_df.withColumns(
        {"toxicity": result.score, "toxic_spans": result.spans}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_build_toxicity_column(model, threshold).score < threshold)


def extract_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each ``sentence`` at or above the threshold, with ``doc_id``, ``start`` and ``score``."""

    def extract_sentence(span: Column) -> Column:
        sentence = F.substring("text", span.start + 1, span.end - span.start).alias(
            "sentence"
        )
        return F.struct(span.start.alias("start"), sentence, span.score.alias("score"))

    scored_df = score_toxicity(docs, model, threshold)
    return scored_df.select(
        "doc_id", F.inline(F.transform("toxic_spans", extract_sentence))
    )


def _fit(texts: pa.Array, labels: pa.Array) -> tuple[np.ndarray, np.ndarray, float]:
    """Maximize the noisy-OR likelihood of the labels using Adam with an adaptive lasso penalty."""
    is_toxic = labels.to_numpy(zero_copy_only=False)
    features, strength = _select_discriminative_features(texts, is_toxic)
    penalty = _L1_PENALTY * np.exp(-_PENALTY_DECAY * strength)
    sentence_idx, feature_idx, text_idx = _build_sentence_instances(texts, features)
    # Stronger features get higher initial weights. The last parameter is log(leak).
    params = np.append(3 * (1 - penalty / _L1_PENALTY), -3.0)
    lower_bounds = np.append(np.zeros(len(features)), -10.0)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weight_sums = np.bincount(sentence_idx, params[feature_idx], len(text_idx))
        leak = np.exp(params[-1])
        text_hazards = leak + np.bincount(text_idx, _hazard(weight_sums), len(texts))
        grad_hazards = np.where(
            is_toxic, np.exp(-text_hazards) / np.expm1(-text_hazards), 1.0
        )
        grad_logits = grad_hazards[text_idx] / (1 + np.exp(-_BIAS - weight_sums))
        grad_weights = np.bincount(
            feature_idx, grad_logits[sentence_idx], len(features)
        )
        grad = np.append(grad_weights + penalty, (grad_hazards.sum() + 1) * leak)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.98 * moment2 + 0.02 * grad**2
        step_size = (
            0.2
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        params = np.maximum(
            params - step_size * moment1 / (np.sqrt(moment2) + 0.1), lower_bounds
        )
    is_nonzero = params[:-1] > 0
    return features[is_nonzero], params[:-1][is_nonzero], float(np.exp(params[-1]))


def _build_toxicity_column(model: ToxicityModel, threshold: float) -> Column:
    @F.arrow_udf(
        "score double, spans array<struct<start: long, end: long, score: double>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts))
        return pa.concat_arrays([model.assess(chunk, threshold) for chunk in chunks])

    return score_texts("text")


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after newlines and terminal punctuation, returning sentences and their text indices."""
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:] = data == ord("\n")
    boundaries[2:] |= _ENDS_SENTENCE[data[:-1]] & (data[1:] <= ord(" "))
    # Punctuation at the end of one text must not split the next text after its first byte.
    starts = offsets[offsets < len(data)]
    boundaries[starts + 1] = data[starts] == ord("\n")
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    sentences = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return sentences, np.searchsorted(offsets, boundaries[:-1], "right") - 1


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for whole words, then for each stem length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = get_bytes_and_offsets(pc.utf8_replace_slice(normalized, 0, 0, " "))
    data = np.append(data, np.zeros(8, np.uint8))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data])) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_windows[starts]
    tail = uint64_windows[starts + np.maximum(lengths - 8, 0)] << unused_bits
    yield text_idx, _mix_hash(
        _mix_hash(_mix_hash(head << unused_bits) ^ tail) + lengths.view(np.uint64)
    )
    for stem_length in _STEM_BYTES:
        has_stem = lengths > stem_length
        text_idx = text_idx[has_stem]
        head = head[has_stem]
        lengths = lengths[has_stem]
        yield text_idx, (head & np.uint64(256**stem_length - 1)) * _HASH_MULTIPLIER


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of each occurrence. ``features`` must be sorted."""
    shift = np.uint64(64 - _PREFILTER_BITS)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> shift] = True
    matches = []
    for text_idx, hashes in _iter_feature_hashes(texts):
        candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        feature_idx = np.minimum(
            np.searchsorted(features, hashes[candidates]), len(features) - 1
        )
        matches.append(
            np.stack([text_idx[candidates], feature_idx])[
                :, features[feature_idx] == hashes[candidates]
            ]
        )
    return tuple(np.concatenate(matches, axis=1))


def _build_sentence_instances(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sentence and feature indices per occurrence, and the text index per matched sentence."""
    matches = [np.empty((3, 0), np.int64)]
    sentence_offset = 0
    for chunk_slice in iter_chunk_slices(texts):
        sentences, text_idx = _split_sentences(texts[chunk_slice])
        sentence_idx, feature_idx = _find_feature_occurrences(sentences, features)
        matches.append(
            np.stack(
                [
                    sentence_offset + sentence_idx,
                    feature_idx,
                    chunk_slice.start + text_idx[sentence_idx],
                ]
            )
        )
        sentence_offset += len(sentences)
    sentence_idx, feature_idx, text_idx = np.concatenate(matches, axis=1)
    _, first_idx, sentence_idx = np.unique(
        sentence_idx, return_index=True, return_inverse=True
    )
    return sentence_idx, feature_idx, text_idx[first_idx]


def _select_discriminative_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features overrepresented in toxic texts, and their strengths.

    Strength is the Poisson log-likelihood ratio, in nats per toxic text. Features are counted once
    per distinct word in a text, so different endings raise a stem's count but repeating a word has
    no effect. A feature must occur in at least two toxic texts.
    """
    text_idx, hashes = _extract_vocabulary_features(texts.filter(is_toxic))
    features, first_idx, feature_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    in_multiple_texts = (
        np.bincount(feature_idx, text_idx != text_idx[first_idx][feature_idx]) > 0
    )
    features = features[in_multiple_texts]
    toxic_counts = np.bincount(feature_idx)[in_multiple_texts]
    clean_hashes = np.sort(_extract_vocabulary_features(texts.filter(~is_toxic))[1])
    clean_counts = np.searchsorted(clean_hashes, features, "right") - np.searchsorted(
        clean_hashes, features
    )

    expected = (clean_counts + 0.5) * is_toxic.sum() / (np.sum(~is_toxic) + 1)
    excess = np.maximum(toxic_counts - expected, 0)
    llr = toxic_counts * np.log1p(excess / expected) - excess
    top_idx = np.argsort(-llr, kind="stable")[:_MAX_FEATURES]
    top_idx = np.sort(top_idx[llr[top_idx] > 0])
    return features[top_idx], llr[top_idx] / is_toxic.sum()


def _extract_vocabulary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (text indices, feature hashes) for the distinct words in each text."""
    results = [(np.empty(0, np.int32), np.empty(0, np.uint64))]
    for chunk_slice in iter_chunk_slices(texts):
        words = pa.array(
            " ".join(set(text.lower().split()))
            for text in texts[chunk_slice].to_pylist()
        )
        results += [
            (chunk_slice.start + text_idx.astype(np.int32), hashes)
            for text_idx, hashes in _iter_feature_hashes(words)
        ]
    return tuple(map(np.concatenate, zip(*results)))
