"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows that cover all of it. For each window, filters of
several widths are convolved over byte embeddings, followed by max pooling and a softmax over
languages. The prediction for a text is the mean over its windows, weighted by letter count.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    iter_chunk_slices,
    expand_group_indices,
    get_bytes_and_offsets,
)
from daybook.llm.sampling import fit_on_executor, sample_labelled_examples

UNDETERMINED = "und"

KERNEL_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
CHANNELS = 8

# Windows overlap just enough that every receptive field of the widest filter fits in one window.
STRIDE = 128
WINDOW = STRIDE + max(KERNEL_WIDTHS) - 1

_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_BATCH_SIZE = 64
_TRAINING_STEPS = 900


@dataclass(frozen=True)
class Network:
    """Network weights. Each filter is a column of ``kernel``; narrow filters are zero-padded."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the gradients of the mean cross-entropy loss, shaped like the weights."""
        patches, activations = self._convolve(windows)
        max_idx = activations.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(activations, max_idx, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = (grad_logits @ self.output.T) * (hidden > 0)

        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_idx, grad_hidden[None], 0)
        grad_kernel = patches.T @ grad_activations.reshape(len(patches), -1)

        rows = np.arange(len(windows))[:, None, None]
        taps = np.arange(max(KERNEL_WIDTHS))
        pooled_bytes = windows[rows, max_idx[0, :, :, None] + taps].astype(np.int64)
        flat_idx = pooled_bytes[..., None] * CHANNELS + np.arange(CHANNELS)
        grad_patches = grad_hidden[:, :, None] * self.kernel.T
        grad_embedding = np.bincount(
            flat_idx.ravel(), grad_patches.ravel(), self.embedding.size
        )
        return Network(
            grad_embedding.reshape(self.embedding.shape),
            grad_kernel * _kernel_mask(),
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the activations, indexed (position, window, filter)."""
        ngrams = sliding_window_view(windows.T, max(KERNEL_WIDTHS), axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.kernel))
        return patches, (patches @ self.kernel).reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: list[str]
    network: Network

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``language`` and its ``score``, breaking ties by name."""
        votes = np.zeros((len(texts), len(self.languages)))
        for chunk in iter_chunk_slices(texts):
            windows, text_idx = _extract_windows(texts[chunk])
            for start in range(0, len(windows), _BATCH_SIZE):
                batch = windows[start : start + _BATCH_SIZE]
                weighted = (
                    self.network.predict(batch) * _IS_LETTER[batch].sum(axis=1)[:, None]
                )
                np.add.at(votes[chunk], text_idx[start : start + _BATCH_SIZE], weighted)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        labels = pa.array(self.languages).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        columns = pc.if_else(has_letter, labels, UNDETERMINED), pc.if_else(
            has_letter, scores, 0.0
        )
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def train_language_classifier(
    examples: DataFrame, max_docs: int = 20_000, max_bytes: int = 8 << 20, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``label`` with Adam, sampling up to ``max_docs`` and ``max_bytes``.

    Rows with nulls or no letters are ignored. If none remain, the model only predicts ``und``.
    """
    sample = sample_labelled_examples(examples, max_docs, max_bytes)
    languages, weights = fit_on_executor(sample, partial(_fit, seed))
    return LanguageModel(languages, Network(**weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``lang_score`` (0 to 1), scoring each row independently.

    Null texts and texts without letters get ``und`` with score 0. Texts are never truncated.
    All rows, including duplicates, and other columns are preserved. Empty input gives empty output.
    """

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    prediction = F.col("lang_pred")
    scored = docs.withColumn("lang_pred", identify("text"))
    return scored.withColumns(
        {"lang_pred": prediction.language, "lang_score": prediction.score}
    )


def init_network(num_languages: int, rng: np.random.Generator) -> Network:
    """Initialize random weights, scaled so each layer's output has roughly unit variance."""

    def init_weights(rows: int, columns: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (rows, columns)).astype(np.float32)

    patch_size, num_filters = _kernel_mask().shape
    return Network(
        init_weights(256, CHANNELS, 1),
        init_weights(patch_size, num_filters, patch_size) * _kernel_mask(),
        np.zeros(num_filters, np.float32),
        init_weights(num_filters, num_languages, num_filters),
        np.zeros(num_languages, np.float32),
    )


def _fit(
    seed: int, texts: pa.Array, names: pa.Array
) -> tuple[list[str], dict[str, np.ndarray]]:
    windows, text_idx = _extract_windows(texts)
    rng = np.random.default_rng(seed)
    if not len(windows):
        return [UNDETERMINED], vars(init_network(1, rng))
    languages, labels = np.unique(names.take(text_idx).to_pylist(), return_inverse=True)
    # Sample documents uniformly so that a few long ones don't dominate a language.
    probs = 1 / np.bincount(text_idx)[text_idx]
    batches = rng.choice(
        len(windows), (_TRAINING_STEPS, _BATCH_SIZE), p=probs / probs.sum()
    )

    network = init_network(len(languages), rng)
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step, indices in enumerate(batches, 1):
        # Truncate about half of the windows so the network also learns from very short texts.
        length_mask = np.arange(WINDOW) < rng.integers(4, 2 * WINDOW, (_BATCH_SIZE, 1))
        grads = network.gradients(windows[indices] * length_mask, labels[indices])
        lr = (
            0.02
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, weights in vars(network).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (getattr(grads, name) - first_moment)
            second_moment += 0.01 * (getattr(grads, name) ** 2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return languages.tolist(), vars(network)


def _kernel_mask() -> np.ndarray:
    """Return a boolean mask of the kernel entries within each filter's width."""
    tap = np.repeat(np.arange(max(KERNEL_WIDTHS)), CHANNELS)
    return tap[:, None] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded windows that contain a letter, and each window's text index."""
    data, offsets = get_bytes_and_offsets(texts)
    text_idx, window_idx = expand_group_indices(-(-np.diff(offsets) // STRIDE))
    starts = offsets[text_idx] + window_idx * STRIDE
    windows = sliding_window_view(np.append(data, np.zeros(WINDOW, np.uint8)), WINDOW)[
        starts
    ]
    windows *= np.arange(WINDOW) < (offsets[text_idx + 1] - starts)[:, None]
    has_letter = _IS_LETTER[windows].any(axis=1)
    return windows[has_letter], text_idx[has_letter]
