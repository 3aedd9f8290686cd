"""Tests for the gradients and predictions of the byte-level language classifier."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.language import (
    WINDOW,
    Network,
    identify_languages,
    train_language_classifier,
    init_network,
)
from tests.support import values

# Synthetic languages. The first two have identical letter frequencies but different letter order.
SYLLABLES = {
    "aa": ["kat", "mor", "sil"],
    "bb": ["tak", "rom", "lis"],
    "cc": ["жу", "ké", "ñor"],
}


def generate_language_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    labels = rng.choices(list(SYLLABLES), [20, 5, 1], k=400)
    texts = [generate_language_text(rng, label, rng.randint(1, 80)) for label in labels]
    training_data = pa.table(
        {"text": [*texts, None, "123", "kat"], "label": [*labels, "dd", "ee", None]}
    )
    return train_language_classifier(spark.createDataFrame(training_data))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(float) for param in vars(init_network(3, rng)).values())
    )
    windows = rng.integers(0, 256, (6, WINDOW), np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss(net: Network) -> float:
        return -np.log(net.predict(windows)[np.arange(6), labels]).mean()

    gradients = network.gradients(windows, labels)
    for name, weights in vars(network).items():
        perturbation = (
            1e-7
            * rng.normal(size=weights.shape)
            * ((weights != 0) | (name != "kernel"))
        )
        loss_delta = compute_loss(
            replace(network, **{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-3
        ), name


def test_predicts_language_of_unseen_texts(table, model):
    rng = Random(13)
    labels = rng.choices(list(SYLLABLES), k=300)
    docs_df = table(
        enumerate(
            generate_language_text(rng, label, rng.randint(2, 60)) for label in labels
        )
    )
    predictions = values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "lang_score"
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [language for _, language, _ in predictions] == labels
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_scores_long_text_without_truncation(table, model):
    rng = Random(14)
    docs_df = table(
        [
            (
                1,
                f"{generate_language_text(rng, 'aa', 100_000)} {generate_language_text(rng, 'bb', 300_000)}",
            )
        ]
    )
    predictions = values(identify_languages(docs_df, model), "lang_pred", "lang_score")
    assert predictions == [("bb", pytest.approx(0.75, abs=0.02))]


def test_handles_edge_case_rows(table, model):
    texts = [None, "", "12 + 3 — €", "katmor", "katmor"]
    docs_df = table(
        ((None, text, 1) for text in texts), "doc_id long, text string, lang_pred long"
    )
    predictions = values(identify_languages(docs_df, model), "lang_pred", "lang_score")
    assert predictions == [("aa", pytest.approx(1, abs=0.3))] * 2 + [("und", 0.0)] * 3
    assert values(identify_languages(table([]), model)) == []


def test_predicts_undetermined_without_training_data(table):
    untrained_model = train_language_classifier(table([], "text string, label string"))
    assert values(
        identify_languages(table([(1, "kat")]), untrained_model), "lang_pred"
    ) == ["und"]
