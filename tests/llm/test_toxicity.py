"""Test toxicity classifier training on document-level labels and toxic sentence extraction."""

import math
from random import Random

import pyarrow as pa
import pytest

from daybook.llm.sampling import sample_labelled_examples
from daybook.llm.toxicity import (
    drop_toxic,
    extract_toxic_sentences,
    score_toxicity,
    train_toxicity_classifier,
)
from tests.llm.texts import generate_text
from tests.support import values

EXAMPLE_SCHEMA = "text string, label long"

# Synthetic insults: two fixed words and a stem that takes an arbitrary suffix.
INSULTS = ["zurk", "wüxy", "vruss{}"]


def generate_insult(rng: Random) -> str:
    word = rng.choice(INSULTS).format(generate_text(rng, 1))
    return (
        f"{generate_text(rng, 4)} {rng.choice([word, word.upper(), f'“{word}”'])}, you."
    )


def generate_document(rng: Random, is_toxic: bool) -> str:
    sentences = [f"{generate_text(rng, 8)}." for _ in range(rng.randint(1, 20))]
    if is_toxic:
        sentences.insert(rng.randrange(len(sentences)), generate_insult(rng))
    return " ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [generate_document(rng, label) for label in labels]
    noisy_labels = [1 - label if rng.random() < 0.01 else label for label in labels]
    training_data = pa.table(
        {"text": [*texts, None, "", "zurk"], "label": [*noisy_labels, 1, 1, None]}
    )
    return train_toxicity_classifier(spark.createDataFrame(training_data))


def test_classifies_unseen_documents(table, model):
    rng = Random(8)
    docs_df = table(
        (doc_id, generate_document(rng, doc_id < 100)) for doc_id in range(400)
    )
    assert values(drop_toxic(docs_df, model), "doc_id") == list(range(100, 400))


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(table, model):
    rng = Random(9)
    first_insult = generate_insult(rng)
    second_insult = generate_insult(rng)
    text = f"Déjà vu! {first_insult} {generate_text(rng, 9)}\n{second_insult}"
    docs_df = table([(1, "Fine."), (2, text), (3, f" {first_insult}")])

    actual = values(extract_toxic_sentences(docs_df, model))
    assert [row[:3] for row in actual] == [
        (2, text.index(first_insult), f"{first_insult} "),
        (2, text.index(second_insult), second_insult),
        (3, 0, f" {first_insult}"),
    ]
    non_toxic_prob = math.exp(-model.leak) * (1 - actual[0][3]) * (1 - actual[1][3])
    assert values(score_toxicity(docs_df, model))[1][2] == pytest.approx(
        1 - non_toxic_prob
    )


def test_neutral_padding_does_not_change_classification(table, model):
    rng = Random(10)
    padding = " ".join(f"{generate_text(rng, 8, 'qrst')}." for _ in range(40_000))
    docs_df = table([(1, padding), (2, f"{padding} {generate_insult(rng)}")])
    assert values(drop_toxic(docs_df, model), "doc_id") == [1]


def test_handles_edge_case_rows(table, model):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (2, "", "x"),
        (None, "...\n\n", None),
        (3, "\x00", "x"),
    ]
    scored_df = score_toxicity(
        table(rows, "doc_id long, text string, toxicity string"), model
    )
    assert (
        values(scored_df, "toxicity") == [pytest.approx(-math.expm1(-model.leak))] * 5
    )
    assert values(extract_toxic_sentences(table(row[:2] for row in rows), model)) == []
    assert values(score_toxicity(table([]), model)) == []


@pytest.mark.parametrize("examples", [[], [("fine", 0), ("also fine", 0)]])
def test_toxicity_is_near_zero_without_positive_examples(table, examples):
    classifier = train_toxicity_classifier(table(examples, EXAMPLE_SCHEMA))
    assert (
        values(score_toxicity(table([(1, "zurk")]), classifier), "toxicity")[0] < 0.01
    )


def test_sample_is_bounded_balanced_and_deterministic(table):
    rng = Random(11)
    rows = [(generate_text(rng, 10), int(i < 100)) for i in range(2000)]
    sample = values(
        sample_labelled_examples(
            table(rows, EXAMPLE_SCHEMA), max_docs=120, max_bytes=10**6
        )
    )
    assert len(sample) == 120 and 40 < sum(label for _, label in sample) < 80
    assert sample == values(
        sample_labelled_examples(table(rows[::-1] * 2, EXAMPLE_SCHEMA), 120, 10**6)
    )
    byte_limited_df = sample_labelled_examples(
        table(rows, EXAMPLE_SCHEMA), max_docs=120, max_bytes=1000
    )
    assert 900 < sum(map(len, values(byte_limited_df, "text"))) <= 1000
