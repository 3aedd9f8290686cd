"""Tests for the predefined queries and the corpus pipeline, using sample and synthetic data."""

import os
import re
import subprocess
import sys
import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import corpus, queries
from tests.llm.texts import generate_text, replace_words
from tests.support import assert_same_table, values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def sample(datasets):
    return datasets["larger"]


def test_toxicity_recall_on_held_out_set(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample)
    rows = scores_df.join(corpus.read(spark, sample, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_language_accuracy_on_held_out_set(spark, sample):
    predictions_df = queries.document_languages(spark, sample).where("held_out")
    docs_df = corpus.read(spark, sample, "documents")
    pairs = values(predictions_df.join(docs_df, "doc_id"), "lang", "lang_pred")
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.98


def test_archived_pages_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_table(queries.archived_pages(spark, sample).toArrow(), expected)


def test_pseudonymization_removes_pii_from_sample(spark, sample):
    original_texts = dict(
        values(corpus.read(spark, sample, "documents"), "doc_id", "text")
    )
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\.com|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+")
    for row in queries.pseudonymized_texts(spark, sample).collect():
        assert not any(
            value in row.text
            for value in pii_pattern.findall(original_texts[row.doc_id])
        )
        assert (row.text != original_texts[row.doc_id]) == (row.pii_count > 0)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.source_mix,
        queries.benchmark_contamination,
        queries.language_model_scores,
        queries.near_duplicates,
    ],
)
def test_query_returns_one_row_per_document(spark, sample, query):
    docs_df = corpus.read(spark, sample, "documents")
    assert values(query(spark, sample), "doc_id") == values(docs_df, "doc_id")


def test_queries_run_without_library_on_executors(datasets, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from daybook.llm import queries as q
from tests.support import start_session
spark = start_session({str(tmp_path)!r})
for query in (
    q.toxicity_scores, q.source_mix, q.document_languages, q.pseudonymized_texts,
    q.similar_vectors, q.archived_pages, q.language_model_scores, q.near_duplicates,
):
    assert query(spark, {datasets["sample"]!r}).collect()
"""
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def write_corpus(table, folder, texts, labels, items) -> str:
    rows = [
        (n, text, "en", [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    table(rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(labels, "doc_id long, toxic long").write.parquet(f"{folder}/labels.parquet")
    table(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, table, tmp_path):
    rng = Random(21)
    item = generate_text(rng, 30)
    footer = generate_text(rng, 60)
    clean = {n: generate_text(rng, 80) for n in range(100)}
    # "zurk" is a made-up insult.
    toxic = {n: f"{generate_text(rng, 40)}. You zurk." for n in range(100, 130)}
    special_cases = {
        200: f"{generate_text(rng, 50)}\n{footer}",
        201: f"{footer}\n{generate_text(rng, 50)}",
        202: clean[1],
        203: clean[2].replace(" ", "\n", 30),
        204: f"{generate_text(rng, 50)} {replace_words(rng, item, [8, 16])}",
        205: None,
    }
    labels = [(n, int(n in toxic)) for n in range(20, 125)] + [(0, None), (999, 1)]
    folder = write_corpus(
        table, tmp_path, clean | toxic | special_cases, labels, [(1, item)]
    )

    docs_df = corpus.read(spark, folder, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.schema == input_df.schema
        removed_ids[name] = set(values(input_df, "doc_id")) - set(
            values(docs_df, "doc_id")
        )
    assert list(removed_ids.values()) == [set(toxic), {202}, {203}, {204}]
    remaining_text = special_cases[201].split("\n")[1]
    assert values(docs_df.where("doc_id = 201"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]

    mixed_words = " ".join(values(corpus_pipeline.run(spark, folder), "text")).split()
    retained_words = " ".join(values(docs_df.dropna(subset="text"), "text")).split()
    assert set(mixed_words) <= set(retained_words) and len(
        mixed_words
    ) == pytest.approx(len(retained_words), abs=2)


def test_near_duplicate_with_edited_lines_is_fully_removed(spark, table, tmp_path):
    rng = Random(23)
    lines = [generate_text(rng, length) for length in (10, 18, 25, 40, 57, 93, 30, 12)]
    edited_lines = [
        replace_words(rng, line, [rng.randrange(10)]) for line in lines[:6]
    ] + lines[6:]
    texts = ["\n".join(lines), "\n".join(edited_lines), generate_text(rng, 40)]
    rows = [(n, text, "en", "a", len(text)) for n, text in enumerate(texts)]

    docs_df = table(rows, DOCUMENT_SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "simhash_near_dedup"):
        docs_df = stages[name](spark, docs_df, str(tmp_path))
    assert values(docs_df) == [rows[0], rows[2]]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, table, tmp_path
):
    rng = Random(22)
    duplicate_text = generate_text(rng, 30)
    long_text = generate_text(rng, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (5, long_text),
        (None, duplicate_text),
    ]
    extra_columns = [
        "lines_removed",
        "others",
        "toxicity",
        "words",
        "fingerprint",
        "size",
        "position",
    ]
    docs_df = table((row + (None,) * 3 for row in rows), DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns({name: F.lit(name) for name in extra_columns})
    folder = write_corpus(
        table, tmp_path, {}, [(3, 0), (3, 0), (5, None)], [(None, None)]
    )

    expected_ids = {
        "toxicity": [None, 1, 2, 3, 3, 4, 5],
        "line_dedup": [None, 1, 2, 3, 3, 5],
        "simhash_near_dedup": [None, 1, 3, 3, 5],
        "decontamination": [None, 1, 2, 3, 3, 4, 5],
    }
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        expected = [row for row in values(docs_df) if row[0] in expected_ids[name]]
        assert values(stage(spark, docs_df, folder)) == expected
    word_counts_df = (
        mix_stage(spark, docs_df, folder).groupBy("doc_id").agg(F.sum("words"))
    )
    assert values(word_counts_df) == [(3, 30), (4, 30), (5, 120_000)]


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.benchmark_contamination]
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, datasets, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, datasets["sample"]).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans)


def test_empty_corpus_produces_empty_mix(spark, table, tmp_path):
    assert (
        values(corpus_pipeline.run(spark, write_corpus(table, tmp_path, {}, [], [])))
        == []
    )
