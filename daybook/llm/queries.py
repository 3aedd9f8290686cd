"""Queries that run each corpus operator on a full table: ``(spark, data_dir) -> DataFrame``.

Where all or part of a result can be expressed in SQL, a ``*_SQL`` constant holds the equivalent
DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import corpus
from daybook.llm.decontamination import flag_contaminated
from daybook.llm.language import identify_languages
from daybook.llm.line_dedup import dedup_lines
from daybook.llm.lm_scoring import score_texts
from daybook.llm.mixing import assign_cyclic_weights, plan_mix
from daybook.llm.near_dedup import find_near_duplicate_groups
from daybook.llm.neighbors import find_nearest_neighbors
from daybook.llm.pseudonyms import pseudonymize
from daybook.llm.sampling import in_fold
from daybook.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from daybook.llm.warc import read_warc, write_warc
from daybook.sources.scratch import create_scratch_dir

SECRET_CONFIG_KEY = "spark.daybook.pseudonym.secret"

# For demos only: this secret is public, so anyone can reverse pseudonyms generated with it.
DEMO_SECRET = "not a secret"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of lines in an earlier document."""
    return dedup_lines(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic spans."""
    docs = corpus.read(spark, data_dir, "documents")
    model = corpus.train_toxicity_model(docs, corpus.read(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    docs = corpus.read(spark, data_dir, "documents")
    mix = plan_mix(docs, assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = corpus.read(spark, data_dir, "documents")
    return identify_languages(docs, corpus.train_language_model(docs)).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret set under ``SECRET_CONFIG_KEY``."""
    docs = corpus.read(spark, data_dir, "documents")
    pseudonymized = pseudonymize(docs, spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET))
    return pseudonymized.select(
        "doc_id", "text", F.size("pii_spans").alias("pii_count"), "pii_spans"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = corpus.read(spark, data_dir, "documents")
    return flag_contaminated(docs, corpus.read(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a scratch directory and read back the record metadata."""
    warc_dir = create_scratch_dir(spark, "warc")
    write_warc(corpus.read(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 80% of the corpus."""
    docs = corpus.read(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 5)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return score_texts(docs).select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


UNIGRAM_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), 'END')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
