"""Pipeline that turns raw documents into a shuffled training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the auxiliary tables. All stages but the last return
the ``documents`` columns plus any extra columns in ``docs``, regardless of their names.

In every stage, texts are processed without truncation, empty input yields empty output, and
duplicate rows are kept or dropped together as one document. Deduplication keeps the lowest id.
Null and empty texts pass every filter except near-dedup, which treats them as duplicates of each
other, and contribute nothing to the mix. Rows with a null id can only be filtered out as toxic,
and are excluded from the mix. A null source is treated as a source of its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import corpus
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.line_dedup import dedup_lines
from daybook.llm.mixing import assign_cyclic_weights, plan_mix
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.steps import stored
from daybook.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags."""
    return drop_toxic(
        docs, corpus.train_toxicity_model(docs, corpus.read(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that are left with only whitespace as a result."""
    other_cols = F.struct(*docs.drop("doc_id", "text").columns).alias("others")
    deduped_df = dedup_lines(docs.select("doc_id", "text", other_cols))
    is_unchanged = F.col("lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    filtered_df = filtered_df.withColumn(
        "others", F.col("others").withField("n_chars", n_chars)
    )
    return filtered_df.select("doc_id", "text", "others.*").select(docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document chunks in shard order."""
    return plan_mix(docs, assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)).texts(
        docs
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
