"""Read corpus tables, each stored as ``<table>.parquet``, and train models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.language import LanguageModel, train_language_classifier
from daybook.llm.sampling import in_fold
from daybook.llm.toxicity import ToxicityModel, train_toxicity_classifier
from daybook.sources.dataset import table_path

# Weights assigned to sources in turn, ordered by source name.
SOURCE_WEIGHTS = (5, 2, 1)

# Maximum number of labels per class from which a classifier's training sample is drawn.
MAX_LABELS_PER_CLASS = 10_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from classifier training."""
    return in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents outside the holdout set.

    The labels are capped per class first so they can be broadcast, which avoids shuffling text.
    """
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("toxic").alias("label")
    )
    train_labels = train_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    by_class = (
        train_labels.filter(F.col("label") == n).orderBy(F.xxhash64("doc_id"))
        for n in (0, 1)
    )
    non_toxic, toxic = (df.limit(MAX_LABELS_PER_CLASS) for df in by_class)
    sampled_labels = docs.sparkSession.createDataFrame(non_toxic.union(toxic).toArrow())
    return train_toxicity_classifier(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on documents outside the holdout set, labelled by ``lang``."""
    return train_language_classifier(
        docs.filter(~is_held_out()).select("text", F.col("lang").alias("label"))
    )
