"""Document sampling for model training."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.frames import create_small_df
from daybook.llm.batches import Batches
from daybook.llm.steps import stored
from daybook.schemas import LONG, schema

MAX_LABELS = 1000


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes into ``fold``. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    examples: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated (``text``, ``label``) examples, up to ``max_docs`` and ``max_bytes``.

    The sample is balanced across labels as far as the data allows, and depends only on the content
    of the examples. Duplicates count once, and examples with a null text or label are dropped.
    """
    keyed = examples.select(
        "text", "label", F.xxhash64("text", "label").alias("key")
    ).dropna()
    sizes = keyed.select("key", "label", F.octet_length("text").alias("bytes"))
    sizes = stored(sizes.distinct(), "examples")
    label_counts = sizes.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")

    spark = examples.sparkSession
    sort_key = F.pmod("key", F.lit(1 << 40)).cast("double") * F.col("count")
    candidates = sizes.join(
        F.broadcast(spark.createDataFrame(label_counts)), "label"
    ).orderBy(sort_key, "key")
    selected, remaining_bytes = [], max_bytes
    for key, size in candidates.select("key", "bytes").take(max_docs):
        if size <= remaining_bytes:
            selected.append({"key": key})
            remaining_bytes -= size
    selected_keys = F.broadcast(create_small_df(spark, selected, schema(key=LONG)))
    return keyed.join(selected_keys, "key").select("text", "label").distinct()


def fit_on_executor[T](sample: DataFrame, fit: Callable[[pa.Array, pa.Array], T]) -> T:
    """Run ``fit`` on an executor with the sorted texts and labels of a bounded sample.

    Only the result is collected to the driver. It must consist of arrays and plain values.
    """
    arrow_schema = to_arrow_schema(sample.schema)

    def fit_batches(batches: Batches) -> T:
        table = pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )
        table = table.sort_by([("text", "ascending"), ("label", "ascending")])
        return fit(table["text"].combine_chunks(), table["label"].combine_chunks())

    def fit_and_serialize(batches: Batches) -> Batches:
        yield pa.record_batch({"fitted": [pickle.dumps(fit_batches(batches))]})

    results = (
        sample.repartition(1).mapInArrow(fit_and_serialize, "fitted binary").collect()
    )
    # Spark launches no task for a sample it knows is empty, so fit on the driver in that case.
    return pickle.loads(results[0].fitted) if results else fit_batches(iter(()))
