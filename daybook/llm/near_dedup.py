"""Near-duplicate document detection using SimHash over word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms
a single shingle. Null or blank text gets fingerprint zero, which is matched like any other
fingerprint. Duplicate rows count as one document, and rows with a null id are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.simhash import simhash
from daybook.llm.steps import stored, materialize_components
from daybook.llm.text import ascii_lower, split_on_whitespace
from daybook.llm.trie_join import find_spanning_edges
from daybook.operators.lookup import anti_join_batch
from daybook.operators.skew import HotKeys


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute a SimHash ``fingerprint`` per ``doc_id`` from the XXH64 hashes of its shingles."""
    words = F.col("words")
    shingle_hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))),
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice(words, start, shingle_words))
        ),
    )
    features = F.when(F.size(words) > 0, shingle_hashes).otherwise(F.array())
    tokenized = docs.select(
        "doc_id", split_on_whitespace(ascii_lower(F.col("text"))).alias("words")
    )
    return simhash(
        tokenized.dropna(subset="doc_id").withColumn("features", features), ["doc_id"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_bits`` are connected, and ``component_id`` is the
    lowest id in the connected component. Identical fingerprints are collapsed to one row before
    the join. Texts are never truncated, other columns are ignored, and empty input gives empty
    output.
    """
    doc_fingerprints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("count")
    )
    distinct_fingerprints = stored(distinct_fingerprints, "distinct-fingerprints")
    parents = materialize_components(
        find_spanning_edges(distinct_fingerprints, max_bits)
    )
    components = distinct_fingerprints.join(parents, "node", "left").select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    joined = HotKeys.of(distinct_fingerprints, ["fingerprint"]).join(
        doc_fingerprints, components, by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each group and preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_bits)
    duplicate_ids = stored(
        groups.filter("doc_id != component_id").select("doc_id"), "copies"
    )
    return anti_join_batch(docs, duplicate_ids, ["doc_id"], duplicate_ids.count())
