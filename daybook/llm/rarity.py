"""A global rarest-first ordering of word n-grams that each task can compute independently.

Frequencies are estimated from a sample and stored in hash tables of bounded size. An n-gram's rank
depends only on its words, so a poor estimate makes the ordering less useful, but it stays
consistent across texts.

The tables are sent to tasks as scalar subquery results, at one byte per slot. Literals would be
inlined in every query plan description, which the driver retains long after the query finishes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log2
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.steps import configured

# Number of most frequent words, and of most frequent bigrams, that get a frequency estimate.
MAX_COUNTED = 50_000

# Minimum hash table slots per estimate, so that rare n-grams seldom collide with frequent ones.
_SLOTS_PER_COUNT = 10

# Bigrams below this sample count are better estimated from their two word frequencies.
_MIN_BIGRAM_COUNT = 3

# Bit layout of an encoded n-gram, low to high: hash, word frequency levels, bigram frequency level.
_HASH_MASK = (1 << 36) - 1
_WORD_LEVEL_BIT = 40
_BIGRAM_LEVEL_BIT = 50

# XORing one hash with this mask before adding the other makes the sum depend on word order.
_FLIP_MASK = _HASH_MASK // 3

# Spark rejects subqueries in lambdas because they can't reference lambda variables. Ours are
# uncorrelated, so they are safe to allow.
_SUBQUERY_SETTINGS = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": True
}


@dataclass(frozen=True)
class FrequencySketch:
    """Hash tables of frequency levels (log-scaled counts) for ``words`` and bigrams (``pairs``)."""

    words: bytes
    pairs: bytes

    @classmethod
    def of(cls, sample: DataFrame) -> Self:
        """Build a sketch from a sample with one array of word ``hashes`` per text."""
        bigram_hashes = _map_bigrams(
            F.col("hashes"), lambda left, right: left.bitwiseXOR(right)
        )
        return cls(
            _build_frequency_levels(sample, F.col("hashes"), 1),
            _build_frequency_levels(sample, bigram_hashes, _MIN_BIGRAM_COUNT),
        )

    def with_grams(self, texts: DataFrame, ngram_size: int) -> DataFrame:
        """Add ``grams``: the unigrams or bigrams of ``hashes`` encoded as longs, rarest first.

        For bigrams, the first and last words are also paired with a boundary marker.
        """
        spark = texts.sparkSession

        def encode_unigram(word_hash: Column) -> Column:
            level = _lookup_frequency_level(
                spark, self.words, word_hash, _WORD_LEVEL_BIT
            )
            return level.bitwiseOR(word_hash.bitwiseAND(_HASH_MASK))

        def encode_bigram(left: Column, right: Column) -> Column:
            level = _lookup_frequency_level(
                spark, self.pairs, left.bitwiseXOR(right), _BIGRAM_LEVEL_BIT
            )
            # Spark sorts an array much faster when its elements are non-nullable.
            return F.coalesce(
                level.bitwiseOR(left.bitwiseXOR(_FLIP_MASK) + right), F.lit(0)
            )

        with configured(spark, _SUBQUERY_SETTINGS):
            texts = texts.withColumn("grams", F.transform("hashes", encode_unigram))
            ngrams = (
                F.col("grams")
                if ngram_size == 1
                else _map_bigrams(F.col("grams"), encode_bigram)
            )
            return texts.withColumn("grams", F.sort_array(ngrams))


def _map_bigrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    padding = F.array(F.lit(0).cast("long"))
    return F.zip_with(F.concat(padding, words), F.concat(words, padding), combine)


def _build_frequency_levels(sample: DataFrame, hashes: Column, min_count: int) -> bytes:
    """Build a frequency table with two levels per doubling in count. Level 0 means no estimate."""
    counts = sample.select(F.explode(hashes).alias("hash")).groupBy("hash").count()
    most_common = counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "hash"
    )
    most_common = most_common.limit(MAX_COUNTED).toArrow().to_pydict()
    levels = bytearray(1 << (_SLOTS_PER_COUNT * len(most_common["hash"])).bit_length())
    for ngram_hash, count in zip(
        most_common["hash"], most_common["count"], strict=True
    ):
        slot = ngram_hash % len(levels)
        levels[slot] = levels[slot] or 4 + round(
            2 * log2(count / most_common["count"][-1])
        )
    return bytes(levels)


def _lookup_frequency_level(
    spark: SparkSession, levels: bytes, ngram_hash: Column, bit_offset: int
) -> Column:
    levels_table = pa.table({"levels": pa.array([list(levels)], pa.list_(pa.int8()))})
    levels_subquery = spark.createDataFrame(levels_table).scalar()
    return F.shiftleft(
        levels_subquery[ngram_hash.bitwiseAND(len(levels) - 1)].cast("long"), bit_offset
    )
