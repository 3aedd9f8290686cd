"""Distributed Bloom filters, stored as tables so they never have to fit on one machine.

These are split block filters (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): a key hashes to one block and sets one bit in each of the block's eight words.
Each block is a row, so filters are built with an aggregation and probed with a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import DATE, EVENT_KEY, LONG, schema

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]

# About 12 bits per key, for a false positive rate of 0.5%.
KEYS_PER_BLOCK = 44

BLOOM_FILTER = schema(
    dt=DATE, blocks=LONG, block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG)
)


def build_bloom_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of event keys for each day, sized by that day's row count."""
    sizes = events.groupBy("dt").agg(
        F.ceil(F.count("*") / KEYS_PER_BLOCK).alias("blocks")
    )
    return (
        _locate_in_daily_filters(events, sizes)
        .groupBy("dt", "blocks", "block")
        .agg(*block_words())
    )


def probe_bloom_filter(bloom_filter: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each distinct key with a ``maybe_stored`` flag; false means definitely absent."""
    sizes = bloom_filter.groupBy("dt").agg(F.max("blocks").alias("blocks"))
    hashed_keys = _locate_in_daily_filters(
        keys.select(*EVENT_KEY).dropna().distinct(), sizes
    )
    return hashed_keys.join(
        bloom_filter.drop("blocks"), ["dt", "block"], "left"
    ).select(*EVENT_KEY, F.coalesce(is_in_block(), F.lit(False)).alias("maybe_stored"))


def with_bloom_positions(
    df: DataFrame, key_columns: Sequence[str], num_blocks: Column
) -> DataFrame:
    """Add each key's ``block`` index and the ``bits`` hash that selects one bit per word."""
    # Fall back to the full hash when num_blocks is null, so those keys don't skew into one task.
    key_hash = F.xxhash64(*key_columns)
    block = F.coalesce(F.pmod(key_hash, num_blocks), key_hash)
    return df.withColumns({"block": block, "bits": F.xxhash64(key_hash)})


def block_words() -> list[Column]:
    """Return the aggregate expressions that build a block's words from its hashed keys."""
    return [F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)]


def is_in_block() -> Column:
    """Check whether all of a key's bits are set in the block it was joined to."""
    return F.least(
        *(
            F.col(word).bitwiseAND(_bit_mask(i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
    )


def _locate_in_daily_filters(events: DataFrame, sizes: DataFrame) -> DataFrame:
    # sizes has only one row per day, so it is safe to broadcast.
    keys_with_sizes = events.select(*EVENT_KEY).join(F.broadcast(sizes), "dt", "left")
    return with_bloom_positions(keys_with_sizes, EVENT_KEY, F.col("blocks"))


def _bit_mask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))")
