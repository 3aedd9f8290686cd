"""Join helpers for looking up a batch of keys in a much larger table.

Each function takes ``batch_rows``, an upper bound on the batch's row count. Small batches
broadcast their keys and larger ones can broadcast a Bloom filter instead, so the table is filtered
during the scan. Batches too large for either require shuffling the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import bloom

# Each key is a few numeric columns, so the broadcast hash table stays below 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# The hash table of Bloom filter blocks for this many keys also stays below 100 MB.
MAX_FILTERED_KEYS = 40_000_000

# Prefiltering is only worth the broadcast above this ratio of table rows to batch rows.
MIN_TABLE_RATIO = 3


def matching(
    table: DataFrame, batch: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Return the table rows whose key is in the batch."""
    return table.join(_select_join_keys(batch, key, batch_rows), key, "left_semi")


def anti_join_batch(
    table: DataFrame, batch: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Return the table rows whose key is not in the batch."""
    return table.join(_select_join_keys(batch, key, batch_rows), key, "left_anti")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Return a superset of the :func:`matching` rows without shuffling the table."""
    if _is_broadcastable(batch_rows):
        return matching(table, batch, key, batch_rows)
    return filtered(table, batch, key, batch_rows)


def filtered(
    table: DataFrame, batch: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Prefilter the table with a Bloom filter, unless the batch exceeds ``MAX_FILTERED_KEYS``.

    Unlike :func:`prefilter_by_keys`, this avoids collecting even a small batch's keys on the driver.
    """
    if batch_rows > MAX_FILTERED_KEYS:
        return table
    num_blocks = F.lit(1 + batch_rows // bloom.KEYS_PER_BLOCK)
    bloom_filter = (
        bloom.with_bloom_positions(batch, key, num_blocks)
        .groupBy("block")
        .agg(*bloom.block_words())
    )
    probed = bloom.with_bloom_positions(table, key, num_blocks).join(
        F.broadcast(bloom_filter), "block"
    )
    return probed.filter(bloom.is_in_block()).select(*table.columns)


def should_prefilter(table: DataFrame, batch_rows: int) -> bool:
    """Return whether the table is large enough, relative to the batch, to be worth prefiltering.

    The count is cheap for Parquet, which stores row counts in its footers.
    """
    return table.count() > MIN_TABLE_RATIO * batch_rows


def prefilter_if_large(
    table: DataFrame, batch: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Apply :func:`prefilter_by_keys` to the table if :func:`should_prefilter` is true."""
    return (
        prefilter_by_keys(table, batch, key, batch_rows)
        if should_prefilter(table, batch_rows)
        else table
    )


def unseen(
    batch: DataFrame, table: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Return the batch rows whose key is not in the table. Assumes unique keys on both sides."""
    return batch.join(
        prefilter_if_large(table.select(*key), batch, key, batch_rows), key, "left_anti"
    )


def _select_join_keys(batch: DataFrame, key: list[str], batch_rows: int) -> DataFrame:
    keys = batch.select(*key)
    return F.broadcast(keys) if _is_broadcastable(batch_rows) else keys


def _is_broadcastable(batch_rows: int) -> bool:
    return batch_rows <= MAX_BROADCAST_KEYS
