"""Utilities for processing Arrow data in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

# Use a plain alias, because a type statement would force executors to import this module.
Batches = Iterator[pa.RecordBatch]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield array slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text boundary offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


def repartition_by_key_index(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Partition keys in ``range(num_keys)`` round-robin, since hashing so few would cause skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(num_keys, num_partitions), F.col(key).cast("int"))


def streaming_cogroup(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    key: str,
    num_keys: int,
    process_group: Callable[[pa.Table, Batches], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Cogroup on a key in ``range(num_keys)``, requiring only one side to fit in memory.

    ``process_group`` is called once per key, with the key's ``buffered_df`` rows as a table and its
    ``streamed_df`` rows as an iterator of batches sorted by ``order``.
    """
    buffered_columns = buffered_df.columns
    streamed_columns = streamed_df.columns

    def process_partition(batches: Batches) -> Batches:
        for _, chunks in groupby(
            _runs(batches, key), lambda chunk: chunk[key][0].as_py()
        ):
            buffered_batches = []
            for chunk in chunks:
                buffered_batches.append(chunk.slice(0, chunk["visits"].false_count))
                if len(buffered_batches[-1]) < len(chunk):
                    break
            streamed_batches = chain([chunk.slice(len(buffered_batches[-1]))], chunks)
            yield from process_group(
                pa.Table.from_batches(buffered_batches).select(buffered_columns),
                (
                    batch.select(streamed_columns)
                    for batch in streamed_batches
                    if len(batch)
                ),
            )

    combined_df = buffered_df.withColumn("visits", F.lit(False)).unionByName(
        streamed_df.withColumn("visits", F.lit(True)), allowMissingColumns=True
    )
    sorted_df = repartition_by_key_index(
        combined_df, key, num_keys
    ).sortWithinPartitions(key, "visits", *order)
    return sorted_df.mapInArrow(process_partition, schema)


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Split batches at key boundaries so that each output batch has a single key."""
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
