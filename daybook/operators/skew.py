"""Mitigate data skew by salting hot keys so that their rows are spread across tasks."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 256
MAX_PARTS = 65_536

# Salt only this many of the most frequent keys, to bound the broadcast size. Any key beyond the
# limit has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, each with its number of salt buckets (``parts``)."""

    key: list[str]
    parts: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, key: list[str], skew_threshold: float = 0) -> Self:
        """Find hot keys by row ``count``. Keys with up to ``skew_threshold`` rows are not split."""
        is_hot = F.col("count") > max(PART_ROWS, skew_threshold)
        candidates = counts.filter(is_hot).orderBy(F.desc("count"), *key)
        num_buckets = F.least(F.ceil(F.col("count") / PART_ROWS), F.lit(MAX_PARTS))
        hot_keys = candidates.limit(MAX_HOT_KEYS).select(
            *key, num_buckets.alias("parts")
        )
        return cls(
            key,
            counts.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema),
        )

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``parts``, the salt bucket count of each row's key, which is 1 unless it is hot."""
        return df.join(F.broadcast(self.parts), self.key, "left").fillna({"parts": 1})

    def scatter(self, df: DataFrame, by: str) -> DataFrame:
        """Add a ``salt`` that assigns each row to one of its key's buckets by hashing column ``by``.

        The hash includes the key, so values that collide under one key spread out under another.
        """
        salt = F.pmod(F.xxhash64(*self.key, by), F.col("parts"))
        return self.with_parts(df).withColumn("salt", salt).drop("parts")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        salts = F.sequence(F.lit(0), F.col("parts") - 1)
        return self.with_parts(df).withColumn("salt", F.explode(salts)).drop("parts")

    def join(self, skewed: DataFrame, other: DataFrame, by: str) -> DataFrame:
        """Perform a salted inner join on the key, spreading the hot keys of ``skewed`` over tasks."""
        return (
            self.scatter(skewed, by)
            .join(self.replicate(other), [*self.key, "salt"])
            .drop("salt")
        )
