"""SimHash fingerprints (Charikar, 2002) as a plain aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64

# The lowest bit of each 4-bit counter of a long, and as many votes as leave its sign bit clear.
_NIBBLE_LSB_MASK = 0x1111_1111_1111_1111
_VOTES_PER_ROW = 7

# The lowest bit of both 32-bit counters of a long, and a bit that no count reaches.
_HALF_WORD_LSB_MASK = 1 << 32 | 1
_FLAG_BIT = 30


def simhash(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key a ``fingerprint`` with the bits that are set in over half of its ``features``.

    These are an array of 64-bit hashes, and an empty one gives zero. Sixty-four sums per feature
    would be slow, so counters are packed into longs: sixteen to a long while a few features are
    added up, and then two. A key's features come from one row, and are summed before the shuffle.
    """
    starts = F.sequence(F.lit(0), F.size("features"), F.lit(_VOTES_PER_ROW))
    picked = rows.withColumn("start", F.explode(starts)).selectExpr(
        *key,
        f"least(size(features) - start, {_VOTES_PER_ROW}) AS votes",
        *(
            f"coalesce(get(features, start + {n}), 0) AS vote{n}"
            for n in range(_VOTES_PER_ROW)
        ),
    )

    def nibbles(shift: int) -> str:
        return " + ".join(
            f"((vote{n} >>> {shift}) & {_NIBBLE_LSB_MASK})"
            for n in range(_VOTES_PER_ROW)
        )

    packed = picked.selectExpr(
        *key, "votes", *(f"{nibbles(n)} AS nibbles{n}" for n in range(4))
    )
    lanes = range(FINGERPRINT_BITS // 2)
    sums = [
        f"sum((nibbles{n % 4} >>> {n - n % 4}) & {15 * _HALF_WORD_LSB_MASK}) AS lane{n}"
        for n in lanes
    ]
    # Raised by this much, a count carries into the flag bit exactly if it is over half the votes.
    sums.append(
        f"({(1 << _FLAG_BIT) - 1} - (sum(votes) >> 1)) * {_HALF_WORD_LSB_MASK} AS raise_by"
    )
    bits = [
        f"((((lane{n} + raise_by) >>> {_FLAG_BIT}) & {_HALF_WORD_LSB_MASK}) << {n})"
        for n in lanes
    ]
    counted = packed.groupBy(*key).agg(*map(F.expr, sums))
    return counted.select(*key, F.expr(" | ".join(bits)).alias("fingerprint"))
