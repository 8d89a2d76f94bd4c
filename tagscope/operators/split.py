"""Deterministic hash-based splits that depend only on the seed and row values, not on order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.operators.balance import number_duplicates
from tagscope.sources.workspace import materialize

# Hex digits resolved per step of the threshold search; each step collects at most 4,096 counts.
DIGITS_PER_STEP = 3
_HASH_HEX_DIGITS = 32
_HASH_UPPER_BOUND = "g"


def seeded_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed 128-bit hash of the seed and column values as a hex string."""
    return F.md5(F.to_json(F.struct(F.lit(seed).alias("_seed"), *columns)))


def _count_by_prefix(
    hashed_df: DataFrame, prefix: str, num_digits: int
) -> list[tuple[str, int]]:
    extended_prefix = F.left("_ticket", F.lit(len(prefix) + num_digits)).alias("prefix")
    counts = (
        hashed_df.filter(F.col("_ticket").startswith(prefix))
        .groupBy(extended_prefix)
        .count()
        .toArrow()
    )
    return sorted(zip(counts["prefix"].to_pylist(), counts["count"].to_pylist()))


def _find_hash_threshold(
    hashed_df: DataFrame, fraction: Fraction, digits_per_step: int
) -> str:
    """Return a threshold string with exactly ``ceil(fraction * n)`` of the distinct hashes below it.

    Uses radix selection: count hashes by prefix, find the bucket containing the threshold, and
    repeat within that bucket. A trillion rows need four counting passes and no sort.
    """
    counts = _count_by_prefix(hashed_df, "", digits_per_step)
    remaining = math.ceil(fraction * sum(count for _, count in counts))
    while True:
        for prefix, count in counts:
            if remaining < count:
                break
            remaining -= count
        else:
            return _HASH_UPPER_BOUND
        if remaining == 0 or len(prefix) == _HASH_HEX_DIGITS:
            return prefix
        counts = _count_by_prefix(hashed_df, prefix, digits_per_step)


def train_test_split(
    df: DataFrame,
    test_share: float = 0.2,
    seed: int = 42,
    digits_per_step: int = DIGITS_PER_STEP,
) -> DataFrame:
    """Add ``copy_no`` and ``split_name``, assigning exactly ``ceil(test_share * n)`` rows to ``test``.

    Every row, including each duplicate, gets its own seeded hash. The lowest hashes form the test set.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    numbered_df = number_duplicates(df)
    hashed_df = materialize(
        numbered_df.withColumn("_ticket", seeded_hash(numbered_df.columns, seed))
    )
    threshold = _find_hash_threshold(
        hashed_df, Fraction(str(test_share)), digits_per_step
    )
    split_name = F.when(F.col("_ticket") < threshold, "test").otherwise("train")
    return hashed_df.withColumn("split_name", split_name).drop("_ticket")
