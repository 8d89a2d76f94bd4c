"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a sequence of anything but ASCII whitespace, consistent with Python's ``bytes.split``.
WORD_PATTERN = r"\S+"


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division of a non-negative integer."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, which must be excluded from training. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0
