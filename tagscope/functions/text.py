"""Text tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited only by spaces, tabs, line feeds, carriage returns and form feeds.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def words(text: Column | str) -> Column:
    """Split text on whitespace for word counts, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens for feature extraction."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse non-alphanumeric characters into single spaces, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
