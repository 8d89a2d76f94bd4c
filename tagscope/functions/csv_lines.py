"""Strict validation and parsing of individual CSV lines.

Spark's CSV reader parses malformed lines on a best-effort basis, but ingestion must reject them.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagscope.functions.text import matches_fully

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers prevent a regex stack overflow on very long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Placeholders that exporters commonly write for missing values.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def strip_carriage_return(line: Column | str) -> Column:
    """The line without the carriage return of a Windows line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Returns null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(matches_fully(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"), fields)


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a well-formed field and unescape doubled quotes."""
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def null_if_missing(
    value: Column, missing_tokens: Collection[str] = MISSING_TOKENS
) -> Column:
    """Replace empty strings and exact matches of ``missing_tokens`` with null."""
    return F.when(~value.isin("", *missing_tokens), value)
