"""Parsing of delivered CSV files, given as rows of ``file_path``, ``line_no`` and ``line_text``.

Each line is validated independently. A large file can therefore be split across any number of
tasks, and an unclosed quote corrupts only its own line.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.csv_lines import (
    FIELD_PATTERN,
    MISSING_TOKENS,
    null_if_missing,
    split_fields,
    unquote,
    strip_carriage_return,
)
from tagscope.functions.stats import zero_if_null
from tagscope.functions.text import matches_fully

# Up to 18 digits always fit in a 64-bit integer.
INTEGER_PATTERN = "[0-9]{1,18}"
# Matches 0.5 to 5.0 in steps of 0.5, with any number of leading and trailing zeros.
RATING_PATTERN = r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)"

RATING_LINE_PATTERN = (
    rf"{INTEGER_PATTERN},{INTEGER_PATTERN},{RATING_PATTERN},{INTEGER_PATTERN}\r?"
)
TAG_LINE_PATTERN = (
    rf"{INTEGER_PATTERN},{INTEGER_PATTERN},({FIELD_PATTERN}),{INTEGER_PATTERN}\r?"
)

# Ordered from narrowest to widest: each type accepts all values of the preceding ones.
_WIDENING_TYPES = ["bigint", "double", "string"]


def filter_by_file_name(lines: DataFrame, file_name: str) -> DataFrame:
    return lines.filter(F.col("file_path").endswith(f"/{file_name}"))


def _skip_header(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 1)


def _parse_valid_lines(
    lines: DataFrame, pattern: str, value_expr: Column, timestamp_col: str
) -> DataFrame:
    line = F.col("line_text")
    return (
        _skip_header(lines)
        .filter(matches_fully(line, pattern))
        .select(
            "file_path",
            "line_no",
            F.substring_index(line, ",", 1).try_cast("long").alias("user_id"),
            F.split_part(line, F.lit(","), F.lit(2)).try_cast("long").alias("movie_id"),
            value_expr,
            F.rtrim(F.substring_index(line, ",", -1), F.lit("\r"))
            .try_cast("long")
            .alias(timestamp_col),
        )
    )


def _get_rejected_lines(lines: DataFrame, pattern: str, reason: Column) -> DataFrame:
    return (
        _skip_header(lines)
        .filter(~matches_fully(F.col("line_text"), pattern))
        .withColumn("reason", reason)
    )


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of ratings files into typed columns, keeping the file path and line number."""
    rating = F.split_part("line_text", F.lit(","), F.lit(3)).try_cast("double")
    return _parse_valid_lines(
        lines, RATING_LINE_PATTERN, rating.alias("rating"), "rated_at"
    )


def rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return the invalid data lines of ratings files, each with the first rejection ``reason`` that applies."""
    record = strip_carriage_return("line_text")
    reason = (
        F.when(record == "", "blank")
        .when(F.regexp_count(record, F.lit(",")) != 3, "field_count")
        .when(
            ~matches_fully(
                record, f"{INTEGER_PATTERN},{INTEGER_PATTERN},[^,]*+,{INTEGER_PATTERN}"
            ),
            "bad_integer",
        )
        .otherwise("bad_rating")
    )
    return _get_rejected_lines(lines, RATING_LINE_PATTERN, reason)


def accepted_tags(
    lines: DataFrame, missing_tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Parse the valid lines of tags files into typed columns, keeping the file path and line number."""
    tag = null_if_missing(
        unquote(F.regexp_extract("line_text", TAG_LINE_PATTERN, 1)), missing_tokens
    )
    return _parse_valid_lines(lines, TAG_LINE_PATTERN, tag.alias("tag"), "tagged_at")


def rejected_tags(lines: DataFrame) -> DataFrame:
    """Return the invalid data lines of tags files."""
    return _get_rejected_lines(lines, TAG_LINE_PATTERN, F.lit("malformed"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each file's columns, and count their non-empty and empty values.

    Values are aggregated by file, field count and column position before the join with the header,
    which keeps only the lines that have as many fields as the header.
    """
    column_key = ["file_path", "width", "position"]

    def explode_fields(df: DataFrame, fields: Column, output_col: str) -> DataFrame:
        split_lines = df.select("file_path", fields.alias("fields"))
        return split_lines.select(
            "file_path",
            F.size("fields").alias("width"),
            F.posexplode_outer("fields").alias("position", output_col),
        )

    header = F.regexp_replace(strip_carriage_return("line_text"), r"\A\x{FEFF}", "")
    header_fields = explode_fields(
        lines.filter(F.col("line_no") == 1), F.split(header, ","), "column_name"
    )
    records = _skip_header(lines).withColumn(
        "record", strip_carriage_return("line_text")
    )
    value = F.col("value")
    type_index = (
        F.when(value.isin("", '""'), F.lit(None))
        .when(
            matches_fully(value, f'"?-?{INTEGER_PATTERN}"?'),
            _WIDENING_TYPES.index("bigint"),
        )
        .when(
            matches_fully(value, rf'"?-?{INTEGER_PATTERN}\.[0-9]+"?'),
            _WIDENING_TYPES.index("double"),
        )
        .otherwise(_WIDENING_TYPES.index("string"))
    )
    column_stats = (
        explode_fields(records, split_fields(F.col("record")), "value")
        .withColumn("kind", type_index)
        .groupBy(*column_key)
        .agg(
            F.count("*").alias("values"),
            F.count("kind").alias("filled"),
            F.max("kind").alias("widest"),
        )
    )
    non_empty_count = zero_if_null("filled")
    inferred_type = F.coalesce(F.get(F.lit(_WIDENING_TYPES), "widest"), F.lit("string"))
    return header_fields.join(column_stats, column_key, "left").select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        non_empty_count.alias("filled_values"),
        (zero_if_null("values") - non_empty_count).alias("empty_values"),
        inferred_type.alias("inferred_type"),
    )
