"""Exact word counts over lines of text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import zero_if_null
from tagscope.functions.text import words
from tagscope.operators.ranking import top_n_per_group


def explode_words(
    lines: DataFrame, by: Sequence[str] = (), text: str = "line_text"
) -> DataFrame:
    """Return one row per ``word`` occurrence."""
    return lines.select(*by, F.explode(words(text)).alias("word"))


def count_words(
    lines: DataFrame, by: Sequence[str] = (), text: str = "line_text"
) -> DataFrame:
    """Count each word's ``occurrences`` in a batch or streaming DataFrame, using map-side aggregation."""
    return (
        explode_words(lines, by, text)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def lookup_word_counts(counts_df: DataFrame, query_words: Sequence[str]) -> DataFrame:
    """Look up the count of each query word by exact match, returning 0 for words that do not occur."""
    query_words = list(dict.fromkeys(query_words))
    matched_df = (
        counts_df.filter(F.col("word").isin(query_words))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("count"))
    )
    count_map_df = matched_df.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("found")
    )
    return count_map_df.select(
        "found", F.explode(F.lit(query_words).cast("array<string>")).alias("word")
    ).select(
        "word", zero_if_null(F.try_element_at("found", "word")).alias("occurrences")
    )


def top_words_per_file(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return each file's most frequent words, with the file's total and distinct word counts."""
    counts_df = count_words(lines, ["file_path"])
    top_words_df = top_n_per_group(
        counts_df, ["file_path"], [F.desc("occurrences"), "word"], limit, "place"
    )
    file_stats_df = counts_df.groupBy("file_path").agg(
        F.sum("occurrences").alias("file_words"), F.count("*").alias("file_vocabulary")
    )
    return top_words_df.select("file_path", "place", "word", "occurrences").join(
        file_stats_df, "file_path"
    )
