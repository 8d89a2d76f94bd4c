"""Word count queries over the text corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagscope.jobs import word_count as count_job
from tagscope.operators import sketches, words
from tagscope.operators.balance import repartition_small_scan
from tagscope.sources import text_files
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path

# Two place names, case and punctuation variants that must be counted separately,
# and two words that must not be parsed as a null or a number.
WATCHED_WORDS = ("Innsmouth", "Quellmarrow", "quellmarrow", "Quellmarrow,", "NA", "042")


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "corpus_lines"))


def _write_count_files(spark: SparkSession, data_dir: str) -> str:
    counts_dir = new_scratch_path(spark, "word-counts")
    text_files.write_counts(word_count(spark, data_dir), counts_dir)
    return counts_dir


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, directly from the corpus table."""
    return words.count_words(_read_corpus(spark, data_dir))


def word_count_job(
    spark: SparkSession, data_dir: str, word: str = "Quellmarrow"
) -> DataFrame:
    """Export the corpus as text files, count their words, and write both the full counts and the count of ``word``."""
    scratch_dir = new_scratch_path(spark, "word-count")
    text_files.write_lines(_read_corpus(spark, data_dir), f"{scratch_dir}/corpus")
    return count_job.run(
        spark,
        f"{scratch_dir}/corpus",
        word,
        f"{scratch_dir}/counts",
        f"{scratch_dir}/count.txt",
    )


def word_lookup(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = WATCHED_WORDS
) -> DataFrame:
    """Write the word counts, then look up the ``wanted`` words in the output files by exact match."""
    return words.lookup_word_counts(
        text_files.read_counts(spark, _write_count_files(spark, data_dir)), wanted
    )


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts sorted by word in byte order, and read them back with a global row number across files."""
    lines = text_files.read_numbered_lines(
        spark, _write_count_files(spark, data_dir)
    ).drop("file_path")
    return text_files.parse_counts(lines).withColumnRenamed("line_no", "word_no")


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return words.top_words_per_file(_read_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the corpus, using bounded memory."""
    return sketches.find_frequent_words(_read_corpus(spark, data_dir))
