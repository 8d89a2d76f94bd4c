"""Word count jobs for text files: a full recompute, or an incremental update as new files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators.words import count_words, lookup_word_counts
from tagscope.sources import storage
from tagscope.sources.incremental import IncrementalTable, load_new_files
from tagscope.sources.text_files import read_counts, read_lines, write_counts

WORD_COUNTS_SCHEMA = "word string, occurrences long"


def run(
    spark: SparkSession, input_path: str, word: str, counts_dir: str, count_path: str
) -> DataFrame:
    """Write all word counts, plus a single-line file with the count of ``word``. Returns the stored counts."""
    write_counts(count_words(read_lines(spark, input_path)), counts_dir)
    stored_counts = read_counts(spark, counts_dir)
    storage.write_small_file(
        spark,
        count_path,
        f"{lookup_word_counts(stored_counts, [word]).first().occurrences}\n",
    )
    return stored_counts


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def update_word_counts(lines: DataFrame, state_dir: str) -> DataFrame:
    """Add the word counts of files that have not been processed yet. Returns the stored totals."""
    counts_table = IncrementalTable(
        lines.sparkSession, f"{state_dir}/counts", WORD_COUNTS_SCHEMA, _sum_counts
    )
    load_new_files(lines, f"{state_dir}/counted_files", {counts_table: count_words})
    return counts_table.read()
