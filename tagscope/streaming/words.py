"""Streaming word count over text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tagscope.jobs.word_count import WORD_COUNTS_SCHEMA
from tagscope.operators.words import count_words
from tagscope.sources.incremental import UpsertTable
from tagscope.streaming.job import StreamJob, upsert_changes


class WordCountStream(StreamJob):
    """Maintains running word counts across all ingested text files."""

    input_schemas = ("line_text string",)
    input_format = "text"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark, f"{folder}/counts", WORD_COUNTS_SCHEMA, ["word"]
        )

    def sink(self, lines: DataFrame) -> DataStreamWriter:
        return upsert_changes(count_words(lines), self.counts)

    def result(self) -> DataFrame:
        return self.counts.read()
