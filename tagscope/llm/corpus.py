"""Shared helpers for the corpus operators: table schemas, row keys and labelled sampling."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tagscope.operators.balance import broadcast_table_if_small
from tagscope.session import limit_arrow_batches as limit_arrow_batches
from tagscope.sources.tables import table_path
from tagscope.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def row_key() -> Column:
    """Return a composite key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join on ``row_key`` against the materialized ``keys``, preserving all columns."""
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_table_if_small(keys.select("key")), "key", how
    ).select("row.*")


def apply_text_udf(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply a function to the UTF-8 bytes of each ``text``, in Arrow batches. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return apply_batch(F.col("text").cast("binary"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, features: Column, max_documents: int
) -> pa.Table:
    """Collect ``features`` and the ``good`` label for up to ``max_documents`` documents, deterministically shuffled.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Null labels, ids with conflicting labels and ids
    without a matching document are excluded. Rows are deduplicated by ``row_key``.
    """
    consistent_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where(F.col("lowest") == F.col("highest"))
        .select("doc_id", (F.col("lowest") == 1).alias("good"))
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.select(row_key(), "good", features.alias("features"))
    )
    sample = (
        examples.dropDuplicates(["key"]).orderBy(F.xxhash64("key")).limit(max_documents)
    )
    return sample.select("features", "good").toArrow()
