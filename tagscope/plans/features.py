"""Queries that build training tables and TF-IDF features for tags and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import pairs, split, tfidf
from tagscope.operators.balance import number_duplicates, repartition_small_scan
from tagscope.session import limit_arrow_batches
from tagscope.sources.models import load_tag_model, save_vocabulary
from tagscope.sources.tables import read_ratings_and_tags, read_table, overwrite_table
from tagscope.sources.workspace import materialize, new_scratch_path


def _read_non_null_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags").filter(F.col("tag").isNotNull())


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, which joins each tag to the same user's rating of that movie."""
    numbered_df = number_duplicates(
        pairs.labelled_pairs(*read_ratings_and_tags(spark, data_dir))
    )
    training_df = numbered_df.withColumn("copy_no", F.col("copy_no").cast("int"))
    return overwrite_table(training_df, new_scratch_path(spark, "training-pairs"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled pairs 80/20, deterministically and with exact split sizes."""
    split_df = split.train_test_split(
        pairs.labelled_pairs(*read_ratings_and_tags(spark, data_dir))
    )
    return split_df.withColumn("copy_no", F.col("copy_no").cast("int"))


def tag_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each distinct tag."""
    return tfidf.count_terms(
        _read_non_null_tags(spark, data_dir).select("tag").distinct(),
        "tag",
        ["tag"],
        one_text_each=True,
    )


def tag_vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a size-limited vocabulary on the labelled pairs and save it with its term counts and IDF."""
    texts_df = materialize(
        pairs.build_labelled_texts(*read_ratings_and_tags(spark, data_dir))
    )
    fit = tfidf.fit_vocabulary_with_counts(texts_df, "tag", "pairs")
    path = new_scratch_path(spark, "vocabulary")
    save_vocabulary(
        spark, fit.vocabulary, path, occurrences=fit.occurrences, doc_freq=fit.doc_freq
    )
    return spark.read.parquet(path).select(
        "term", "term_index", "occurrences", "doc_freq", "idf"
    )


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on all tag rows and return the term weights for each distinct tag."""
    tag_counts_df = materialize(
        _read_non_null_tags(spark, data_dir).groupBy("tag").count()
    )
    vocabulary = tfidf.fit_vocabulary(tag_counts_df, "tag", "count")
    return tfidf.tfidf_transform(tag_counts_df, "tag", vocabulary, ["tag"]).drop(
        "occurrences"
    )


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the long documents and return the term weights for each document."""
    limit_arrow_batches(spark)
    documents_df = repartition_small_scan(
        read_table(spark, data_dir, "documents").filter(F.col("text").isNotNull())
    )
    return tfidf.tfidf_transform(
        documents_df, "text", tfidf.fit_vocabulary(documents_df, "text"), ["doc_id"]
    )


def tag_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sparse vector per tag row using the saved vocabulary, and return each distinct tag's entries.

    An empty vector is returned as index -1 with weight 0.
    """
    vectors_df = tfidf.with_sparse_vectors(
        _read_non_null_tags(spark, data_dir),
        "tag",
        load_tag_model(spark, data_dir).vocabulary,
    )
    stored_df = overwrite_table(vectors_df, new_scratch_path(spark, "tag-vectors"))
    entries = F.inline_outer(F.arrays_zip("features.indices", "features.values")).alias(
        "term_index", "weight"
    )
    return (
        stored_df.select("tag", entries)
        .fillna({"term_index": -1, "weight": 0.0})
        .distinct()
    )


def movie_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF score in each movie's tags."""
    return tfidf.get_top_terms(
        repartition_small_scan(_read_non_null_tags(spark, data_dir)), "tag", "movie_id"
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved vocabulary's coverage of each year's tags."""
    return tfidf.vocabulary_drift(
        _read_non_null_tags(spark, data_dir), load_tag_model(spark, data_dir).vocabulary
    )
