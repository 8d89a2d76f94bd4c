"""Batch inference and evaluation queries for the saved tag-to-rating model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.times import utc_year
from tagscope.operators import scoring
from tagscope.operators.pairs import (
    PAIR_KEY,
    get_first_pairs,
    build_labelled_texts,
    rating_tag_pairs,
)
from tagscope.sources.models import TAG_MODEL_INTERCEPT, load_tag_model
from tagscope.sources.tables import read_ratings_and_tags, read_table, overwrite_table
from tagscope.sources.workspace import new_scratch_path


def predict_tag_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rating-tag pair with its predicted and actual rating."""
    pairs = rating_tag_pairs(*read_ratings_and_tags(spark, data_dir)).select(
        *PAIR_KEY, "tag", "rating"
    )
    scored = pairs.withColumn(
        "prediction", load_tag_model(spark, data_dir).predict("tag")
    )
    return overwrite_table(scored, new_scratch_path(spark, "scored-pairs"))


def predict_rating_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model as the SQL function ``predict_rating``, and apply it to all tags."""
    load_tag_model(spark, data_dir).register(spark, "predict_rating")
    return read_table(spark, data_dir, "movie_tags").withColumn(
        "prediction", F.expr("predict_rating(tag)")
    )


def predict_rating_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all tags by joining to the model table, which supports large models and needs no Python workers."""
    tags = read_table(spark, data_dir, "movie_tags")
    terms = read_table(spark, data_dir, "tag_model")
    return scoring.predict_by_join(tags, "tag", terms, TAG_MODEL_INTERCEPT)


def scored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rating-tag pairs with predictions. The limit is applied before scoring."""
    first_pairs = get_first_pairs(*read_ratings_and_tags(spark, data_dir))
    return first_pairs.withColumn(
        "prediction", load_tag_model(spark, data_dir).predict("tag")
    )


def model_error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error with a constant baseline, per tag year and overall."""
    labelled_texts = build_labelled_texts(
        *read_ratings_and_tags(spark, data_dir), [utc_year("tagged_at").alias("year")]
    )
    return scoring.compute_errors_by_year(
        labelled_texts, load_tag_model(spark, data_dir)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star prediction bucket, including out-of-range predictions."""
    return scoring.compute_calibration(
        build_labelled_texts(*read_ratings_and_tags(spark, data_dir)),
        load_tag_model(spark, data_dir),
    )
