"""Queries that replay full tables through each streaming job, with restarts, and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.sources.models import load_tag_model
from tagscope.sources.tables import read_ratings_and_tags, read_table
from tagscope.sources.text_files import BYTE_ORDER_MARK
from tagscope.sources.workspace import new_scratch_path
from tagscope.streaming.evaluation import EvalScoresStream, LatestResultsStream
from tagscope.streaming.models import ModelRefreshStream, TagScoringStream
from tagscope.streaming.ratings import (
    CurrentRatingsStream,
    DailyRatingsStream,
    RatingsReportStream,
    TagLagStream,
)
from tagscope.streaming.replay import replay
from tagscope.streaming.words import WordCountStream


def stream_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report's rating metrics incrementally as ratings arrive."""
    job = RatingsReportStream(spark, new_scratch_path(spark, "report-stream"))
    return replay(job, read_table(spark, data_dir, "movie_ratings"))


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rating counts and means, updating them for late-arriving ratings."""
    job = DailyRatingsStream(spark, new_scratch_path(spark, "daily-stream"))
    return replay(job, read_table(spark, data_dir, "movie_ratings"))


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest rating per user and movie, handling duplicates, updates and late-arriving rows."""
    job = CurrentRatingsStream(spark, new_scratch_path(spark, "current-stream"))
    return replay(job, read_table(spark, data_dir, "movie_ratings"))


def stream_rating_tag_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating-to-tag lag by joining the tag and rating streams."""
    job = TagLagStream(spark, new_scratch_path(spark, "lag-stream"))
    return replay(job, *read_ratings_and_tags(spark, data_dir))


def stream_tag_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each tag as it arrives."""
    job = TagScoringStream(
        spark,
        new_scratch_path(spark, "scoring-stream"),
        load_tag_model(spark, data_dir),
    )
    return replay(job, read_table(spark, data_dir, "movie_tags"))


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model after each micro-batch of tags and return its predictions."""
    ratings, tags = read_ratings_and_tags(spark, data_dir)
    vocabulary = load_tag_model(spark, data_dir).vocabulary
    return replay(
        ModelRefreshStream(
            spark, new_scratch_path(spark, "model-stream"), ratings, vocabulary
        ),
        tags,
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word counts incrementally as text files arrive."""
    # Prefix a leading U+FEFF with a space: any line may end up first in a file, where it would be stripped as a BOM.
    escaped_line = F.regexp_replace(
        "line_text", rf"\A(?={BYTE_ORDER_MARK})", " "
    ).alias("line_text")
    job = WordCountStream(spark, new_scratch_path(spark, "word-stream"))
    return replay(job, read_table(spark, data_dir, "corpus_lines").select(escaped_line))


def stream_eval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each evaluation run's scores incrementally as its samples are logged."""
    job = EvalScoresStream(spark, new_scratch_path(spark, "score-stream"))
    return replay(job, read_table(spark, data_dir, "eval_samples"))


def stream_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's latest and best score per task as result files arrive."""
    job = LatestResultsStream(spark, new_scratch_path(spark, "result-stream"))
    return replay(job, read_table(spark, data_dir, "result_files"))
