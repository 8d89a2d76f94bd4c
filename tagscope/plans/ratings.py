"""Queries for the ratings report and related statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.jobs import ratings_report as report_job
from tagscope.operators import (
    lags,
    pairs,
    quality,
    ratings,
    report,
    scheduler_logs,
    sketches,
)
from tagscope.sources.models import load_tag_model
from tagscope.sources.tables import read_ratings_and_tags, read_table, overwrite_table
from tagscope.sources.text_files import read_numbered_lines
from tagscope.sources.workspace import new_scratch_path


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report metrics as a single row, directly from the source tables."""
    job_stages = read_table(spark, data_dir, "job_stages")
    return report.ratings_report(
        *read_ratings_and_tags(spark, data_dir),
        load_tag_model(spark, data_dir),
        job_stages,
    )


def ratings_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ratings and tags as CSV, then compute and write the report from the staged files."""
    scratch_dir = new_scratch_path(spark, "ratings-report")
    model = load_tag_model(spark, data_dir)
    job_stages = read_table(spark, data_dir, "job_stages")
    return report_job.run(
        spark,
        data_dir,
        f"{scratch_dir}/staged",
        f"{scratch_dir}/report.txt",
        model,
        job_stages,
    )


def ratings_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report without a model or scheduler logs and return its numbered lines."""
    path = f"{new_scratch_path(spark, 'ratings-report')}/report.txt"
    report_job.write_report(
        report.ratings_report(*read_ratings_and_tags(spark, data_dir)), path
    )
    return read_numbered_lines(spark, path).select(
        F.col("line_no").cast("int"), "line_text"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating and tag rows. Parquet provides these counts without a column scan."""
    return report.compute_row_counts(*read_ratings_and_tags(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of movies and users in the ratings table."""
    entity_totals = report.compute_entity_totals(
        read_table(spark, data_dir, "movie_ratings")
    )
    return report.compute_rating_metrics(entity_totals).select(
        "films_unique", "users_unique"
    )


def good_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of 4.0 or higher."""
    return ratings.good_ratings(read_table(spark, data_dir, "movie_ratings")).agg(
        F.count("*").alias("good_rating")
    )


def avg_time_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rating-tag pairs and the mean signed lag from rating to tag, in seconds."""
    return report.compute_pair_metrics(*read_ratings_and_tags(spark, data_dir))


def avg_of_user_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-user mean ratings, weighting every user equally."""
    return user_avg_rating(spark, data_dir).agg(F.avg("avg_rating").alias("avg_rating"))


def root_sum_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's root sum of squared errors, which the report labels ``rmse``."""
    metrics = report.compute_pair_metrics(
        *read_ratings_and_tags(spark, data_dir), load_tag_model(spark, data_dir)
    )
    return metrics.select("root_sum_squared_error")


def ratings_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's counts, mean of per-user means and tag lag by month."""
    return report.build_monthly_report(*read_ratings_and_tags(spark, data_dir))


def good_ratings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings of 4.0 or higher to a narrow table for downstream jobs."""
    good_ratings = ratings.good_ratings(read_table(spark, data_dir, "movie_ratings"))
    return overwrite_table(good_ratings, new_scratch_path(spark, "good-ratings"))


def user_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, non-null rating count and mean rating per user."""
    return ratings.user_means(read_table(spark, data_dir, "movie_ratings"))


def rating_tag_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tags to ratings on user and movie, and compute the signed lag for each pair."""
    joined = pairs.rating_tag_pairs(*read_ratings_and_tags(spark, data_dir))
    return joined.select(
        *pairs.PAIR_KEY, "tag", "rating", "rated_at", "tagged_at", "lag_seconds"
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, rater and tag counts per movie, plus the mean rating and its standard error."""
    return ratings.movie_stats(*read_ratings_and_tags(spark, data_dir))


def top_movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per year by the number of distinct users who rated them 4.0 or higher."""
    return ratings.top_movies_by_year(read_table(spark, data_dir, "movie_ratings"))


def tag_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the rating-to-tag lag by direction and magnitude."""
    return lags.lag_distribution(*read_ratings_and_tags(spark, data_dir))


def tag_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per tag, including a mean of per-user means so heavy taggers cannot dominate."""
    return ratings.tag_stats(*read_ratings_and_tags(spark, data_dir))


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality check on ratings and tags."""
    return quality.build_quality_report(*read_ratings_and_tags(spark, data_dir))


def stage_task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs, stages and tasks per application and job group."""
    return scheduler_logs.count_stages_and_tasks(
        read_table(spark, data_dir, "job_stages")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct movies and users per month, per year and overall from stored monthly sketches."""
    monthly_sketches = sketches.monthly_sketches(
        read_table(spark, data_dir, "movie_ratings")
    )
    return sketches.estimate_distinct_counts(
        overwrite_table(monthly_sketches, new_scratch_path(spark, "monthly-sketches"))
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the rating-to-tag lag, per year and overall."""
    return lags.lag_quantiles(*read_ratings_and_tags(spark, data_dir))
