"""Queries that ingest, validate and merge uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.jobs import ingest
from tagscope.operators.deliveries import infer_column_types
from tagscope.sources.csv_files import TAGS_CSV, read_dataset_inferred, write_dataset
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path


def ratings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded ratings, quarantine invalid lines, and return each line's status and stored values."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    accepted_df, quarantined_df = ingest.ingest_ratings(
        lines_df, new_scratch_path(spark, "ratings")
    )
    rejected_df = quarantined_df.select(
        "file_path", "line_no", F.col("reason").alias("status")
    )
    return rejected_df.unionByName(
        accepted_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def tags_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded tags, quarantine malformed lines, and return each line's validity and stored values."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    accepted_df, quarantined_df = ingest.ingest_tags(
        lines_df, new_scratch_path(spark, "tags")
    )
    rejected_df = quarantined_df.select(
        "file_path", "line_no", F.lit(False).alias("is_valid")
    )
    return rejected_df.unionByName(
        accepted_df.withColumn("is_valid", F.lit(True)), allowMissingColumns=True
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "upload_lines"))


def tags_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tags as CSV and read them back with schema inference."""
    export_dir = new_scratch_path(spark, "tags-export")
    write_dataset(read_table(spark, data_dir, "movie_tags"), TAGS_CSV, export_dir)
    return read_dataset_inferred(spark, TAGS_CSV, export_dir)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest rating per user and movie, then upsert the uploaded ratings."""
    current_ratings = ingest.CurrentRatings(
        spark, new_scratch_path(spark, "current-ratings")
    )
    current_ratings.start_from(read_table(spark, data_dir, "movie_ratings"))
    current_ratings.merge(read_table(spark, data_dir, "upload_lines"))
    return current_ratings.table.read()


def tags_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated tags, then insert any uploaded tags that are not already present."""
    stored_tags = ingest.StoredTags(spark, new_scratch_path(spark, "stored-tags"))
    stored_tags.start_from(read_table(spark, data_dir, "movie_tags"))
    stored_tags.merge(read_table(spark, data_dir, "upload_lines"))
    return stored_tags.table.read()
