"""Input tables and their declared schemas. Timestamps are UTC epoch seconds."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagscope.sources import storage

RATINGS_SCHEMA = "user_id long, movie_id long, rating double, rated_at long"
TAGS_SCHEMA = "user_id long, movie_id long, tag string, tagged_at long"
FILE_LINES_SCHEMA = "file_path string, line_no long, line_text string"
MODEL_TERMS_SCHEMA = "term string, idf double, coef double"
RESULT_FILES_SCHEMA = "file_path string, body string"
SAMPLES_SCHEMA = (
    "model_name string, run_stamp string, task_name string, item_id long, "
    "target_text string, prediction string"
)

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_tags": TAGS_SCHEMA,
    "upload_lines": FILE_LINES_SCHEMA,
    "tag_model": MODEL_TERMS_SCHEMA,
    "job_stages": "app_id string, job_group string, job_id long, stage_id long, num_tasks long",
    "corpus_lines": FILE_LINES_SCHEMA,
    "documents": "doc_id long, text string",
    "item_images": "image_id long, image_bytes binary",
    "open_items": (
        "item_id long, image_id long, question string, answer string, full_answer string, "
        "is_balanced boolean, question_types struct<structural: string, semantic: string, detailed: string>"
    ),
    "choice_items": "item_id long, image_id long, question string, choices array<string>, answer string",
    "eval_samples": SAMPLES_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
    "event_log_lines": FILE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, without triggering a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings_and_tags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_ratings"), read_table(
        spark, data_dir, "movie_tags"
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    storage.safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_arrow_table(rows: Iterable[Sequence], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike one built from a list, it needs no Python workers."""
    return spark.createDataFrame(build_arrow_table(rows, ddl_to_arrow_schema(schema)))
