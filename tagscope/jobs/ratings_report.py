"""Ratings report job: read the input files and write the report file."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators.pairs import get_first_pairs
from tagscope.operators.report import COUNTING_JOB_GROUP, format_report, ratings_report
from tagscope.operators.scoring import Scorer
from tagscope.session import run_concurrently
from tagscope.sources import storage
from tagscope.sources.csv_files import DATASETS, read_dataset
from tagscope.sources.staging import stage_dataset
from tagscope.sources.workspace import materialize, release_materialized


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite the file with the report (at most seven lines). An interrupted write never leaves a partial report."""
    lines = sorted(format_report(report).collect())
    storage.write_small_file(
        report.sparkSession, path, "".join(f"{text}\n" for _, text in lines)
    )


def run(
    spark: SparkSession,
    input_dir: str,
    staging_dir: str,
    report_path: str,
    model: Scorer | None = None,
    job_stages: DataFrame | None = None,
) -> DataFrame:
    """Stage the ratings and tags if needed, write the report from the staged data, and return its metrics.

    Each file is parsed once. The parsing jobs run in the job group whose stages the report counts, so a
    later report can read its scheduler records from this application's event log.
    """
    stage_dataset(spark, input_dir, staging_dir)
    with _job_group(spark, COUNTING_JOB_GROUP):
        ratings, tags = run_concurrently(
            spark,
            lambda dataset: materialize(read_dataset(spark, dataset, staging_dir)),
            DATASETS,
        )
    report = spark.createDataFrame(
        ratings_report(ratings, tags, model, job_stages).toArrow()
    )
    release_materialized(ratings, tags)
    write_report(report, report_path)
    return report


def preview(
    spark: SparkSession, staging_dir: str, model: Scorer | None, num_rows: int = 50
) -> DataFrame:
    """Return the first ``num_rows`` staged pairs in order, with predictions if a model is given."""
    first_pairs = get_first_pairs(
        *(read_dataset(spark, dataset, staging_dir) for dataset in DATASETS), num_rows
    )
    return (model.score(first_pairs, "tag") if model else first_pairs).orderBy("row_no")


@contextmanager
def _job_group(spark: SparkSession, name: str) -> Iterator[None]:
    sc = spark.sparkContext
    property_key = "spark.jobGroup.id"
    previous_group = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous_group)
