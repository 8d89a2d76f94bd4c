"""Queries over the result files of past evaluation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.jobs import compare
from tagscope.operators import results
from tagscope.operators.balance import repartition_small_scan
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path


def _read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "result_files"))


def _read_task_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.explode_tasks(
        results.parse_files(_read_result_files(spark, data_dir))
    )


def result_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the log directory as valid, ignored, missing results or malformed."""
    parsed = results.parse_files(_read_result_files(spark, data_dir))
    return parsed.select(
        "file_path",
        "status",
        F.array_size(F.map_keys("results")).alias("tasks"),
        "model_name",
    )


def comparison_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comparison table as CSV and return it in long format, since its schema depends on the data."""
    scratch_dir = new_scratch_path(spark, "comparison")
    table_dir = f"{scratch_dir}/table"
    rejects_dir = f"{scratch_dir}/rejects"
    metric_keys = compare.write_comparison_table(
        _read_result_files(spark, data_dir), results.LOG_ROOT, table_dir, rejects_dir
    )
    return compare.read_comparison_cells(spark, table_dir, metric_keys)


def result_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all metrics into a stored, typed table with one row per file, task and metric key."""
    metrics_table = compare.StoredMetrics(spark, new_scratch_path(spark, "metrics"))
    metrics_table.merge(_read_result_files(spark, data_dir))
    return metrics_table.read()


def metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics as numeric columns, with one row per result file and task."""
    return results.select_numeric_metrics(_read_task_results(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model name and main score per run and benchmark, for plotting."""
    return results.extract_main_scores(_read_task_results(spark, data_dir)).drop(
        "stderr"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest scores as percentages, with its rank on each benchmark."""
    return results.leaderboard(
        results.extract_main_scores(_read_task_results(spark, data_dir))
    )


def leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metric series and a leaderboard for all tasks and metrics found, and return each model's ranked scores."""
    return compare.write_leaderboard(
        _read_result_files(spark, data_dir),
        results.LOG_ROOT,
        new_scratch_path(spark, "leaderboard"),
    )
