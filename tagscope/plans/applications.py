"""Queries that profile past Spark applications from their raw event logs."""

from pyspark.sql import DataFrame, SparkSession

from tagscope.jobs import event_logs
from tagscope.operators.balance import repartition_small_scan
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path


def _read_event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "event_log_lines"))


def event_log_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs, stages and tasks per application and job group, and report the number of malformed lines."""
    return event_logs.write_stage_counts(
        _read_event_log_lines(spark, data_dir), new_scratch_path(spark, "stage-counts")
    )


def event_log_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-stage execution metrics: task attempts and time lost to failures and stragglers."""
    return event_logs.write_stage_profile(
        _read_event_log_lines(spark, data_dir), new_scratch_path(spark, "stage-profile")
    )
