"""Queries that prepare benchmark items and evaluate the stub models on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.answers import OPEN_QA
from tagscope.jobs import evaluate
from tagscope.operators import inference
from tagscope.operators.items import (
    ITEM_KEY,
    SMOKE_TEST_SIZE,
    select_eval_subset,
    validate_items,
)
from tagscope.operators.samples import RUN_KEY, filter_latest_runs
from tagscope.operators.stand_ins import STUB_MODEL_LOADERS, load_stand_in
from tagscope.sources import eval_logs
from tagscope.sources.benchmarks import read_items
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path


def benchmark_items_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are invalid for inference or scoring, with their validation errors."""
    return validate_items(
        read_items(spark, data_dir), read_table(spark, data_dir, "item_images")
    )


def eval_subset_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 items of each benchmark, flagging those in the smoke test."""
    in_smoke_run = (F.col("task_name") == OPEN_QA) & (
        F.col("item_no") <= SMOKE_TEST_SIZE
    )
    subset_df = select_eval_subset(read_items(spark, data_dir))
    return subset_df.select(
        *ITEM_KEY, "item_no", "image_id", in_smoke_run.alias("in_smoke_run")
    )


def eval_subset_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random sample of 300 items from each benchmark."""
    subset_df = select_eval_subset(read_items(spark, data_dir), seed=42)
    return subset_df.select(
        "task_name", F.col("item_no").alias("draw_no"), "item_id", "image_id"
    )


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stub model's prediction for every item."""
    images_df = read_table(spark, data_dir, "item_images")
    return inference.run_batch_inference(
        read_items(spark, data_dir), images_df, STUB_MODEL_LOADERS
    ).drop("target_text")


def model_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stub models on both benchmarks, write their logs, and return their scores."""
    images_df = read_table(spark, data_dir, "item_images")
    log_dir = f"{new_scratch_path(spark, 'evaluation')}/logs"
    scores_df = evaluate.run(
        read_items(spark, data_dir), images_df, STUB_MODEL_LOADERS, log_dir
    )
    return scores_df.drop("run_stamp").withColumnRenamed("samples", "items")


def eval_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each model's latest runs with a stub model and return their predictions for every item."""
    items_df = read_items(spark, data_dir)
    sample_log = evaluate.SampleLog(spark, new_scratch_path(spark, "sample-log"))
    sample_log.start_from(read_table(spark, data_dir, "eval_samples"))
    sample_log.resume(
        items_df,
        read_table(spark, data_dir, "item_images"),
        lambda model_name: load_stand_in(),
    )
    completed_df = filter_latest_runs(sample_log.table.read()).join(
        items_df, ITEM_KEY, "left_semi"
    )
    return completed_df.select(
        "model_name", *ITEM_KEY, "run_stamp", "prediction", "origin"
    )


def eval_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw samples to a log directory, then read it back and summarize each run and task."""
    log_dir = new_scratch_path(spark, "logs")
    evaluate.write_run_logs(read_table(spark, data_dir, "eval_samples"), log_dir)
    sample_counts_df = (
        eval_logs.read_sample_files(spark, log_dir)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("prediction").isNull()).alias("null_predictions"),
        )
    )
    return sample_counts_df.join(eval_logs.read_documents(spark, log_dir), RUN_KEY)
