"""Queries that score and compare models from their evaluation sample logs."""

from pyspark.sql import DataFrame, SparkSession

from tagscope.jobs.compare import write_model_comparison
from tagscope.operators import comparisons, samples
from tagscope.sources.benchmarks import read_items
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import new_scratch_path


def _read_eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_samples")


def exact_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact-match rate on open-ended questions, with its standard error."""
    return samples.exact_match(_read_eval_samples(spark, data_dir))


def choice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's multiple-choice accuracy as a percentage."""
    return samples.compute_choice_accuracy(_read_eval_samples(spark, data_dir))


def clustered_stderr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors clustered by image, alongside the unclustered ones."""
    return samples.compute_clustered_scores(
        _read_eval_samples(spark, data_dir), read_items(spark, data_dir)
    )


def lenient_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each score is lost to differences in case, punctuation and whitespace."""
    return samples.compute_lenient_scores(_read_eval_samples(spark, data_dir))


def accuracy_by_question_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact-match rate by question type."""
    return samples.compute_scores_by_question_type(
        _read_eval_samples(spark, data_dir), read_table(spark, data_dir, "open_items")
    )


def choice_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix of expected versus chosen letters to reveal position bias."""
    return samples.choice_confusion(_read_eval_samples(spark, data_dir))


def eval_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run covers every benchmark item exactly once and has no stale targets."""
    return samples.audit_coverage(
        _read_eval_samples(spark, data_dir), read_items(spark, data_dir)
    )


def bootstrap_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's latest score on each task."""
    return samples.compute_bootstrap_intervals(_read_eval_samples(spark, data_dir))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all models on their shared items, flag the best per task, and write the table as CSV."""
    return write_model_comparison(
        _read_eval_samples(spark, data_dir), new_scratch_path(spark, "model-comparison")
    )


def paired_model_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paired score difference and its standard error for each model pair on their shared items."""
    return comparisons.paired_differences(_read_eval_samples(spark, data_dir))


def model_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models from item-level wins, which keeps them comparable when runs cover different items."""
    return comparisons.model_strengths(_read_eval_samples(spark, data_dir))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that regressed or improved between each model's two latest runs."""
    return comparisons.run_regressions(_read_eval_samples(spark, data_dir))


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models that answer each item correctly and find its most common wrong answer."""
    return comparisons.item_difficulty(_read_eval_samples(spark, data_dir))


def subset_vs_full_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and ranks on the first 300 items with those on the full benchmark."""
    return comparisons.compare_subset_to_full(
        _read_eval_samples(spark, data_dir), read_items(spark, data_dir)
    )
