"""Benchmark task definitions and expressions for scoring ``prediction`` against ``target_text``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagscope.functions.text import normalize_text

OPEN_QA = "open_qa"
CHOICE = "choice"
TASKS = (OPEN_QA, CHOICE)
CHOICE_LETTERS = ("A", "B", "C", "D")

# Primary metric for each task, as named in result documents. Exact match ranges from 0 to 1. The
# choice metric ranges from 0 to 100 and, despite its name, only compares answer letters.
EXACT_MATCH = "exact_match"
CHOICE_SCORE = "gpt_eval_score"


def metric_key(metric: str) -> str:
    """Return the metric's key in result documents. The ``none`` suffix means no answer filter was applied."""
    return f"{metric},none"


def is_choice() -> Column:
    return F.col("task_name") == CHOICE


def main_metric_key(suffix: str = "") -> Column:
    """Return the row's primary metric key, with an optional metric suffix such as ``_stderr``."""
    return F.when(is_choice(), metric_key(CHOICE_SCORE + suffix)).otherwise(
        metric_key(EXACT_MATCH + suffix)
    )


def normalized_prediction() -> Column:
    """Trim and uppercase multiple-choice predictions, leaving other predictions unchanged."""
    return F.when(is_choice(), F.upper(F.trim("prediction"))).otherwise(
        F.col("prediction")
    )


def is_correct() -> Column:
    """Check whether the normalized prediction equals the target. False if either is null."""
    return F.coalesce(normalized_prediction() == F.col("target_text"), F.lit(False))


def is_leniently_correct() -> Column:
    """Check for an exact match, or a non-empty match after normalizing case, punctuation and whitespace."""
    target = normalize_text("target_text")
    return is_correct() | F.coalesce(
        (normalize_text("prediction") == target) & (target != ""), F.lit(False)
    )
