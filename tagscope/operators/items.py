"""Validation of benchmark items, and subset selection for short evaluation runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.answers import TASKS, is_choice
from tagscope.functions.text import is_blank, matches_fully
from tagscope.operators.ranking import top_n_per_group

ITEM_KEY = ["task_name", "item_id"]
SUBSET_SIZE = 300
SMOKE_TEST_SIZE = 8


def filter_by_tasks(df: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Filter to the given tasks. An unknown task name raises an error instead of returning an empty result."""
    if unknown := sorted(set(tasks) - set(TASKS)):
        raise ValueError(f"unknown tasks {unknown}; the tasks are {list(TASKS)}")
    return df.filter(F.col("task_name").isin(list(tasks)))


def validate_items(items: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per item and failed check (``problem``) that prevents inference or scoring."""
    non_empty_images = images.filter(F.length("image_bytes") > 0).select(
        "image_id", F.lit(True).alias("has_image")
    )
    answer = F.col("answer")
    num_choices = F.size("choices")
    non_null_choices = F.array_compact("choices")
    is_valid_letter = matches_fully(answer, "[A-Z]") & (
        F.ascii(answer) - ord("A") < num_choices
    )
    failure_conditions = {
        "no_question": is_blank("question"),
        "no_answer": is_blank(answer),
        "no_image": F.col("has_image").isNull(),
        "option_count": is_choice() & ~num_choices.between(2, 4),
        "null_option": is_choice() & (F.size(non_null_choices) < num_choices),
        "repeated_option": is_choice()
        & (F.size(F.array_distinct(non_null_choices)) < F.size(non_null_choices)),
        "bad_letter": is_choice() & ~is_blank(answer) & ~is_valid_letter,
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    flagged_items = items.join(non_empty_images, "image_id", "left")
    return flagged_items.select(
        *ITEM_KEY, F.explode(failed_checks).alias("problem")
    ).filter(F.col("problem").isNotNull())


def select_eval_subset(
    items: DataFrame, size: int = SUBSET_SIZE, seed: int | None = None
) -> DataFrame:
    """Select ``size`` items per task, numbered by ``item_no``. The subset is the same for every model.

    Takes the items with the smallest ids or, given a seed, a uniform random sample.
    """
    random_order = [] if seed is None else [F.xxhash64(F.lit(seed), *ITEM_KEY)]
    return top_n_per_group(
        items, ["task_name"], [*random_order, "item_id"], size, "item_no"
    )
