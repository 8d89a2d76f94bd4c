"""Paired comparisons between models, and between runs of a model, on the same items."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.answers import TASKS, normalized_prediction, is_correct
from tagscope.functions.stats import (
    percent,
    root,
    sum_squared_deviations,
    total,
    zero_if_null,
)
from tagscope.operators.balance import broadcast_if_small
from tagscope.operators.items import (
    ITEM_KEY,
    SUBSET_SIZE,
    select_eval_subset,
    filter_by_tasks,
)
from tagscope.operators.samples import (
    MODEL_TASK_KEY,
    RUN_KEY,
    filter_latest_runs,
    get_latest_run_stamps,
    grade_samples,
    rank_runs_by_recency,
    aggregate_accuracy,
)


def _place(score_col: str) -> Column:
    """Rank models within each task by descending score. Ties share a rank, and null scores are unranked."""
    return F.when(
        F.col(score_col).isNotNull(),
        F.rank().over(Window.partitionBy("task_name").orderBy(F.desc(score_col))),
    )


def compare_on_shared_items(samples: DataFrame) -> DataFrame:
    """Score each model's latest run on the items that every model of the task has logged."""
    latest_runs = get_latest_run_stamps(samples).withColumn(
        "models", F.count("*").over(Window.partitionBy("task_name"))
    )
    graded = grade_samples(
        samples.join(broadcast_if_small(latest_runs), RUN_KEY), models=F.col("models")
    )
    # Samples are already deduplicated, so an item has at most one row per model.
    model_count = F.count("*").over(Window.partitionBy(*ITEM_KEY))
    shared_samples = graded.withColumn("logged_by", model_count).where(
        F.col("logged_by") == F.col("models")
    )
    scores = aggregate_accuracy(shared_samples, RUN_KEY).select(
        *MODEL_TASK_KEY,
        "run_stamp",
        F.col("samples").alias("items"),
        "correct",
        percent("correct", "samples").alias("score_pct"),
        (100 * F.col("stderr")).alias("stderr_pct"),
        _place("correct").alias("place"),
    )
    return scores.withColumn("is_best", F.col("place") == 1)


def pivot_scores_by_model(scores: DataFrame) -> DataFrame:
    """Pivot ``compare_on_shared_items`` to one row per model, with score and standard error columns per task."""
    agg_exprs = (F.max(name).alias(name) for name in ("score_pct", "stderr_pct"))
    return scores.groupBy("model_name").pivot("task_name").agg(*agg_exprs)


def head_to_head(samples: DataFrame) -> DataFrame:
    """Count outcomes per task and model pair, ``model_a <= model_b``, over the items that both logged.

    Each item is first reduced to its pattern of per-model outcomes, and identical patterns are
    counted. Only the distinct patterns are exploded into model pairs.
    """
    outcome = F.struct("model_name", is_correct().alias("is_correct"))
    pattern_counts = (
        filter_latest_runs(samples)
        .groupBy(*ITEM_KEY)
        .agg(F.sort_array(F.collect_set(outcome)).alias("pattern"))
        .groupBy("task_name", "pattern")
        .count()
    )
    model_pairs = pattern_counts.select(
        "*", F.posexplode("pattern").alias("position", "a")
    ).withColumn(
        "b", F.explode(F.slice("pattern", F.col("position") + 1, F.size("pattern")))
    )
    a_correct = F.col("a.is_correct")
    b_correct = F.col("b.is_correct")
    item_count = F.col("count")
    return model_pairs.groupBy(
        "task_name",
        F.col("a.model_name").alias("model_a"),
        F.col("b.model_name").alias("model_b"),
    ).agg(
        F.sum(item_count).alias("items"),
        total(F.when(a_correct & b_correct, item_count)).alias("both_correct"),
        total(F.when(a_correct & ~b_correct, item_count)).alias("only_a"),
        total(F.when(~a_correct & b_correct, item_count)).alias("only_b"),
    )


def paired_differences(samples: DataFrame) -> DataFrame:
    """Compute each model pair's accuracy difference on their shared items, with its standard error."""
    item_count = F.col("items").cast("double")
    net_wins = (F.col("only_a") - F.col("only_b")).cast("double")
    disagreements = F.col("only_a") + F.col("only_b")
    stderr = root(
        F.try_divide(
            sum_squared_deviations(item_count, net_wins, disagreements),
            item_count * (item_count - 1),
        )
    )
    model_pairs = head_to_head(samples).where(F.col("model_a") < F.col("model_b"))
    return model_pairs.withColumns(
        {"difference": net_wins / item_count, "stderr": stderr}
    )


def fit_bradley_terry(
    wins: np.ndarray, tolerance: float = 1e-10, max_steps: int = 500
) -> np.ndarray:
    """Return maximum-likelihood strengths that sum to 1, where ``wins[a, b]`` counts the wins of a over b.

    Newton's method on the log-strengths converges quickly even for highly imbalanced win counts.
    Steps are clipped to a length at which the quadratic approximation is reliable.
    """
    match_counts = wins + wins.T
    log_strength = np.zeros(len(wins))
    for _ in range(max_steps):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        gradient = (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
        variance = match_counts * win_prob * win_prob.T
        fisher_information = np.diag(variance.sum(axis=1)) - variance
        step = np.append(0.0, np.linalg.solve(fisher_information[1:, 1:], gradient[1:]))
        log_strength += step / max(1.0, np.ptp(step))
        if np.ptp(step) < tolerance:
            break
    strength = np.exp(log_strength - log_strength.max())
    return strength / strength.sum()


def model_strengths(samples: DataFrame, prior_wins: float = 0.5) -> DataFrame:
    """Fit Bradley-Terry strengths per task, from the items that one model solved and another did not.

    Every model also gets ``prior_wins`` against every other, which keeps all strengths positive.
    """

    def fit_task_strengths(model_pairs: pd.DataFrame) -> pd.DataFrame:
        models = pd.Index(sorted(set(model_pairs["model_a"])))
        a_idx = models.get_indexer(model_pairs["model_a"])
        b_idx = models.get_indexer(model_pairs["model_b"])
        wins = np.zeros((len(models), len(models)), dtype=np.int64)
        wins[a_idx, b_idx], wins[b_idx, a_idx] = (
            model_pairs["only_a"],
            model_pairs["only_b"],
        )
        return pd.DataFrame(
            {
                "task_name": model_pairs["task_name"].iloc[0],
                "model_name": models,
                "wins": wins.sum(axis=1),
                "losses": wins.sum(axis=0),
                "strength": fit_bradley_terry(
                    wins + prior_wins * (1 - np.eye(len(models)))
                ),
            }
        )

    schema = (
        "task_name string, model_name string, wins long, losses long, strength double"
    )
    return (
        head_to_head(samples)
        .groupBy("task_name")
        .applyInPandas(fit_task_strengths, schema)
    )


def run_regressions(samples: DataFrame) -> DataFrame:
    """Return the items that regressed or improved between a model's last two runs of a task."""
    runs = rank_runs_by_recency(samples).withColumn(
        "runs", F.count("*").over(Window.partitionBy(*MODEL_TASK_KEY))
    )
    last_two_runs = runs.where((F.col("age") <= 2) & (F.col("runs") >= 2))
    is_latest = F.col("age") == 1
    paired_results = (
        samples.join(broadcast_if_small(last_two_runs), RUN_KEY)
        .groupBy(*MODEL_TASK_KEY, "item_id")
        .agg(
            F.max(F.when(~is_latest, is_correct())).alias("was_correct"),
            F.max(F.when(is_latest, is_correct())).alias("is_correct"),
            F.max(F.when(~is_latest, F.col("prediction"))).alias("old_prediction"),
            F.max(F.when(is_latest, F.col("prediction"))).alias("new_prediction"),
        )
    )
    outcome = (
        F.when(F.col("was_correct"), "regressed").otherwise("improved").alias("outcome")
    )
    changed_items = paired_results.where(F.col("was_correct") != F.col("is_correct"))
    return changed_items.select(
        *MODEL_TASK_KEY, "item_id", outcome, "old_prediction", "new_prediction"
    )


def item_difficulty(samples: DataFrame) -> DataFrame:
    """Return, per item, how many models solve it in their latest run and the most common wrong answer."""
    graded = grade_samples(
        filter_latest_runs(samples),
        wrong_answer=F.when(~is_correct(), normalized_prediction()),
    )
    # An item now has at most one row per model, so one shuffle by item serves both aggregations.
    answer_counts = aggregate_accuracy(
        graded.repartition(*ITEM_KEY), [*ITEM_KEY, "wrong_answer"]
    )
    wrong_answer_sort_key = F.when(
        F.col("wrong_answer").isNotNull(),
        F.struct(-F.col("samples"), "wrong_answer", "samples"),
    )
    item_stats = answer_counts.groupBy(*ITEM_KEY).agg(
        F.sum("samples").alias("models"),
        F.sum("correct").alias("correct_models"),
        F.min(wrong_answer_sort_key).alias("top"),
    )
    return item_stats.withColumns(
        {
            "solved_share": F.col("correct_models") / F.col("models"),
            "top_wrong_answer": F.col("top.wrong_answer"),
            "top_wrong_models": zero_if_null("top.samples"),
        }
    ).drop("top")


def compare_subset_to_full(
    samples: DataFrame, items: DataFrame, size: int = SUBSET_SIZE
) -> DataFrame:
    """Compare each model's score and rank on the full task with those on the task's first ``size`` items."""
    subset = select_eval_subset(items.select(*ITEM_KEY), size).select(
        *ITEM_KEY, F.lit(True).alias("in_subset")
    )
    graded = grade_samples(filter_latest_runs(filter_by_tasks(samples, TASKS))).join(
        broadcast_if_small(subset), ITEM_KEY, "left"
    )
    counts = aggregate_accuracy(
        graded,
        MODEL_TASK_KEY,
        F.count("in_subset").alias("subset_samples"),
        F.count_if(F.col("in_subset") & F.col("is_correct")).alias("subset_correct"),
    )
    scores = counts.withColumns(
        {
            "full_pct": percent("correct", "samples"),
            "subset_pct": percent("subset_correct", "subset_samples"),
        }
    )
    return scores.select(
        *MODEL_TASK_KEY,
        F.col("samples").alias("full_samples"),
        "full_pct",
        _place("full_pct").alias("full_place"),
        "subset_samples",
        "subset_pct",
        _place("subset_pct").alias("subset_place"),
    )
