"""Compute evaluation run scores from per-sample model prediction logs.

Logs may contain duplicate samples. Every operator counts each sample once, grading before
deduplicating so that only keys and flags are shuffled rather than the response text.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.answers import (
    CHOICE,
    CHOICE_LETTERS,
    OPEN_QA,
    normalized_prediction,
    is_choice,
    is_correct,
    is_leniently_correct,
)
from tagscope.functions.stats import percent, proportion_stderr, root, zero_if_null
from tagscope.operators.balance import broadcast_if_small
from tagscope.operators.items import ITEM_KEY, filter_by_tasks

RUN_KEY = ["model_name", "run_stamp", "task_name"]
SAMPLE_KEY = [*RUN_KEY, "item_id"]
MODEL_TASK_KEY = ["model_name", "task_name"]


def rank_runs_by_recency(samples: DataFrame) -> DataFrame:
    """Rank the runs of each model and task by recency, with ``age`` 1 for the latest ``run_stamp``."""
    recency_window = Window.partitionBy(*MODEL_TASK_KEY).orderBy(F.desc("run_stamp"))
    return (
        samples.select(*RUN_KEY)
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
    )


def get_latest_run_stamps(samples: DataFrame) -> DataFrame:
    """Return the latest run per model and task. Avoids ``max`` on a string, which would sort the whole log."""
    return rank_runs_by_recency(samples).filter(F.col("age") == 1).drop("age")


def filter_latest_runs(samples: DataFrame) -> DataFrame:
    """Keep only the samples from the latest run of each model and task."""
    return samples.join(
        broadcast_if_small(get_latest_run_stamps(samples)), RUN_KEY, "left_semi"
    )


def grade_samples(samples: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one deduplicated row per sample with ``is_correct`` and any extra derived columns."""
    columns = {"is_correct": is_correct(), **extra_columns}
    return samples.select(
        *SAMPLE_KEY, *(value.alias(name) for name, value in columns.items())
    ).distinct()


def aggregate_accuracy(
    graded: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``grade_samples`` output into ``samples``, ``correct``, ``accuracy`` (0 to 1) and ``stderr``."""
    counts = graded.groupBy(*group_cols).agg(
        F.count("*").alias("samples"),
        F.count_if("is_correct").alias("correct"),
        *extra_aggs,
    )
    return _with_accuracy(counts)


def _with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "accuracy": F.col("correct") / F.col("samples"),
            "stderr": proportion_stderr("correct", "samples"),
        }
    )


def compute_run_scores(samples: DataFrame) -> DataFrame:
    """Compute accuracy per model, run and task from a batch or streaming DataFrame."""
    return aggregate_accuracy(grade_samples(samples), RUN_KEY)


def compute_published_scores(samples: DataFrame) -> DataFrame:
    """Compute run scores in result document format: a multiple-choice ``score`` is a percentage with no ``stderr``."""
    return compute_run_scores(samples).select(
        *RUN_KEY,
        "samples",
        "correct",
        F.when(is_choice(), percent("correct", "samples"))
        .otherwise(F.col("accuracy"))
        .alias("score"),
        F.when(~is_choice(), F.col("stderr")).alias("stderr"),
    )


def exact_match(samples: DataFrame) -> DataFrame:
    """Compute the fraction of open-ended answers that equal their target, per model and run."""
    return (
        compute_run_scores(filter_by_tasks(samples, [OPEN_QA]))
        .drop("task_name")
        .withColumnRenamed("accuracy", "exact_match")
    )


def _predicted_letter() -> Column:
    return F.when(
        normalized_prediction().isin(*CHOICE_LETTERS), normalized_prediction()
    )


def compute_choice_accuracy(samples: DataFrame) -> DataFrame:
    """Compute multiple-choice accuracy in percent and count non-letter responses, per model and run."""
    graded = grade_samples(
        filter_by_tasks(samples, [CHOICE]), is_unusable=_predicted_letter().isNull()
    )
    scores = aggregate_accuracy(
        graded,
        ["model_name", "run_stamp"],
        F.count_if("is_unusable").alias("not_a_letter"),
    )
    return scores.withColumn("accuracy", percent("correct", "samples")).drop("stderr")


def compute_lenient_scores(samples: DataFrame) -> DataFrame:
    """Count strict and lenient matches per run, with the percentage points lost to answer formatting."""
    graded = grade_samples(samples, is_close=is_leniently_correct())
    return aggregate_accuracy(
        graded, RUN_KEY, F.count_if("is_close").alias("lenient_correct")
    ).select(
        *RUN_KEY,
        "samples",
        F.col("correct").alias("strict_correct"),
        "lenient_correct",
        percent(F.col("lenient_correct") - F.col("correct"), "samples").alias(
            "format_loss_pct"
        ),
    )


def compute_clustered_scores(
    samples: DataFrame, items: DataFrame, cluster_col: str = "image_id"
) -> DataFrame:
    """Compute each run's accuracy with both naive and cluster-robust standard errors.

    The clustered error (Liang and Zeger 1986) is the square root of the sum of squared cluster
    residuals, divided by n. Expanding the square lets it be computed in the same pass as the accuracy.
    """
    per_cluster = aggregate_accuracy(
        grade_samples(samples).join(items.select(*ITEM_KEY, cluster_col), ITEM_KEY),
        [*RUN_KEY, cluster_col],
    )
    n = F.col("samples").cast("double")
    correct = F.col("correct").cast("double")
    per_run = per_cluster.groupBy(*RUN_KEY).agg(
        F.sum("samples").alias("samples"),
        F.sum("correct").alias("correct"),
        F.count("*").alias("clusters"),
        F.sum(correct * correct).alias("correct_squares"),
        F.sum(correct * n).alias("products"),
        F.sum(n * n).alias("size_squares"),
    )
    correct_squares, products, size_squares = map(
        F.col, ("correct_squares", "products", "size_squares")
    )
    scaled_residuals = (
        n * n * correct_squares
        - 2 * n * correct * products
        + correct * correct * size_squares
    )
    clustered_stderr = F.when(
        F.col("clusters") > 1, root(scaled_residuals) / (n * n)
    ).alias("clustered_stderr")
    return _with_accuracy(per_run).select(
        *RUN_KEY, "samples", "clusters", "accuracy", "stderr", clustered_stderr
    )


def compute_scores_by_question_type(
    samples: DataFrame, open_items: DataFrame
) -> DataFrame:
    """Compute exact match for each model's latest run, broken down by each facet of the open-ended questions."""
    facets = {
        kind: F.col("question_types")[kind]
        for kind in ("structural", "semantic", "detailed")
    }
    facets["balanced"] = F.col("is_balanced").cast("string")
    item_facets = open_items.select(
        "item_id",
        *(
            F.coalesce(value, F.lit("(none)")).alias(facet)
            for facet, value in facets.items()
        ),
    )
    graded = grade_samples(
        filter_latest_runs(filter_by_tasks(samples, [OPEN_QA]))
    ).join(item_facets, "item_id")
    by_facet = graded.unpivot(
        ["model_name", "is_correct"], list(facets), "facet", "facet_value"
    )
    scores = aggregate_accuracy(by_facet, ["model_name", "facet", "facet_value"])
    return scores.withColumnRenamed("accuracy", "exact_match").drop("stderr")


def choice_confusion(samples: DataFrame) -> DataFrame:
    """Build the multiple-choice confusion matrix for each model's latest run; invalid responses count as ``other``."""
    valid_samples = filter_latest_runs(filter_by_tasks(samples, [CHOICE])).filter(
        F.col("target_text").isin(*CHOICE_LETTERS)
    )
    graded = grade_samples(
        valid_samples,
        expected=F.col("target_text"),
        chosen=F.coalesce(_predicted_letter(), F.lit("other")),
    )
    cells = [
        F.struct(
            F.lit(choice).alias("chosen"),
            F.count_if(F.col("chosen") == choice).alias("samples"),
        )
        for choice in (*CHOICE_LETTERS, "other")
    ]
    return (
        graded.groupBy("model_name", "expected")
        .agg(F.array(*cells).alias("cells"), F.count("*").alias("row_samples"))
        .select("model_name", "expected", "row_samples", F.inline("cells"))
        .withColumn("row_share", F.col("samples") / F.col("row_samples"))
        .drop("row_samples")
    )


def audit_coverage(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Count logged, missing and unknown items, duplicate rows and stale targets per run and task."""
    logged_items = samples.groupBy(*SAMPLE_KEY, "target_text").agg(
        F.count("*").alias("rows")
    )
    answers = items.select(*ITEM_KEY, "answer", F.lit(True).alias("is_known"))
    is_stale = F.col("is_known") & ~F.col("target_text").eqNullSafe(F.col("answer"))
    run_counts = (
        logged_items.join(answers, ITEM_KEY, "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("logged_items"),
            F.sum(F.col("rows") - 1).alias("repeated_rows"),
            F.count("is_known").alias("known_items"),
            F.count_if(is_stale).alias("stale_targets"),
        )
    )
    task_sizes = items.groupBy("task_name").agg(F.count("*").alias("task_items"))
    missing_count = zero_if_null("task_items") - F.col("known_items")
    return run_counts.join(task_sizes, "task_name", "left").select(
        *RUN_KEY,
        "logged_items",
        "repeated_rows",
        missing_count.alias("missing_items"),
        (F.col("logged_items") - F.col("known_items")).alias("unknown_items"),
        "stale_targets",
        (missing_count == 0).alias("is_complete"),
    )


def compute_bootstrap_intervals(
    samples: DataFrame,
    num_resamples: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute a percentile bootstrap interval for the accuracy of the latest run of each model and task.

    When n outcomes are sampled with replacement, the number correct is binomially distributed. Each
    resample is therefore a single binomial draw, regardless of the size of the run.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.arrow_udf("array<double>")
    def bootstrap_interval(
        keys: pa.Array, sizes: pa.Array, accuracies: pa.Array
    ) -> pa.Array:
        bounds = []
        for key, size, accuracy in zip(
            keys.to_pylist(), sizes.to_pylist(), accuracies.to_pylist()
        ):
            rng = np.random.default_rng([seed, zlib.crc32(key.encode())])
            bounds.append(
                np.quantile(
                    rng.binomial(size, accuracy, num_resamples) / size, quantiles
                )
            )
        return pa.array(bounds, pa.list_(pa.float64()))

    scores = aggregate_accuracy(
        grade_samples(filter_latest_runs(samples)), MODEL_TASK_KEY
    )
    bounds = F.col("bounds")
    return scores.withColumn(
        "bounds",
        bootstrap_interval(F.concat_ws("/", *MODEL_TASK_KEY), "samples", "accuracy"),
    ).select(
        *MODEL_TASK_KEY,
        "samples",
        "accuracy",
        bounds[0].alias("lower_bound"),
        bounds[1].alias("upper_bound"),
    )
