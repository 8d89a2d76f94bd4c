"""Extract metrics from a directory tree of result files, given as ``file_path`` and ``body`` rows.

A result document is a ``*_results.json`` file under the log root. It contains a JSON object whose
``results`` field maps each task to an object of metrics.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.answers import (
    CHOICE,
    OPEN_QA,
    TASKS,
    main_metric_key,
    metric_key,
)
from tagscope.functions.json_values import load_json_object, number_value, text_value
from tagscope.functions.paths import below, file_name, model_from_path
from tagscope.operators.items import filter_by_tasks
from tagscope.operators.ranking import with_rank
from tagscope.operators.samples import MODEL_TASK_KEY
from tagscope.sources.tables import ddl_to_arrow_schema
from tagscope.sources.workspace import materialize

LOG_ROOT = "./logs"
RESULT_SUFFIX = "_results.json"
# Keys with this prefix hold a task's display name, not a metric.
ALIAS_PREFIX = "alias"
STDERR_MARKER = "_stderr"
SERIES_KEY = ["task_name", "metric_key"]
MAX_METRIC_KEYS = 10_000
MAIN_METRIC_KEYS = (
    "exact_match",
    "exact_match_stderr",
    "exact_match_stderr_clt",
    "exact_match_stderr_clustered",
    "gpt_eval_score",
)
_DOCUMENT_SCHEMA = "status string, results map<string, map<string, string>>"


def _parse_document(body: bytes) -> tuple[str, list | None]:
    """Return the parse status and metrics by task and key. Numbers and strings keep their text; the rest are null."""
    document = load_json_object(body, parse_int=str, parse_float=str)
    if document is None:
        return "broken", None
    tasks = document.get("results")
    if tasks is None:
        return "no_results", None
    if not isinstance(tasks, dict) or not all(
        isinstance(metrics, dict) for metrics in tasks.values()
    ):
        return "broken", None

    def encode_text(value: object) -> bytes | None:
        return value.encode(errors="replace") if isinstance(value, str) else None

    return "ok", [
        (
            encode_text(task),
            [
                (encode_text(key), encode_text(value))
                for key, value in tasks[task].items()
            ],
        )
        for task in tasks
    ]


def parse_files(files: DataFrame, root: str = LOG_ROOT) -> DataFrame:
    """Parse each file, adding its ``status``, ``model_name`` and, if the status is ``ok``, its ``results``.

    The other statuses are ``outside_root``, ``other_file``, ``no_results`` and ``broken``. Parsing uses an
    Arrow UDF because Spark's built-in parsers reject very large documents and reformat numbers.
    """
    arrow_type = pa.struct(ddl_to_arrow_schema(_DOCUMENT_SCHEMA))

    @F.arrow_udf(_DOCUMENT_SCHEMA)
    def read_documents(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_document(body.as_py() or b"") for body in bodies], arrow_type
        )

    skip_reason = F.when(below("file_path", root).isNull(), "outside_root").when(
        ~F.col("file_path").endswith(RESULT_SUFFIX), "other_file"
    )
    # Mark the UDF nondeterministic so the optimizer does not re-parse each body for every downstream filter.
    document = read_documents.asNondeterministic()(
        F.when(skip_reason.isNull(), F.col("body").cast("binary"))
    )
    return files.withColumn("document", document).select(
        "file_path",
        "body",
        F.coalesce(skip_reason, "document.status").alias("status"),
        model_from_path("file_path", root).alias("model_name"),
        "document.results",
    )


def filter_broken_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == "broken")


def explode_tasks(parsed_df: DataFrame) -> DataFrame:
    """Return one row per document and task, with the task's ``metrics`` as a map."""
    task_cols = F.explode("results").alias("task_name", "metrics")
    return parsed_df.select(
        F.col("file_path").alias("source_file"), "model_name", task_cols
    )


def _get_metric_value(key: Column) -> Column:
    return F.try_element_at("metrics", key)


def _number(key: Column) -> Column:
    return number_value(_get_metric_value(key))


def _explode_metrics(tasks: DataFrame) -> DataFrame:
    metrics_df = tasks.select("*", F.explode("metrics").alias("metric_key", "cell"))
    return metrics_df.filter(~F.col("metric_key").startswith(ALIAS_PREFIX))


def cast_metric_values(metrics_df: DataFrame) -> DataFrame:
    """Replace the raw ``cell`` column with ``number_value`` for numeric values and ``text_value`` for the rest."""
    raw_value = F.col("cell")
    return metrics_df.withColumns(
        {"number_value": number_value(raw_value), "text_value": text_value(raw_value)}
    ).drop("cell")


def long_metrics(tasks: DataFrame) -> DataFrame:
    """Return typed metrics in long format, with one row per document, task and metric key."""
    return cast_metric_values(
        _explode_metrics(tasks).select(
            "source_file", "task_name", "metric_key", "model_name", "cell"
        )
    )


def collect_metric_keys(tasks: DataFrame, max_keys: int = MAX_METRIC_KEYS) -> list[str]:
    """Collect the distinct metric keys, sorted so that column order does not depend on file order."""
    keys = (
        _explode_metrics(tasks)
        .select("metric_key")
        .distinct()
        .limit(max_keys + 1)
        .toArrow()
    )
    if keys.num_rows > max_keys:
        raise ValueError(
            f"more than {max_keys} metric keys make no wide table; raise the limit or use long_metrics"
        )
    return sorted(keys["metric_key"].to_pylist())


def pivot_metrics(tasks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to a comparison table with ``source_file``, ``task`` and one string column per key, null if absent."""
    values_df = tasks.withColumn(
        "cells", F.transform(F.lit(list(keys)).cast("array<string>"), _get_metric_value)
    )
    metric_cols = (
        F.col("cells")[position].alias(key) for position, key in enumerate(keys)
    )
    return values_df.select(
        "source_file", F.col("task_name").alias("task"), *metric_cols
    )


def select_numeric_metrics(
    tasks: DataFrame, metrics: Sequence[str] = MAIN_METRIC_KEYS
) -> DataFrame:
    """Select one numeric column per named metric, in the given order."""
    return tasks.select(
        "source_file",
        "task_name",
        *(_number(F.lit(metric_key(name))).alias(name) for name in metrics),
    )


def extract_main_scores(tasks: DataFrame) -> DataFrame:
    """Extract each document's ``score`` and ``stderr`` for the two benchmarks, without rescaling."""
    return filter_by_tasks(tasks, TASKS).select(
        "source_file",
        "task_name",
        "model_name",
        _number(main_metric_key()).alias("score"),
        _number(main_metric_key("_stderr")).alias("stderr"),
    )


def build_score_series(
    tasks: DataFrame, task_names: Sequence[str] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """Return each model's numeric ``score`` and ``stderr`` values, optionally filtered by task and metric key."""
    key = F.col("metric_key")
    metrics_df = _explode_metrics(tasks).filter(
        F.col("model_name").isNotNull() & ~key.contains(STDERR_MARKER)
    )
    for column, allowed_values in zip(SERIES_KEY, (task_names, keys)):
        if allowed_values:
            metrics_df = metrics_df.filter(F.col(column).isin(list(allowed_values)))
    suffix = F.regexp_extract(key, r",[^,]*\z", 0)
    stderr = _number(
        F.concat(
            F.left(key, F.length(key) - F.length(suffix)), F.lit(STDERR_MARKER), suffix
        )
    )
    score_cols = number_value(F.col("cell")).alias("score"), stderr.alias("stderr")
    return metrics_df.select(
        *SERIES_KEY, "model_name", "source_file", *score_cols
    ).dropna(subset="score")


def rank_latest_scores(series: DataFrame) -> DataFrame:
    """Rank models by latest score per task and metric key of ``build_score_series``, adding ``runs`` and ``place``."""
    latest = F.max(
        F.struct(file_name("source_file"), "source_file", "score", "stderr")
    ).alias("latest")
    model_runs = series.groupBy(*SERIES_KEY, "model_name").agg(
        F.count("*").alias("runs"), latest
    )
    latest_scores = model_runs.select(
        *SERIES_KEY,
        "model_name",
        "runs",
        "latest.source_file",
        "latest.score",
        "latest.stderr",
    )
    return with_rank(materialize(latest_scores), SERIES_KEY, "score")


def pivot_ranked_scores(
    ranked_df: DataFrame, max_keys: int = MAX_METRIC_KEYS
) -> DataFrame:
    """Pivot ``rank_latest_scores`` output to one row per model, with score, stderr and rank per task and metric key."""
    series_keys = ranked_df.select(*SERIES_KEY).distinct().limit(max_keys + 1).collect()
    if len(series_keys) > max_keys:
        raise ValueError(
            f"more than {max_keys} metric keys do not make a wide table; raise the limit or choose some"
        )
    fields = ("score", "stderr", "place")
    score_map = F.map_from_entries(
        F.collect_list(F.struct(F.array(*SERIES_KEY), F.struct(*fields)))
    )
    pivot_cols = (
        F.try_element_at("entries", F.lit([task, key]))[field].alias(
            f"{task}/{key}/{field}"
        )
        for task, key in sorted(series_keys)
        for field in fields
    )
    return (
        ranked_df.groupBy("model_name")
        .agg(score_map.alias("entries"))
        .orderBy("model_name")
        .select("model_name", *pivot_cols)
    )


def merge_standings(standings: DataFrame) -> DataFrame:
    """Merge ``standings`` from disjoint sets of documents. Relies on file names starting with the run timestamp."""
    latest = F.struct(
        file_name("source_file"), "source_file", "latest_score", "latest_stderr"
    )
    return (
        standings.groupBy(*MODEL_TASK_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            F.max("best_score").alias("best_score"),
            F.max(latest).alias("latest"),
        )
        .select(
            *MODEL_TASK_KEY,
            "runs",
            "best_score",
            "latest.source_file",
            "latest.latest_score",
            "latest.latest_stderr",
        )
    )


def standings(scores: DataFrame) -> DataFrame:
    """Return the number of scored ``runs``, the best score, and the latest score and its file per model and task."""
    single_runs = scores.dropna(subset=["model_name", "score"]).select(
        *MODEL_TASK_KEY,
        F.lit(1).alias("runs"),
        F.col("score").alias("best_score"),
        "source_file",
        F.col("score").alias("latest_score"),
        F.col("stderr").alias("latest_stderr"),
    )
    return merge_standings(single_runs)


def leaderboard(scores: DataFrame) -> DataFrame:
    """Return one row per model with its latest percentage score and rank on each benchmark."""
    ranked_df = with_rank(materialize(standings(scores)), ["task_name"], "latest_score")

    def get_task_value(task: str, name: str) -> Column:
        return F.max(F.when(F.col("task_name") == task, F.col(name)))

    return ranked_df.groupBy("model_name").agg(
        (100 * get_task_value(OPEN_QA, "latest_score")).alias("open_qa_pct"),
        (100 * get_task_value(OPEN_QA, "latest_stderr")).alias("open_qa_stderr_pct"),
        get_task_value(OPEN_QA, "place").alias("open_qa_place"),
        get_task_value(CHOICE, "latest_score").alias("choice_pct"),
        get_task_value(CHOICE, "place").alias("choice_place"),
    )
