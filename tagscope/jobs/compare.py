"""Model comparison tables built from result files or sample logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import results
from tagscope.operators.comparisons import (
    compare_on_shared_items,
    pivot_scores_by_model,
)
from tagscope.sources.csv_files import read_csv_cells, write_csv
from tagscope.sources.incremental import UpsertTable
from tagscope.sources.workspace import materialize, release_materialized


class InvalidResultFileError(ValueError):
    """Raised in strict mode when a result file is not a valid result document."""


def write_comparison_table(
    files: DataFrame,
    root: str,
    table_dir: str,
    rejects_dir: str,
    strict: bool = False,
    max_keys: int = results.MAX_METRIC_KEYS,
) -> list[str]:
    """Write a CSV with one row per document and task and one column per metric key. Returns the metric keys.

    Invalid documents are listed in ``rejects_dir``. With ``strict``, they fail the job instead, before
    any output is overwritten.
    """
    parsed_df = materialize(results.parse_files(files, root).drop("body"))
    invalid_df = results.filter_broken_files(parsed_df).select("file_path")
    if strict and (first_invalid := invalid_df.first()):
        raise InvalidResultFileError(first_invalid.file_path)
    tasks_df = results.explode_tasks(parsed_df)
    metric_keys = results.collect_metric_keys(tasks_df, max_keys)
    write_csv(invalid_df, rejects_dir)
    write_csv(
        results.pivot_metrics(
            tasks_df.orderBy("source_file", "task_name"), metric_keys
        ),
        table_dir,
    )
    return metric_keys


def read_comparison_cells(
    spark: SparkSession, table_dir: str, metric_keys: Sequence[str]
) -> DataFrame:
    """Read a comparison table and unpivot it to one typed row per metric cell, including empty cells."""
    cells = F.col("cells")
    cells_by_key = F.map_from_arrays(
        F.lit(list(metric_keys)).cast("array<string>"),
        F.slice(cells, 3, len(metric_keys)),
    )
    return results.cast_metric_values(
        read_csv_cells(spark, table_dir, len(metric_keys) + 2).select(
            cells[0].alias("source_file"),
            F.coalesce(cells[1], F.lit("")).alias("task_name"),
            F.explode(cells_by_key).alias("metric_key", "cell"),
        )
    )


def write_leaderboard(
    files: DataFrame,
    root: str,
    output_dir: str,
    tasks: Sequence[str] = (),
    metric_keys: Sequence[str] = (),
    max_keys: int = results.MAX_METRIC_KEYS,
) -> DataFrame:
    """Overwrite the ``series``, ``leaderboard`` and ``rejects`` CSVs. Returns the ``rank_latest_scores`` result.

    The series contains the scores of every run, and the leaderboard contains each model's latest scores.
    Both are filtered to ``tasks`` and ``metric_keys`` when these are given.
    """
    parsed_df = materialize(results.parse_files(files, root).drop("body"))
    series_df = results.build_score_series(
        results.explode_tasks(parsed_df), tasks, metric_keys
    )
    ranked_df = materialize(results.rank_latest_scores(series_df))
    write_csv(
        results.pivot_ranked_scores(ranked_df, max_keys), f"{output_dir}/leaderboard"
    )
    write_csv(series_df, f"{output_dir}/series")
    write_csv(
        results.filter_broken_files(parsed_df).select("file_path"),
        f"{output_dir}/rejects",
    )
    release_materialized(parsed_df)
    return ranked_df


def write_model_comparison(samples: DataFrame, table_dir: str) -> DataFrame:
    """Score all models on their shared items and write a CSV with one row per model. Returns the scores."""
    scores = materialize(compare_on_shared_items(samples))
    write_csv(pivot_scores_by_model(scores).orderBy("model_name"), table_dir)
    return scores


class StoredMetrics:
    """Long-format table of typed metrics from all result files ingested so far."""

    _SCHEMA = (
        "source_file string, task_name string, metric_key string, model_name string, "
        "number_value double, text_value string, digest string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, ["source_file"])

    def merge(self, files: DataFrame, root: str = results.LOG_ROOT) -> None:
        """Upsert metrics for new and changed files, replacing their old rows. Skips the write if nothing changed."""
        digests = files.select(
            F.col("file_path").alias("source_file"), F.sha2("body", 256).alias("digest")
        )
        changed_digests = materialize(
            digests.join(self._table.read(), ["source_file", "digest"], "left_anti")
        )
        if not changed_digests.isEmpty():
            changed_files = files.join(
                changed_digests,
                files.file_path == changed_digests.source_file,
                "left_semi",
            )
            metrics = results.long_metrics(
                results.explode_tasks(results.parse_files(changed_files, root))
            )
            # Store the digest in a separate row so that a file with no metrics left still replaces its old rows.
            self._table.append(
                metrics.unionByName(changed_digests, allowMissingColumns=True)
            )
        release_materialized(changed_digests)

    def read(self) -> DataFrame:
        return self._table.read().filter(F.col("metric_key").isNotNull()).drop("digest")
