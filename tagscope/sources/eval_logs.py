"""Readers and writers for evaluation run logs.

::

    <root>/<model>/<run_stamp>_results.json
    <root>/samples/model=<model>/run=<run_stamp>/task=<task>/chunk=<id>/part-*.json

A run's result document is written after its samples, and lists the tasks in the run.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.answers import main_metric_key
from tagscope.functions.json_values import number_value
from tagscope.functions.paths import encode_path_segment
from tagscope.operators.balance import broadcast_if_small
from tagscope.operators.results import RESULT_SUFFIX
from tagscope.operators.samples import RUN_KEY
from tagscope.sources import storage, tables
from tagscope.sources.result_tree import read_result_tree

NOT_COMPUTED = "N/A"
_RUN_FOLDERS = {"model": "model_name", "run": "run_stamp"}
_DOCUMENT = "results map<string, map<string, string>>, config struct<model: string>, date string"


def _dynamic_overwrite_writer(rows: DataFrame, *folders: str) -> DataFrameWriter:
    return (
        rows.write.partitionBy(*folders)
        .mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
    )


def _with_run_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            partition_col: encode_path_segment(source_col)
            for partition_col, source_col in _RUN_FOLDERS.items()
        }
    )


def initialize_runs(runs: DataFrame, root: str) -> None:
    """Overwrite each ``model_name`` and ``run_stamp`` partition, including all its tasks, with a start-time marker."""
    if storage.exists(runs.sparkSession, f"{root}/samples"):
        partitions = _with_run_partition_columns(runs).select(*_RUN_FOLDERS).distinct()
        markers = partitions.withColumn(
            "note", F.concat(F.lit("begun at epoch second "), F.unix_timestamp())
        )
        _dynamic_overwrite_writer(markers, *_RUN_FOLDERS).text(f"{root}/samples")


def add_samples(samples: DataFrame, root: str) -> None:
    """Append the samples to their runs as a new chunk. A chunk partition becomes visible only once it is complete."""
    partition_cols = {
        "task": encode_path_segment("task_name"),
        "chunk": F.lit(uuid.uuid4().hex),
    }
    writer = _dynamic_overwrite_writer(
        _with_run_partition_columns(samples).withColumns(partition_cols),
        *_RUN_FOLDERS,
        *partition_cols,
    )
    writer.json(f"{root}/samples", ignoreNullFields=False)


def write_documents(scores: DataFrame, root: str) -> None:
    """Write each run's result document from its per-task ``score`` and ``stderr``."""
    not_computed = F.lit(NOT_COMPUTED).cast("variant")
    stderr = F.coalesce(F.col("stderr").cast("variant"), not_computed)
    metrics = F.create_map(
        *(F.lit("alias"), F.col("task_name").cast("variant")),
        *(main_metric_key(), F.col("score").cast("variant")),
        *(main_metric_key("_stderr"), stderr),
        *(main_metric_key("_stderr_clt"), stderr),
        *(main_metric_key("_stderr_clustered"), not_computed),
    )
    runs = scores.groupBy("model_name", "run_stamp").agg(
        F.map_from_entries(F.collect_list(F.struct("task_name", metrics))).alias(
            "tasks"
        )
    )
    task_names = F.sort_array(F.map_keys("tasks"))
    document = F.struct(
        F.map_from_arrays(
            task_names, F.transform(task_names, lambda name: F.col("tasks")[name])
        ).alias("results"),
        F.struct(F.col("model_name").alias("model")).alias("config"),
        F.col("run_stamp").alias("date"),
    )
    files = runs.select(
        encode_path_segment("model_name").alias("folder"),
        F.concat(encode_path_segment("run_stamp"), F.lit(RESULT_SUFFIX)).alias("name"),
        F.to_json(document, {"pretty": "true"}).alias("text"),
    )
    storage.write_named_files(files, root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read result documents as one row per model, run and task, with its main ``metric_key``, ``score`` and ``stderr``."""
    document = F.from_json("body", _DOCUMENT, {"mode": "FAILFAST"})
    documents = read_result_tree(spark, root).select(F.inline(F.array(document)))
    tasks = documents.select("*", F.explode("results").alias("task_name", "metrics"))
    return tasks.select(
        F.col("config.model").alias("model_name"),
        F.col("date").alias("run_stamp"),
        "task_name",
        main_metric_key().alias("metric_key"),
        number_value(F.try_element_at("metrics", main_metric_key())).alias("score"),
        number_value(F.try_element_at("metrics", main_metric_key("_stderr"))).alias(
            "stderr"
        ),
    )


def _read_records(spark: SparkSession, folders: list[str]) -> DataFrame:
    reader = spark.read.schema(tables.SAMPLES_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="part-*.json"
    )
    return reader.json(folders, mode="FAILFAST")


def read_sample_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all sample logs with the schema of the ``eval_samples`` table."""
    return _read_records(spark, [storage.require_exists(spark, f"{root}/samples")])


def read_run_samples(runs: DataFrame, root: str) -> DataFrame:
    """Read the samples logged so far by a few runs, finished or not, without listing other runs' partitions."""
    spark = runs.sparkSession
    partitions = _with_run_partition_columns(runs).collect()
    relative_paths = [
        f"/samples/model={partition.model}/run={partition.run}"
        for partition in partitions
    ]
    # Of the characters allowed in an encoded path segment, Spark escapes these two in partition directory names.
    escaped_paths = [
        root + path.replace("%", "%25").replace("*", "%2A") for path in relative_paths
    ]
    return _read_records(
        spark, [path for path in escaped_paths if storage.exists(spark, path)]
    )


def read_completed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Read the samples that have a matching result document, excluding runs that never finished."""
    completed_runs = broadcast_if_small(read_documents(spark, root).select(*RUN_KEY))
    return read_sample_files(spark, root).join(completed_runs, RUN_KEY, "left_semi")
