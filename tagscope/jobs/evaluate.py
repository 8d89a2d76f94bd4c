"""Evaluation jobs that run inference on benchmark items, score the predictions and log both."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.answers import OPEN_QA, TASKS
from tagscope.operators.balance import get_shuffle_partitions
from tagscope.operators.inference import (
    ModelLoader,
    Predictor,
    run_batch_inference,
    infer_missing,
)
from tagscope.operators.items import (
    ITEM_KEY,
    SMOKE_TEST_SIZE,
    select_eval_subset,
    filter_by_tasks,
)
from tagscope.operators.samples import compute_published_scores
from tagscope.sources import eval_logs, storage, tables
from tagscope.sources.incremental import IncrementalTable
from tagscope.sources.workspace import materialize, release_materialized

ITEMS_PER_CHUNK = 50_000
# Each chunk reloads the model, so cap the chunk count and use larger chunks for very large benchmarks.
MAX_CHUNKS = 32
_LAST_RUN_FILE = "_last_run.json"


def write_run_logs(samples: DataFrame, log_dir: str) -> DataFrame:
    """Write deduplicated samples and their scores, overwriting earlier attempts at those runs. Returns the scores."""
    scores = compute_published_scores(samples)
    eval_logs.initialize_runs(samples, log_dir)
    eval_logs.add_samples(samples.distinct(), log_dir)
    eval_logs.write_documents(scores, log_dir)
    return scores


def run(
    items: DataFrame,
    images: DataFrame,
    models: Mapping[str, ModelLoader],
    log_dir: str,
    tasks: Sequence[str] = TASKS,
    batch_size: int = 1,
    limit: int | None = None,
    partitions: int | None = None,
    run_stamp: str | None = None,
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Evaluate the models on all items in ``tasks``, or on the first ``limit`` per task. Returns the scores.

    A smoke test on a few open QA items runs first, so that a model that cannot load or predict
    fails before the full run starts. Its logs are written to ``<log_dir>_smoke``.

    Predictions are logged per model in chunks of about ``chunk_size`` items. If the last run in ``log_dir``
    was interrupted and used the same models, tasks and limit, it is resumed and only the remaining items
    are evaluated. Passing a different ``run_stamp`` starts a new run. Each chunk reads only its own items
    and images, and runs in ``partitions`` Spark tasks. By default, the session's shuffle partitions are
    divided among the chunks, without reducing a chunk's partition count so far that cores are left idle.
    """
    spark = items.sparkSession
    task_items = filter_by_tasks(items, tasks)
    settings = {"models": sorted(models), "tasks": sorted(tasks), "limit": limit}
    resumable_stamp = _find_resumable_run(spark, log_dir, settings)
    stamp = (
        run_stamp
        or resumable_stamp
        or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    )
    runs = tables.create_local_df(
        spark, [(name, stamp) for name in models], "model_name string, run_stamp string"
    )

    def predict(
        items_df: DataFrame,
        images_df: DataFrame,
        loaders: Mapping[str, ModelLoader],
        num_partitions: int,
    ) -> DataFrame:
        predictions = run_batch_inference(
            items_df.drop("item_no"), images_df, loaders, batch_size, num_partitions
        )
        return predictions.withColumn("run_stamp", F.lit(stamp))

    def save_run_state(finished: bool) -> None:
        state = {"run_stamp": stamp, "settings": settings, "finished": finished}
        storage.write_small_file(
            spark, f"{log_dir}/{_LAST_RUN_FILE}", json.dumps(state)
        )

    if stamp != resumable_stamp:
        smoke_items = spark.createDataFrame(
            select_eval_subset(
                filter_by_tasks(items, [OPEN_QA]), SMOKE_TEST_SIZE
            ).toArrow()
        )
        write_run_logs(
            spark.createDataFrame(predict(smoke_items, images, models, 1).toArrow()),
            f"{log_dir.rstrip('/')}_smoke",
        )
        eval_logs.initialize_runs(runs, log_dir)
        save_run_state(finished=False)
    eval_items = (
        task_items
        if limit is None
        else materialize(select_eval_subset(task_items, limit))
    )
    logged_samples = (
        eval_logs.read_run_samples(runs, log_dir) if stamp == resumable_stamp else None
    )
    num_chunks = min(math.ceil(eval_items.count() / chunk_size), MAX_CHUNKS) or 1
    shuffle_partitions = get_shuffle_partitions(items)
    chunk_partitions = partitions or min(
        shuffle_partitions,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(shuffle_partitions / num_chunks),
        ),
    )
    chunk_id = F.pmod(
        F.xxhash64(F.col("image_id").cast(images.schema["image_id"].dataType)),
        F.lit(num_chunks),
    )
    materialized_dfs = []

    def split_into_chunks(df: DataFrame) -> list[DataFrame]:
        if num_chunks == 1:
            return [df]
        materialized_dfs.append(
            materialize(
                df.withColumn("_chunk", chunk_id).hint("rebalance", "_chunk"),
                ["_chunk"],
            )
        )
        return [
            materialized_dfs[-1].filter(F.col("_chunk") == chunk).drop("_chunk")
            for chunk in range(num_chunks)
        ]

    image_chunks = split_into_chunks(images)
    item_chunks = None if logged_samples else split_into_chunks(eval_items)
    for name, loader in models.items():
        pending_chunks = item_chunks or split_into_chunks(
            eval_items.join(
                logged_samples.filter(F.col("model_name") == name),
                ITEM_KEY,
                "left_anti",
            )
        )
        for item_chunk, image_chunk in zip(pending_chunks, image_chunks):
            eval_logs.add_samples(
                predict(item_chunk, image_chunk, {name: loader}, chunk_partitions),
                log_dir,
            )
    release_materialized(*materialized_dfs)
    # Small enough to collect to the driver: one row per model and task.
    scores = spark.createDataFrame(
        compute_published_scores(eval_logs.read_run_samples(runs, log_dir)).toArrow()
    )
    eval_logs.write_documents(scores, log_dir)
    save_run_state(finished=True)
    return scores


def _find_resumable_run(
    spark: SparkSession, log_dir: str, settings: dict
) -> str | None:
    """Return the last run's stamp if that run is unfinished and used the same settings, otherwise None."""
    if not storage.exists(spark, f"{log_dir}/{_LAST_RUN_FILE}"):
        return None
    last_run = json.loads(storage.read_small_file(spark, f"{log_dir}/{_LAST_RUN_FILE}"))
    return (
        last_run["run_stamp"]
        if last_run["settings"] == settings and not last_run["finished"]
        else None
    )


class SampleLog:
    """Persistent sample log that supports resuming unfinished runs. ``origin`` is ``logged`` or ``resumed``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalTable(
            spark, path, f"{tables.SAMPLES_SCHEMA}, origin string"
        )

    def start_from(self, samples: DataFrame) -> None:
        self.table.replace(samples.distinct().withColumn("origin", F.lit("logged")))

    def resume(
        self,
        items: DataFrame,
        images: DataFrame,
        load_model: Callable[[str], Predictor],
        batch_size: int = 1,
        partitions: int | None = None,
    ) -> None:
        """Append predictions for items missing from the latest runs. ``load_model`` takes a model name."""
        predictions = infer_missing(
            self.table.read(), items, images, load_model, batch_size, partitions
        )
        self.table.append(predictions.withColumn("origin", F.lit("resumed")))
