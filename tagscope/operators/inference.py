"""Distributed batch inference of caller-supplied models over benchmark items."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagscope.functions.answers import TASKS
from tagscope.operators.balance import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    get_shuffle_partitions,
)
from tagscope.operators.items import ITEM_KEY, filter_by_tasks
from tagscope.operators.samples import RUN_KEY, SAMPLE_KEY, get_latest_run_stamps


class Prompt(NamedTuple):
    """The model input for one item. ``choices`` is None for an open-ended question."""

    image: bytes | None
    question: str | None
    choices: list[str | None] | None


Predictor = Callable[[Sequence[Prompt]], Sequence[str | None]]
# Loads a model inside a task. Only this function is sent to the executors, never the weights.
ModelLoader = Callable[[], Predictor]

_PROMPT_COLUMNS = ("image_bytes", "question", "choices")
_MIN_ITEMS_PER_REPLICA = 32
_GROUPS_PER_TASK = 16
_MAX_PUSHDOWN_IDS = 100


def infer(
    requests: DataFrame, load_model: Callable[[str], Predictor], batch_size: int = 1
) -> DataFrame:
    """Replace each row's image, question and choices with the ``prediction`` of its ``model_name``.

    A task keeps one model in memory at a time and reloads whenever ``model_name`` changes, so rows
    of the same model should be contiguous.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    passthrough_schema = requests.drop(*_PROMPT_COLUMNS).schema
    passthrough_cols = passthrough_schema.names

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_model, predictor = None, None
        for batch in batches:
            prompts = map(
                Prompt, *(batch[name].to_pylist() for name in _PROMPT_COLUMNS)
            )
            predictions = []
            for model, rows in itertools.groupby(
                zip(batch["model_name"].to_pylist(), prompts), itemgetter(0)
            ):
                if model != loaded_model:
                    del predictor
                    loaded_model, predictor = model, load_model(model)
                while chunk := [
                    prompt for _, prompt in itertools.islice(rows, batch_size)
                ]:
                    responses = predictor(chunk)
                    if len(responses) != len(chunk):
                        raise ValueError(
                            f"{model} gave {len(responses)} replies to {len(chunk)} prompts"
                        )
                    predictions.extend(responses)
            yield batch.select(passthrough_cols).append_column(
                "prediction", pa.array(predictions, pa.string())
            )

    return requests.mapInArrow(
        predict_batches,
        StructType([*passthrough_schema, StructField("prediction", StringType())]),
    )


def _repartition_with_images(
    items: DataFrame, images: DataFrame, partitions: int | None
) -> DataFrame:
    """Repartition the items evenly, then join their images within each partition.

    Items that share an image are co-located, so the image is shuffled once. An image with too many
    items for one task is salted and replicated per salt value. If only a few images are needed, the
    rest are filtered out before the shuffle.
    """
    num_partitions = partitions or get_shuffle_partitions(items)
    # Ids of a different type would hash differently, and the join would then reshuffle both sides.
    items = items.withColumn(
        "image_id", F.col("image_id").cast(images.schema["image_id"].dataType)
    )
    top_images = (
        items.groupBy("image_id")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_BROADCAST_ROWS)
        .toArrow()
    )
    if top_images.num_rows <= _MAX_PUSHDOWN_IDS:
        images = images.filter(
            F.col("image_id").isin(top_images["image_id"].to_pylist())
        )
    items_per_replica = max(
        _MIN_ITEMS_PER_REPLICA,
        int(top_images["count"].to_numpy().sum())
        // (_GROUPS_PER_TASK * num_partitions),
    )
    item_counts = items.sparkSession.createDataFrame(top_images)
    replica_counts = F.broadcast(
        item_counts.select(
            "image_id", F.ceil(F.col("count") / items_per_replica).alias("copies")
        )
    )
    num_replicas = F.coalesce("copies", F.lit(1))
    required_images = images.join(
        replica_counts,
        "image_id",
        "inner" if top_images.num_rows < MAX_BROADCAST_ROWS else "left",
    )
    replicated_images = required_images.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    salted_items = items.join(replica_counts, "image_id", "left").withColumn(
        "copy_no", F.pmod(F.xxhash64(*ITEM_KEY), num_replicas)
    )
    join_key = ["image_id", "copy_no", "_task"]
    partition_id = F.pmod(F.hash("image_id", "copy_no"), F.lit(num_partitions))
    # Joining two hash-partitioned inputs would raise their partition count to the session's shuffle partitions.
    join_inputs = (
        df.drop("copies").withColumn("_task", partition_id)
        for df in (salted_items, replicated_images)
    )
    salted_items, replicated_images = (
        df.repartitionById(num_partitions, "_task") for df in join_inputs
    )
    requests = (
        salted_items.join(replicated_images.hint("merge"), join_key, "left")
        .drop(*join_key)
        .withColumnRenamed("answer", "target_text")
    )
    # Spark does not keep a join in a single partition by itself.
    return requests.coalesce(1) if num_partitions == 1 else requests


def run_batch_inference(
    items: DataFrame,
    images: DataFrame,
    models: Mapping[str, ModelLoader],
    batch_size: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Return one ``prediction`` per model and item, with the item's answer as ``target_text``.

    Inference costs far more than I/O, so the items are distributed evenly over ``partitions`` tasks
    per model (by default the session's shuffle partitions), regardless of how many share an image.
    """
    if not models:
        raise ValueError("at least one model is needed")
    requests = _repartition_with_images(items, images, partitions)
    requests_per_model = [
        requests.select(F.lit(name).alias("model_name"), "*") for name in models
    ]
    return infer(
        reduce(DataFrame.unionByName, requests_per_model),
        lambda name: models[name](),
        batch_size,
    )


def infer_missing(
    samples: DataFrame,
    items: DataFrame,
    images: DataFrame,
    load_model: Callable[[str], Predictor],
    batch_size: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Backfill samples for the items missing from each model's latest run of a task. Expects a deduplicated log."""
    latest_runs = broadcast_if_small(
        get_latest_run_stamps(filter_by_tasks(samples, TASKS))
    )
    expected_samples = items.select(*ITEM_KEY).join(latest_runs, "task_name")
    missing_samples = expected_samples.join(
        samples.join(latest_runs, RUN_KEY, "left_semi"), SAMPLE_KEY, "left_anti"
    )
    requests = _repartition_with_images(
        missing_samples.join(items, ITEM_KEY), images, partitions
    )
    return infer(requests.sortWithinPartitions("model_name"), load_model, batch_size)
