"""Tests for batch inference, scoring and evaluation logs. All model responses are synthetic."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tagscope.jobs import evaluate
from tagscope.operators import samples
from tagscope.operators.inference import run_batch_inference
from tagscope.operators.items import ITEM_KEY
from tagscope.operators.stand_ins import STUB_MODEL_LOADERS
from tagscope.sources import eval_logs
from tagscope.sources.benchmarks import read_items
from tagscope.sources.tables import SAMPLES_SCHEMA, read_table, create_local_df
from tagscope.sources.workspace import materialize
from tests.support import (
    assert_rows,
    list_part_files,
    settings,
    get_shuffle_write_bytes,
    collect_tuples,
)


def _make_run_samples(
    spark,
    model: str,
    task: str,
    num_correct: int,
    num_samples: int,
    stamp: str = "20260101_000000",
):
    rows = [
        (model, stamp, task, item_id, "A", "A" if item_id < num_correct else "B")
        for item_id in range(num_samples)
    ]
    return create_local_df(spark, rows, SAMPLES_SCHEMA)


def _read_benchmark(spark, data_dir: str):
    return read_items(spark, data_dir), read_table(spark, data_dir, "item_images")


@pytest.mark.parametrize(
    ("task", "correct", "score", "stderr"),
    [
        ("open_qa", 119, 0.39666666666666667, 0.02829149642514491),
        ("open_qa", 135, 0.45, 0.028770804599878935),
        ("choice", 235, 78.33333333333333, None),
        ("choice", 207, 69.0, None),
    ],
)
def test_published_scores_match_known_values(spark, task, correct, score, stderr):
    scores = samples.compute_published_scores(
        _make_run_samples(spark, "m", task, correct, 300)
    )
    assert_rows(scores.select("score", "stderr"), [(score, stderr)], 1e-12)


def test_clustered_stderr_matches_hand_computed_value(spark):
    item_rows = [
        ("open_qa", item_id, image_id)
        for item_id, image_id in enumerate([1, 1, 3, 3, 2, 2])
    ]
    items = create_local_df(
        spark, item_rows, "task_name string, item_id long, image_id long"
    )
    scores = samples.compute_clustered_scores(
        _make_run_samples(spark, "m", "open_qa", 3, 6), items
    )
    assert_rows(
        scores.select("accuracy", "stderr", "clustered_stderr"),
        [(0.5, 0.223607, 0.235702)],
        1e-6,
    )


def test_predictions_are_independent_of_batch_size_and_partitioning(spark, odd_dir):
    unbatched = run_batch_inference(
        *_read_benchmark(spark, odd_dir), STUB_MODEL_LOADERS
    )
    assert_rows(
        run_batch_inference(
            *_read_benchmark(spark, odd_dir),
            STUB_MODEL_LOADERS,
            batch_size=4,
            partitions=3,
        ),
        collect_tuples(unbatched),
    )


def test_inference_loads_model_once_per_partition_and_respects_batch_size(
    spark, odd_dir
):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda prompts: [str(len(prompts))] * len(prompts)

    predictions = run_batch_inference(
        *_read_benchmark(spark, odd_dir),
        {"counter": load_model},
        batch_size=5,
        partitions=1,
    )
    assert_rows(predictions.select("prediction"), [("5",)] * 10 + [("3",)] * 3)
    assert load_count.value == 1


def test_smoke_run_fails_when_model_drops_responses(spark, odd_dir, tmp_path):
    with pytest.raises(Exception, match="0 replies to 1 prompts"):
        evaluate.run(
            *_read_benchmark(spark, odd_dir),
            {"mute": lambda: lambda prompts: []},
            f"{tmp_path}/logs",
        )
    assert not (tmp_path / "logs").exists()


def test_task_retries_log_each_item_exactly_once(spark, odd_dir, tmp_path):
    def load_flaky_model():
        processed_prompts = []

        def predict(prompts):
            if processed_prompts and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            processed_prompts.extend(prompts)
            return ["да"] * len(prompts)

        return predict

    items, images = _read_benchmark(spark, odd_dir)
    evaluate.run(items, images, {"flaky": load_flaky_model}, f"{tmp_path}/logs")
    logged_samples = eval_logs.read_completed_samples(spark, f"{tmp_path}/logs")
    assert_rows(
        logged_samples.select("task_name", "item_id"),
        collect_tuples(items.select("task_name", "item_id")),
    )


def test_unknown_tasks_are_rejected(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown tasks"):
        evaluate.run(
            *_read_benchmark(spark, odd_dir),
            STUB_MODEL_LOADERS,
            f"{tmp_path}/logs",
            tasks=["choise"],
        )


def test_limited_run_and_smoke_run_are_logged_separately(spark, data_dir, tmp_path):
    items, images = _read_benchmark(spark, data_dir)
    evaluate.run(
        items,
        images,
        STUB_MODEL_LOADERS,
        f"{tmp_path}/logs",
        ["choice"],
        limit=20,
        run_stamp="20260102_030405",
    )
    for subdir, task, num_samples in (
        ("logs", "choice", 20),
        ("logs_smoke", "open_qa", 8),
    ):
        sample_counts = (
            eval_logs.read_completed_samples(spark, f"{tmp_path}/{subdir}")
            .groupBy("model_name", "task_name")
            .count()
        )
        assert_rows(
            sample_counts, [(model, task, num_samples) for model in STUB_MODEL_LOADERS]
        )
    document = json.loads(
        (tmp_path / "logs" / "model_a" / "20260102_030405_results.json").read_text()
    )
    assert 0 <= document["results"]["choice"]["gpt_eval_score,none"] <= 100
    assert document["results"]["choice"]["gpt_eval_score_stderr,none"] == "N/A"


def test_logged_samples_round_trip_without_duplicates(spark, odd_dir, tmp_path):
    eval_samples = read_table(spark, odd_dir, "eval_samples")
    evaluate.write_run_logs(eval_samples, str(tmp_path))
    assert_rows(
        eval_logs.read_completed_samples(spark, str(tmp_path)),
        collect_tuples(eval_samples.distinct()),
    )


def test_rewriting_run_overwrites_only_that_run(spark, tmp_path):
    other_run = _make_run_samples(spark, "m", "open_qa", 1, 2, stamp="1")
    first_attempt = _make_run_samples(spark, "m", "open_qa", 0, 5, stamp="2").union(
        _make_run_samples(spark, "m", "choice", 0, 5, stamp="2")
    )
    evaluate.write_run_logs(other_run.union(first_attempt), str(tmp_path))
    other_run_files = list_part_files(tmp_path / "samples" / "model=m" / "run=1")
    second_attempt = _make_run_samples(spark, "m", "open_qa", 3, 3, stamp="2")
    evaluate.write_run_logs(second_attempt, str(tmp_path))
    assert (
        other_run_files
        and list_part_files(tmp_path / "samples" / "model=m" / "run=1")
        == other_run_files
    )
    assert_rows(
        eval_logs.read_documents(spark, str(tmp_path)).select("run_stamp", "score"),
        [("1", 0.5), ("2", 1.0)],
    )
    assert_rows(
        eval_logs.read_sample_files(spark, str(tmp_path)),
        collect_tuples(other_run.union(second_attempt)),
    )


def test_interrupted_evaluation_resumes_without_recomputing_saved_chunks(
    spark, odd_dir, tmp_path, monkeypatch
):
    prompt_count = spark.sparkContext.accumulator(0)
    original_add_samples = eval_logs.add_samples
    write_roots = []

    def predict(prompts):
        prompt_count.add(len(prompts))
        return ["да"] * len(prompts)

    def fail_on_fourth_chunk(predictions, root):
        write_roots.append(root)
        if write_roots.count(log_dir) == 4:
            raise InterruptedError("made-up stop")
        original_add_samples(predictions, root)

    (items, images), log_dir = _read_benchmark(spark, odd_dir), f"{tmp_path}/logs"
    models = {"first": lambda: predict, "org/вторая *%": lambda: predict}
    monkeypatch.setattr(eval_logs, "add_samples", fail_on_fourth_chunk)
    with pytest.raises(InterruptedError):
        evaluate.run(items, images, models, log_dir, chunk_size=7)
    saved_count = eval_logs.read_sample_files(spark, log_dir).count()
    prompts_before_resume = prompt_count.value
    assert 13 < saved_count < 26 and eval_logs.read_documents(spark, log_dir).isEmpty()

    scores = evaluate.run(items, images, models, log_dir, chunk_size=7)
    assert prompt_count.value - prompts_before_resume == 26 - saved_count
    assert_rows(scores.agg(F.sum("samples"), F.count_distinct("run_stamp")), [(26, 1)])
    expected = [
        (model, *key)
        for model in models
        for key in collect_tuples(items.select(*ITEM_KEY))
    ]
    assert_rows(
        eval_logs.read_completed_samples(spark, log_dir).select(
            "model_name", *ITEM_KEY
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("questions", "wanted"), [(8, 8), (3_000, 100)], ids=["smoke", "full"]
)
def test_shuffles_only_referenced_images_without_per_question_duplication(
    spark, questions, wanted
):
    random_bytes_expr = "unhex(array_join(transform(sequence(1, 160), n -> sha2(concat(id, ':', n), 512)), ''))"
    images = spark.range(500).selectExpr(
        "id AS image_id", f"{random_bytes_expr} AS image_bytes"
    )
    items = spark.range(questions).selectExpr(
        "'open_qa' AS task_name",
        "id AS item_id",
        f"id % {wanted} AS image_id",
        "'?' AS question",
        "'' AS answer",
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        predictions = run_batch_inference(
            items.withColumn("choices", F.lit(None).cast("array<string>")),
            images,
            STUB_MODEL_LOADERS,
        )
        assert predictions.toArrow().drop_null().num_rows == 2 * questions
    assert (
        wanted * 10_240 < get_shuffle_write_bytes(predictions) < 1.2 * wanted * 10_240
    )


def test_questions_for_hot_image_are_split_across_partitions(spark, odd_dir):
    items, images = _read_benchmark(spark, odd_dir)
    skewed_items = items.limit(1).withColumns(
        {"image_id": F.lit(1), "item_id": F.explode(F.expr("sequence(1, 4000)"))}
    )
    predictions = run_batch_inference(
        materialize(skewed_items),
        images,
        {"only": STUB_MODEL_LOADERS["model_a"]},
        partitions=4,
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(
            predictions.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_600


def test_resume_predicts_only_missing_items_and_is_idempotent(spark, odd_dir, tmp_path):
    prompt_count = spark.sparkContext.accumulator(0)

    def load_model(model_name):
        def predict(prompts):
            prompt_count.add(len(prompts))
            return [model_name] * len(prompts)

        return predict

    sample_log = evaluate.SampleLog(spark, str(tmp_path))
    sample_log.start_from(
        _make_run_samples(spark, "early", "choice", 0, 3).union(
            _make_run_samples(spark, "late", "choice", 0, 7)
        )
    )
    for _ in range(2):
        sample_log.resume(*_read_benchmark(spark, odd_dir), load_model)
        resumed = (
            sample_log.table.read()
            .filter(F.col("origin") == "resumed")
            .select("prediction", "item_id")
        )
        assert_rows(
            resumed, [("late", 7), *(("early", item_id) for item_id in range(3, 8))]
        )
        assert prompt_count.value == 6


def test_images_are_not_rescanned_per_chunk(spark, odd_dir, tmp_path):
    (items, images), rows_read = _read_benchmark(
        spark, odd_dir
    ), spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_images = images.mapInArrow(count_rows_read, images.schema)
    models = {"only": STUB_MODEL_LOADERS["model_a"]}
    evaluate.run(items, instrumented_images, models, f"{tmp_path}/logs", chunk_size=4)
    # One scan for the smoke run and one shared by all chunks.
    assert rows_read.value <= 2 * images.count()
    logged_samples = eval_logs.read_completed_samples(spark, f"{tmp_path}/logs").select(
        *ITEM_KEY, "prediction"
    )
    assert_rows(
        logged_samples,
        collect_tuples(
            run_batch_inference(items, images, models).select(*ITEM_KEY, "prediction")
        ),
    )


def test_inference_respects_partition_count_below_session_default(spark, odd_dir):
    predictions = run_batch_inference(
        *_read_benchmark(spark, odd_dir),
        {"only": STUB_MODEL_LOADERS["model_a"]},
        partitions=2,
    )
    assert predictions.rdd.getNumPartitions() == 2
