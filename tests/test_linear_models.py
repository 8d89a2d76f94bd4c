"""Tests for the ridge and SGD solvers against brute-force references, and for the training job."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagscope.functions.csv_lines import MISSING_TOKENS
from tagscope.jobs import train_model
from tagscope.operators import ridge, sgd
from tagscope.operators.pairs import build_labelled_texts
from tagscope.operators.vocabulary import Vocabulary
from tagscope.plans import features, streams
from tagscope.sources.models import load_model, load_tag_model
from tagscope.sources.staging import stage_dataset
from tagscope.sources.tables import read_ratings_and_tags, create_local_df
from tagscope.sources.workspace import materialize
from tests import brute_force
from tests.support import assert_rows

TAG_STATS_SCHEMA = "tag string, pairs long, rating_sum double, rating_squares double"


def _optimal_predictions(pairs: pd.DataFrame, idf: dict) -> list[tuple]:
    if pairs.empty:
        return []
    weights = brute_force.ridge(
        brute_force.build_design_matrix(pairs.tag, idf), pairs.rating
    )
    tags = sorted(set(pairs.tag))
    counts = [int((pairs.tag == tag).sum()) for tag in tags]
    return list(
        zip(
            tags,
            counts,
            (brute_force.build_design_matrix(tags, idf) @ weights).tolist(),
        )
    )


def _objective(matrix: np.ndarray, ratings, weights: np.ndarray) -> float:
    return (
        brute_force.rmse(matrix @ weights - ratings) ** 2 / 2
        + 0.00005 * weights[:-1] @ weights[:-1]
    )


def _fraction_of_gap_closed(matrix: np.ndarray, ratings, weights: np.ndarray) -> float:
    baseline = np.var(ratings) / 2
    optimum = _objective(matrix, ratings, brute_force.ridge(matrix, ratings))
    return (baseline - _objective(matrix, ratings, weights)) / (baseline - optimum)


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return materialize(build_labelled_texts(*read_ratings_and_tags(spark, data_dir)))


@pytest.fixture(scope="module")
def vocabulary(spark, data_dir):
    return load_tag_model(spark, data_dir).vocabulary


def test_streaming_model_refresh_matches_full_batch_fit(spark, any_dir):
    expected = _optimal_predictions(
        brute_force.load_labelled_pairs(any_dir), brute_force.load_saved_idf(any_dir)
    )
    assert_rows(streams.stream_model_refresh(spark, any_dir), expected)


def test_cross_validation_requires_at_least_two_folds(spark, odd_dir):
    ratings_df, tags_df = read_ratings_and_tags(spark, odd_dir)
    assert ridge.cross_validate(
        ratings_df.where("user_id = 1"),
        tags_df,
        load_tag_model(spark, odd_dir).vocabulary,
    ).isEmpty()


def test_ridge_handles_vocabulary_too_large_for_dense_moment_matrix(spark):
    vocab_size = 50_000
    terms = [f"t{index:05d}" for index in range(vocab_size)]
    ratings = 1.0 + np.arange(vocab_size) % 5
    tag_stats_df = create_local_df(
        spark,
        [(term, 1, rating, rating**2) for term, rating in zip(terms, ratings)],
        TAG_STATS_SCHEMA,
    )
    model = ridge.fit_ridge(tag_stats_df, Vocabulary(terms, np.ones(vocab_size)))
    assert model.intercept == pytest.approx(3.0)
    assert np.allclose(
        model.coef, (ratings - 3) / (1 + ridge.DEFAULT_PENALTY * vocab_size)
    )


@pytest.mark.parametrize("shards", [1, sgd.SgdSettings().shards])
def test_sgd_closes_most_of_the_optimality_gap(data_dir, texts, vocabulary, shards):
    pairs = brute_force.load_labelled_pairs(data_dir)
    matrix = brute_force.build_design_matrix(
        pairs.tag, brute_force.load_saved_idf(data_dir)
    )
    model = sgd.fit_sgd(texts, vocabulary, sgd.SgdSettings(shards=shards)).model
    assert (
        _fraction_of_gap_closed(
            matrix, pairs.rating, np.append(model.coef, model.intercept)
        )
        > 0.7
    )


def test_sgd_uses_multiple_partitions_on_small_input(texts, vocabulary, monkeypatch):
    original_run_pass = sgd._run_pass
    partition_counts = []

    def record_partition_count(shards_df, *args):
        partition_counts.append(
            shards_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_run_pass(shards_df, *args)

    monkeypatch.setattr(sgd, "_run_pass", record_partition_count)
    sgd.fit_sgd(texts, vocabulary, sgd.SgdSettings(max_passes=1))
    assert partition_counts == [8, 8]


def test_sgd_is_stable_on_skewed_tags(spark):
    rows = [
        ("hot", 30_000, 30_000 * 4.5, 30_000 * 4.5**2),
        ("cold", 300, 300.0, 300.0),
        ("?", 3_000, 9e3, 27e3),
    ]
    tag_stats_df = create_local_df(spark, rows, TAG_STATS_SCHEMA)
    vocabulary = Vocabulary(["cold", "hot"], np.ones(2))
    sgd_model = sgd.fit_sgd(tag_stats_df, vocabulary).model
    ridge_model = ridge.fit_ridge(tag_stats_df, vocabulary)
    assert sgd_model.intercept + sgd_model.coef == pytest.approx(
        ridge_model.intercept + ridge_model.coef, abs=0.1
    )


def test_sgd_resumed_from_checkpoint_matches_uninterrupted_run(
    texts, vocabulary, tmp_path, monkeypatch
):
    checkpoint_path = tmp_path / "progress.json"
    settings = sgd.SgdSettings(max_passes=4)
    original_run_pass = sgd._run_pass
    started_passes = []

    def interrupt_third_pass(shards_df, weights, pass_number, *args):
        started_passes.append(pass_number)
        if len(started_passes) == 3:
            raise InterruptedError
        return original_run_pass(shards_df, weights, pass_number, *args)

    uninterrupted = sgd.fit_sgd(texts, vocabulary, settings)
    monkeypatch.setattr(sgd, "_run_pass", interrupt_third_pass)
    with pytest.raises(InterruptedError):
        sgd.fit_sgd(texts, vocabulary, settings, str(checkpoint_path))
    assert len(json.loads(checkpoint_path.read_text())["objectives"]) == 2
    resumed = sgd.fit_sgd(texts, vocabulary, settings, str(checkpoint_path))
    assert started_passes == [1, 2, 3, 3, 4, 5]
    assert resumed.objectives == pytest.approx(uninterrupted.objectives, rel=1e-12)
    assert resumed.model.coef == pytest.approx(uninterrupted.model.coef, abs=1e-12)


def test_sgd_ignores_checkpoint_from_different_data(spark, tmp_path):
    checkpoint_path = str(tmp_path / "progress.json")
    settings = sgd.SgdSettings(max_passes=1)
    vocabulary = Vocabulary(["aa"], np.ones(1))
    sgd.fit_sgd(
        create_local_df(spark, [("aa", 1, 1.0, 1.0)], TAG_STATS_SCHEMA),
        vocabulary,
        settings,
        checkpoint_path,
    )
    result = sgd.fit_sgd(
        create_local_df(spark, [("aa", 1, 5.0, 25.0)], TAG_STATS_SCHEMA),
        vocabulary,
        settings,
        checkpoint_path,
    )
    assert result.model.intercept == 5.0


@pytest.mark.parametrize(
    ("objectives", "stops"),
    [
        ([1.0] * 5, False),
        ([1.0] * 6, True),
        ([1.0, 0.9, 0.8995, 0.95, 0.9, 0.899], False),
        ([1.0, 0.9, 0.8995, 0.95, 0.9, 0.899, 0.8985], True),
        ([1.0, 1.0, 1.0, 1.0, 1.0, 0.9], False),
    ],
)
def test_sgd_stops_early_after_five_passes_without_sufficient_improvement(
    objectives, stops
):
    assert sgd.should_stop(objectives, sgd.SgdSettings()) is stops


@pytest.mark.parametrize("solver", train_model.SOLVERS)
def test_training_job_fits_on_training_split_only(spark, data_dir, tmp_path, solver):
    stage_dataset(spark, data_dir, f"{tmp_path}/csv")
    holdout = (
        train_model.run(spark, f"{tmp_path}/csv", f"{tmp_path}/model", solver)
        .toArrow()
        .to_pandas()
    )
    columns = ["user_id", "movie_id", "tag", "rating"]
    pairs = brute_force.load_labelled_pairs(data_dir)
    pairs = pairs[~pairs.tag.isin(["", *MISSING_TOKENS])]
    training_counts = (
        pairs.value_counts(columns)
        .sub(holdout.value_counts(columns), fill_value=0)
        .astype(int)
    )
    training_tags = training_counts.index.repeat(training_counts).get_level_values(
        "tag"
    )

    assert len(holdout) == -(-len(pairs) // 5)
    assert (
        set(holdout.train_rows) == {len(training_tags)} == {len(pairs) - len(holdout)}
    )
    model = load_model(spark, f"{tmp_path}/model")
    idf = brute_force.fit_idf(training_tags)
    assert dict(zip(model.vocabulary.terms, model.vocabulary.idf)) == pytest.approx(idf)
    expected_predictions = brute_force.build_design_matrix(
        holdout.tag, idf
    ) @ np.append(model.coef, model.intercept)
    assert holdout.prediction.to_numpy() == pytest.approx(expected_predictions)
    assert holdout.holdout_rmse[0] == pytest.approx(
        brute_force.rmse(expected_predictions - holdout.rating)
    )
    assert holdout.holdout_rmse[0] < 0.95 * holdout.rating.std()
