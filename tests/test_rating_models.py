"""Tests for user and movie biases and latent factors."""

import numpy as np
import pandas as pd
import pytest

from tagscope.operators import biases
from tagscope.operators.biases import compute_adjusted_means
from tagscope.sources.tables import read_table
from tagscope.sources.workspace import materialize
from tests.brute_force import rmse
from tests.support import assert_rows, run_sql, settings, get_shuffle_write_bytes


def _reference_adjusted_means(data_dir: str) -> list[tuple]:
    ratings = run_sql(
        "SELECT * FROM movie_ratings WHERE rating IS NOT NULL", data_dir
    ).to_pandas()
    if ratings.empty:
        return []
    (user_idx, user_ids), (movie_idx, movie_ids) = pd.factorize(
        ratings.user_id
    ), pd.factorize(ratings.movie_id)
    global_mean = ratings.rating.mean()
    residuals, user_biases = ratings.rating.to_numpy() - global_mean, np.zeros(
        len(user_ids)
    )
    for _ in range(1_000):
        movie_biases = np.bincount(movie_idx, residuals - user_biases[user_idx]) / (
            np.bincount(movie_idx) + 10
        )
        user_biases = np.bincount(user_idx, residuals - movie_biases[movie_idx]) / (
            np.bincount(user_idx) + 10
        )
    return [
        (entity, int(entity_id), int(count), float(global_mean + bias))
        for entity, ids, entity_idx, entity_biases in (
            ("user", user_ids, user_idx, user_biases),
            ("movie", movie_ids, movie_idx, movie_biases),
        )
        for entity_id, count, bias in zip(ids, np.bincount(entity_idx), entity_biases)
    ]


def test_splitting_hot_keys_does_not_change_biases(spark, odd_dir):
    adjusted_means_df = compute_adjusted_means(
        read_table(spark, odd_dir, "movie_ratings"), min_slice=1
    )
    assert_rows(adjusted_means_df, _reference_adjusted_means(odd_dir), 1e-8)


def test_raises_when_biases_do_not_converge(spark, odd_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        compute_adjusted_means(
            read_table(spark, odd_dir, "movie_ratings"), max_passes=1
        )


def test_bias_iteration_shuffles_less_than_four_bytes_per_rating(spark, monkeypatch):
    ratings_df = spark.range(20_000).selectExpr(
        "id % 500 AS user_id", "id % 499 AS movie_id", "id % 7 / 2 AS rating"
    )
    shuffle_bytes = []

    def record_shuffle_and_materialize(df):
        df.toArrow()
        shuffle_bytes.append(get_shuffle_write_bytes(df))
        return materialize(df)

    monkeypatch.setattr(biases, "materialize", record_shuffle_and_materialize)
    large_input_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf), pytest.raises(
        RuntimeError, match="did not settle"
    ):
        compute_adjusted_means(ratings_df, max_passes=1)
    assert 0 < shuffle_bytes[-1] < 4 * 20_000
