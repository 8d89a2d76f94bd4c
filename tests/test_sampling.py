"""Tests that seeded splits and samples are exact in size, unbiased and independent of row order."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagscope.operators.items import select_eval_subset
from tagscope.operators.split import train_test_split
from tagscope.plans import benchmarks, features, features_sql
from tagscope.sources.benchmarks import read_items
from tests.support import assert_matches_sql, collect_tuples


def _collect_test_rows(split_df) -> set:
    return set(collect_tuples(split_df.where("split_name = 'test'")))


def test_split_preserves_all_pairs_and_holds_out_a_fifth_of_each_large_group(
    spark, any_dir
):
    split_df = features.train_test_split(spark, any_dir)
    assert_matches_sql(
        split_df.drop("split_name"), features_sql.TRAINING_PAIRS, any_dir
    )
    rows = split_df.toArrow().to_pandas()
    is_test = rows.split_name == "test"
    assert is_test.sum() == -(-len(rows) // 5)
    for group_key in (
        rows.rating,
        rows.user_id,
        pd.to_datetime(rows.tagged_at, unit="s").dt.year,
    ):
        for _, group in is_test.groupby(group_key):
            assert len(group) < 500 or abs(group.mean() - 0.2) <= 2.5 / math.sqrt(
                len(group)
            )


@pytest.mark.parametrize(
    ("rows", "share", "size"),
    [(1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_holdout_size_is_exact(spark, rows, share, size):
    assert len(_collect_test_rows(train_test_split(spark.range(rows), share))) == size


def test_split_depends_only_on_seed_and_rows(spark):
    df = spark.range(3_000).select(
        F.when(F.col("id") >= 1_000, F.col("id")).alias("value")
    )
    holdout = _collect_test_rows(train_test_split(df))
    assert (
        _collect_test_rows(train_test_split(df.repartition(7), digits_per_step=1))
        == holdout
    )
    assert _collect_test_rows(train_test_split(df, seed=43)) != holdout
    assert 150 < sum(value is None for value, _, _ in holdout) < 250


def test_random_subset_is_unbiased_sample_without_replacement(spark, any_dir):
    items = read_items(spark, any_dir).toArrow().to_pandas()
    sample = benchmarks.eval_subset_random(spark, any_dir).toArrow().to_pandas()
    assert len(sample.merge(items, on=["task_name", "item_id", "image_id"])) == len(
        sample
    )
    for task, item_ids in items.groupby("task_name").item_id:
        task_sample = sample[sample.task_name == task]
        assert (
            sorted(task_sample.draw_no) == list(range(1, min(len(item_ids), 300) + 1))
            and task_sample.item_id.is_unique
        )
        assert (
            len(item_ids) < 600
            or 105 <= (task_sample.item_id < item_ids.median()).sum() <= 195
        )


def test_random_subset_depends_only_on_seed_and_items(spark, data_dir):
    items_df = read_items(spark, data_dir).select("task_name", "item_id")
    sample = set(collect_tuples(select_eval_subset(items_df, 20, seed=1)))
    assert (
        set(collect_tuples(select_eval_subset(items_df.repartition(5), 20, seed=1)))
        == sample
    )
    assert set(collect_tuples(select_eval_subset(items_df, 20, seed=2))) != sample
