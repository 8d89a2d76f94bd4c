"""Tests for skew handling and for ranking within large groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.operators import balance, lags, quality, ranking
from tagscope.operators.lags import lag_distribution, lag_quantiles
from tagscope.operators.pairs import (
    get_first_pairs,
    build_labelled_texts,
    rating_tag_pairs,
)
from tagscope.operators.quality import build_quality_report
from tagscope.operators.report import compute_pair_metrics
from tagscope.sources.tables import RATINGS_SCHEMA, TAGS_SCHEMA, create_local_df
from tests.support import (
    assert_rows,
    get_executed_plan,
    settings,
    get_shuffle_write_bytes,
    collect_stage_metrics,
    collect_tuples,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_totals_splits_skewed_partition(spark, hot_key):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined = balance.join_totals(df, df.groupBy("key").count(), ["key"])
        counts = joined.toArrow()["count"].to_pylist()
        assert "skew=true" in get_executed_plan(joined)
    assert sorted(counts) == [1] * 40_000 + [20_000] * 20_000


def test_number_duplicates_preserves_upstream_skew_join_optimization(spark):
    tags = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "string(id) AS tag"
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        numbered = balance.number_duplicates(
            tags.join(spark.range(60_000).toDF("user_id"), "user_id")
        )
        assert numbered.toArrow().num_rows == 60_000
        assert "skew=true" in get_executed_plan(numbered)


def test_computes_metrics_for_ten_billion_pairs_without_materializing_them(spark):
    key_cols = [F.lit(1).alias("user_id"), F.lit(1).alias("movie_id")]
    ratings = spark.range(100_000).select(
        *key_cols, F.lit(4.0).alias("rating"), (F.col("id") + 2**40).alias("rated_at")
    )
    tags = spark.range(100_000).select(
        *key_cols,
        F.lit("hot").alias("tag"),
        (F.col("id") + 2**40 + 7).alias("tagged_at"),
    )
    assert_rows(compute_pair_metrics(ratings, tags), [(10**10, 7.0)])
    assert_rows(
        build_labelled_texts(ratings, tags), [("hot", 10**10, 10**10, 4e10, 16e10)]
    )
    assert_rows(
        get_first_pairs(ratings, tags, 2),
        [(n, 1, 1, 2**40 + 7, 2**40 + n - 1, "hot", 4.0) for n in (1, 2)],
    )
    duplicate_ratings = ratings.withColumn("rated_at", F.lit(0))
    assert_rows(
        lag_distribution(duplicate_ratings, tags).select("band", "pairs"),
        [("longer", 10**10)],
    )


def _times(spark, num_rows: int, timestamp_expr: str, user: str = "1L"):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        f"{user} AS user_id", "1L AS movie_id", timestamp_expr
    )


def test_lag_stats_for_ten_billion_pairs_with_distinct_timestamps(spark):
    num_rows = 100_000
    ratings = _times(spark, num_rows, "id AS rated_at")
    tags = _times(spark, num_rows, "id AS tagged_at")
    lag = np.arange(1 - num_rows, num_rows)
    pair_counts = num_rows - abs(lag)
    expected = [("same", "minute", num_rows, 1, 1 / num_rows, 0.0)]
    for band, lower, upper in (
        ("minute", 1, 60),
        ("hour", 60, 3_600),
        ("day", 3_600, 86_400),
        ("month", 86_400, num_rows),
    ):
        in_band = (lag >= lower) & (lag < upper)
        count = int(pair_counts[in_band].sum())
        mean = float(np.average(lag[in_band], weights=pair_counts[in_band]))
        for side, sign in (("before", -1), ("after", 1)):
            expected.append((side, band, count, 1, count / num_rows**2, sign * mean))
    assert_rows(lag_distribution(ratings, tags), expected)

    quantiles = collect_tuples(lag_quantiles(ratings, tags))
    assert len(quantiles) == 14
    for _, percentile, count, value in quantiles:
        assert count == num_rows**2
        assert (
            pair_counts[lag < value].sum() / count - 0.001
            <= percentile / 100
            <= pair_counts[lag <= value].sum() / count + 0.001
        )


def test_dense_key_lag_bands_match_pairwise_join(spark, monkeypatch):
    bounds = (0, *lags.LAG_BANDS.values())
    boundary_values = ", ".join(
        str(sign * bound + offset)
        for bound in bounds
        for sign in (1, -1)
        for offset in (-1, 0)
    )
    ratings = _times(spark, 150, "id % 2 - 1 AS rated_at", user="id div 70")
    tags = _times(
        spark,
        200,
        f"bigint(array({boundary_values})[id % 24]) AS tagged_at",
        user="id div 90",
    )
    dense_path_rows = collect_tuples(lag_distribution(ratings, tags))
    monkeypatch.setattr(lags, "DENSE_ROWS", 1_000)
    assert len(dense_path_rows) == 13
    assert_rows(lag_distribution(ratings, tags), dense_path_rows)


def test_hot_key_is_split_across_partitions_by_pair_count(spark):
    ratings = _times(spark, 1_203, "0L AS rated_at", user="id div 1200")
    tags = _times(spark, 1_502, "id AS tagged_at", user="id div 1500")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs = rating_tag_pairs(ratings, tags)
        partition_stats = pairs.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("lag_seconds")
        )
        _, counts, lag_sums = zip(*collect_tuples(partition_stats))
    assert (sum(counts), sum(lag_sums)) == (
        1_200 * 1_500 + 6,
        1_200 * sum(range(1_500)) + 3 * 3_001,
    )
    assert max(counts) < sum(counts) / 6


def test_broadcasts_only_within_row_limit(spark):
    with settings(spark, LARGE_DATA_CONF):
        for limit, is_broadcast in ((10, True), (9, False)):
            joined = spark.range(100).join(
                balance.broadcast_if_small(spark.range(10), limit), "id"
            )
            assert joined.toArrow().num_rows == 10
            assert ("BroadcastHashJoin" in get_executed_plan(joined)) is is_broadcast


def test_number_duplicates_splits_large_group_across_partitions(spark):
    df = create_local_df(
        spark, [("hot",)] * 101 + [("even",)] * 20 + [(None,)] * 2, "value string"
    )
    numbered = balance.number_duplicates(df, chunk=10)
    group_sizes = {"hot": 101, "even": 20, None: 2}
    assert_rows(
        numbered,
        [
            (value, row_number)
            for value, size in group_sizes.items()
            for row_number in range(1, size + 1)
        ],
    )
    partition_ids = {
        partition_id
        for value, _, partition_id in collect_tuples(
            numbered.withColumn("task", F.spark_partition_id())
        )
        if value == "hot"
    }
    assert len(partition_ids) > 1


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_with_small_and_large_limits(spark, limit):
    df = spark.range(3_002).select(
        F.when(F.col("id") < 3_000, "large").alias("group"), "id"
    )
    top_n = ranking.top_n_per_group(df, ["group"], [F.desc("id")], limit, "position")
    expected = [
        ("large", 3_000 - position, position) for position in range(1, limit + 1)
    ]
    assert_rows(top_n, [*expected, (None, 3_001, 1), (None, 3_000, 2)])


def test_top_n_per_group_applies_small_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert "row_number(), 3, Partial" in get_executed_plan(
        ranking.top_n_per_group(df, ["group"], ["id"], 3, "position")
    )


@pytest.mark.parametrize("max_window_rows", [0, 1_000])
def test_ties_share_rank_across_range_partitions(spark, max_window_rows):
    scores = [(task, float(score)) for task in "ab" for score in [*range(40), 7, 7, 39]]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_local_df(spark, scores, "task string, score double")
        ranked = ranking.with_rank(df, ["task"], "score", max_window_rows)
    higher_counts = [
        sum(
            other_task == task and other_score > score
            for other_task, other_score in scores
        )
        for task, score in scores
    ]
    assert_rows(
        ranked,
        [(*row, num_higher + 1) for row, num_higher in zip(scores, higher_counts)],
    )


def test_quality_report_scales_partitions_with_row_count(spark):
    ratings = spark.range(9_999).selectExpr(
        "1L AS user_id", "id % 10 AS movie_id", "3D AS rating", "id AS rated_at"
    )
    report = build_quality_report(
        ratings,
        create_local_df(spark, [(1, 11, "dark", 0)], TAGS_SCHEMA),
        rows_per_task=100,
    )
    counts_by_check = {
        check: (checked, violations)
        for check, checked, violations in collect_tuples(report)
    }
    assert (
        counts_by_check["conflicting_ratings"],
        counts_by_check["tag_without_rating"],
    ) == ((10, 10), (1, 1))
    # One repartition for the input rows and one for the hot user's movies.
    assert (
        get_executed_plan(report)
        .split("Initial Plan")[0]
        .count(", 100), REPARTITION_BY_NUM")
        == 2
    )


def test_quality_report_shuffles_unskewed_rows_once(spark):
    keys = spark.range(0, 20_000, 1, 2).selectExpr(
        "id % 100 AS user_id", "id AS movie_id"
    )
    ratings = keys.selectExpr("*", "3D AS rating", "0L AS rated_at")
    tags = keys.filter("movie_id < 2000").selectExpr(
        "*", "'dark' AS tag", "0L AS tagged_at"
    )
    assert (
        collect_stage_metrics(
            spark, lambda: collect_tuples(build_quality_report(ratings, tags))
        )["rows_shuffled"]
        < 1.1 * 22_000
    )


@pytest.mark.parametrize("hot_user", ["0", "NULL"])
def test_quality_report_splits_hot_user_movie_key(spark, monkeypatch, hot_user):
    ratings = _times(
        spark, 20_000, "id AS rated_at", user=f"if(id % 2 = 0, {hot_user}, id)"
    )
    captured_dfs = []

    def spy_count_copies(*args, **kwargs):
        captured_dfs.append(balance.count_copies(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(quality, "count_copies", spy_count_copies)
    build_quality_report(
        ratings.withColumn("rating", F.lit(3.0)),
        create_local_df(spark, [], TAGS_SCHEMA),
        rows_per_task=2_000,
    )
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(captured_dfs[0].groupBy("share").count())
        )
        < 2_400
    )


@pytest.mark.parametrize(
    "rows_per_task",
    [1_000, 350, 2],
    ids=["no heavy user", "some heavy users", "all heavy"],
)
def test_quality_report_counts_nulls_and_duplicates_regardless_of_skew(
    spark, rows_per_task
):
    ratings = [
        (1, 1, 4.0, 5),
        (1, 1, 4.0, 5),
        (1, 1, None, 5),
        (1, 1, 3.0, 6),
        (1, None, 2.0, None),
    ]
    ratings += [
        (2, 1, None, None),
        (2, 2, 7.0, 5),
        (None, 1, 0.0, 5),
        (None, 1, -0.0, 5),
    ]
    tags = [
        (1, 1, None, 5),
        (1, None, "dark", 5),
        (1, 2, "dark", 5),
        (1, 2, "dark", 5),
        (1, 2, "Dark", 5),
    ]
    tags += [
        (2, 1, None, None),
        (3, 1, "", 5),
        (None, 1, "dark", 5),
        (None, None, None, 5),
        (None, None, None, 5),
    ]
    report = build_quality_report(
        create_local_df(spark, ratings, RATINGS_SCHEMA),
        create_local_df(spark, tags, TAGS_SCHEMA),
        2,
        rows_per_task,
    )
    expected = [
        ("null_rating", 9, 2),
        ("off_scale_rating", 9, 3),
        ("repeated_rating_row", 9, 2),
        ("conflicting_ratings", 5, 1),
        ("few_movies", 3, 2),
        ("null_tag", 10, 4),
        ("repeated_tag_row", 10, 2),
        ("tag_without_rating", 10, 6),
    ]
    assert_rows(report, expected)


def test_duplicates_are_aggregated_before_shuffle(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = balance.count_copies(
            spark.range(0, 200_000, 1, 2).selectExpr("nullif(id % 2, 0) AS key"), 4
        )
        counts = counts.drop("share")
        assert_rows(counts, [(None, 100_000), (1, 100_000)])
    assert get_shuffle_write_bytes(counts) < 2_000
