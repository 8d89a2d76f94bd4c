"""Data quality checks that validate ratings and tags against the dataset's documented rules."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.stats import total
from tagscope.operators.balance import count_copies
from tagscope.operators.pairs import PAIR_KEY

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
MIN_MOVIES_PER_USER = 20
ROWS_PER_TASK = 500_000
# Users above this fraction of a task's rows are heavy (skewed keys). Hash partitioning balances the rest well enough.
HEAVY_PART_OF_TASK = 0.01
MAX_HEAVY_USERS = 10_000


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("count")))


def _profile_user_skew(rows: DataFrame, max_rows: float) -> tuple[int, list[int]]:
    """Return the total row count and the heaviest users with more than ``max_rows`` rows, in a single pass."""
    row_counts = (
        rows.rollup("user_id")
        .count()
        .filter(F.col("user_id").isNull() | (F.col("count") > max_rows))
    )
    top_counts = (
        row_counts.orderBy(F.desc("count")).limit(MAX_HEAVY_USERS + 1).collect()
    )
    return max((count for _, count in top_counts), default=0), [
        user_id for user_id, _ in top_counts if user_id is not None
    ]


def _aggregate_partition_totals(distinct_df: DataFrame, is_heavy: Column) -> DataFrame:
    """Aggregate each ``count_copies`` partition by user, or by user and movie for heavy users, without a shuffle."""
    is_tag = F.col("is_tag")
    rating = F.col("rating")
    duplicate_count = F.col("count") - 1
    # The input is already sorted this way, with ratings before tags for each user and movie.
    movie_window = Window.partitionBy("user_id", "share", "movie_id").orderBy(is_tag)
    running_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = {
        "rating_no": F.count_if(~is_tag).over(running_window),
        "value_no": F.count(rating).over(running_window),
    }
    rating_no, value_no = map(F.col, running_counts)
    return (
        distinct_df.withColumns(running_counts)
        .groupBy(
            "share", "user_id", F.when(is_heavy, F.col("movie_id")).alias("movie_id")
        )
        .agg(
            _count_rows_where(~is_tag).alias("rating_rows"),
            _count_rows_where(~is_tag & rating.isNull()).alias("null_rating"),
            _count_rows_where(~rating.isin(RATING_SCALE)).alias("off_scale_rating"),
            total(F.when(~is_tag, duplicate_count)).alias("repeated_rating_row"),
            F.count_if(~is_tag & (rating_no == 1)).alias("rated_movies"),
            F.count_if(~is_tag & (rating_no == 2)).alias("conflicting_ratings"),
            F.count_if(rating.isNotNull() & (value_no == 1)).alias("movies_with_value"),
            _count_rows_where(is_tag).alias("tag_rows"),
            _count_rows_where(is_tag & F.col("tag").isNull()).alias("null_tag"),
            total(F.when(is_tag, duplicate_count)).alias("repeated_tag_row"),
            _count_rows_where(rating_no == 0).alias("tag_without_rating"),
        )
        .drop("share")
    )


def build_quality_report(
    ratings: DataFrame,
    tags: DataFrame,
    min_movies: int = MIN_MOVIES_PER_USER,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per check, with the number of units ``checked`` and the number of ``violations``.

    Counts roll up from distinct rows to user and movie, then to user, then to the whole dataset. Nearly
    every row is distinct, so the inputs are counted first to size partitions at about ``rows_per_task``.
    A user's ratings and tags are co-located in one partition and reduced to a single row. Only heavy users
    and rows with a null user are spread across all partitions and then re-aggregated by movie.
    """
    rating_events = ratings.select(
        *PAIR_KEY,
        F.lit(False).alias("is_tag"),
        F.col("rated_at").alias("time"),
        "rating",
    )
    tag_events = tags.select(
        *PAIR_KEY, F.lit(True).alias("is_tag"), F.col("tagged_at").alias("time"), "tag"
    )
    events = rating_events.unionByName(tag_events, allowMissingColumns=True)
    user_id = F.col("user_id")
    row_count, heavy_users = _profile_user_skew(
        events, HEAVY_PART_OF_TASK * rows_per_task
    )
    num_partitions = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task),
    )
    is_heavy = user_id.isNull() | user_id.isin(heavy_users)
    partition_totals = _aggregate_partition_totals(
        count_copies(events, num_partitions, together=F.when(~is_heavy, user_id)),
        is_heavy,
    )

    sum_exprs = [
        F.sum(name).alias(name)
        for name in partition_totals.columns
        if name not in PAIR_KEY
    ]
    rating_rows = F.col("rating_rows")
    # A heavy user's rows for one movie can span partitions, so recompute these from the merged totals.
    movie_rules = {
        "rated_movies": rating_rows > 0,
        "conflicting_ratings": rating_rows - F.col("repeated_rating_row") > 1,
        "movies_with_value": rating_rows > F.col("null_rating"),
        "tag_without_rating": F.when(rating_rows == 0, F.col("tag_rows")),
    }
    recomputed_cols = {
        name: F.when(is_heavy, rule.cast("long")).otherwise(F.col(name))
        for name, rule in movie_rules.items()
    }
    is_rater = F.sum(rating_rows) > 0
    user_totals = (
        partition_totals.repartition(num_partitions, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(*sum_exprs)
        .withColumns(recomputed_cols)
        .groupBy("user_id")
        .agg(
            *sum_exprs,
            is_rater.cast("long").alias("raters"),
            (is_rater & (F.sum("movies_with_value") < min_movies))
            .cast("long")
            .alias("few_movies"),
        )
    )
    units_by_check = {
        "null_rating": "rating_rows",
        "off_scale_rating": "rating_rows",
        "repeated_rating_row": "rating_rows",
        "conflicting_ratings": "rated_movies",
        "few_movies": "raters",
        "null_tag": "tag_rows",
        "repeated_tag_row": "tag_rows",
        "tag_without_rating": "tag_rows",
    }
    checks = [
        F.struct(
            F.lit(check).alias("check_name"),
            total(units).alias("checked"),
            total(check).alias("violations"),
        )
        for check, units in units_by_check.items()
    ]
    return user_totals.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
