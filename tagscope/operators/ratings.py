"""Rating and tag statistics per user, movie and tag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import zero_if_null
from tagscope.functions.times import utc_year
from tagscope.operators.pairs import (
    GOOD_RATING_THRESHOLD,
    PAIR_KEY,
    is_good_rating,
    join_rating_totals,
    sum_pair_totals,
)
from tagscope.operators.ranking import top_n_per_group


def explode_by_entity(df: DataFrame) -> DataFrame:
    """Explode each row into a user row and a movie row, identified by ``is_user`` and ``entity_id``.

    Grouping the result yields per-user and per-movie aggregates in a single pass.
    """
    entity_cols = F.stack(F.lit(2), F.lit(True), "user_id", F.lit(False), "movie_id")
    return df.select("*", entity_cols.alias("is_user", "entity_id"))


def user_rows_only(value: Column | str) -> Column:
    """Return the value on the user rows of ``explode_by_entity`` and null otherwise, to avoid double counting."""
    return F.when(F.col("is_user"), F.col(value) if isinstance(value, str) else value)


def good_ratings(
    ratings: DataFrame,
    min_rating: float = GOOD_RATING_THRESHOLD,
    columns: Sequence[str] = (*PAIR_KEY, "rating"),
) -> DataFrame:
    return ratings.filter(is_good_rating(min_rating)).select(*columns)


def user_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("row_count"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def merge_current_ratings(current: DataFrame) -> DataFrame:
    """Merge several unioned ``current_ratings`` results into one row per user and movie."""
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    merged_df = current.groupBy(*PAIR_KEY).agg(
        latest, F.min("first_rated_at").alias("first_rated_at")
    )
    return merged_df.select(
        *PAIR_KEY, "latest.rating", "latest.rated_at", "first_rated_at"
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest non-null rating for each user and movie, with the time it was first rated.

    Ties within the same second go to the higher rating, so the result does not depend on arrival order.
    """
    non_null_ratings = ratings.filter(F.col("rating").isNotNull())
    return merge_current_ratings(
        non_null_ratings.withColumn("first_rated_at", F.col("rated_at"))
    )


def movie_stats(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute rating and tag statistics for every movie that appears in either table."""
    rating_totals = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("ratings"),
        F.count_distinct(F.when(F.col("rating").isNotNull(), F.col("user_id"))).alias(
            "raters"
        ),
        F.count_if(is_good_rating()).alias("good_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.try_divide(F.stddev_samp("rating"), F.sqrt(F.count("rating"))).alias(
            "stderr"
        ),
    )
    tag_totals = tags.groupBy("movie_id").agg(
        F.count("tag").alias("tag_count"),
        F.count_distinct("tag").alias("distinct_tags"),
    )
    count_cols = ("ratings", "raters", "good_ratings", "tag_count", "distinct_tags")
    return rating_totals.join(tag_totals, "movie_id", "full").withColumns(
        {name: zero_if_null(name) for name in count_cols}
    )


def top_movies_by_year(ratings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top movies per UTC year, ranked by the number of distinct users who gave a good rating."""
    fan_counts = (
        ratings.filter(is_good_rating())
        .groupBy(utc_year("rated_at").alias("rating_year"), "movie_id")
        .agg(F.count_distinct("user_id").alias("fans"))
    )
    top_movies = top_n_per_group(
        fan_counts, ["rating_year"], [F.desc("fans"), "movie_id"], limit, "place"
    )
    return top_movies.select("rating_year", "place", "movie_id", "fans")


def tag_stats(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute rating statistics for each lowercased tag, averaged over rating-tag pairs and over users."""
    non_blank_tags = tags.select(*PAIR_KEY, "tag").filter(F.trim("tag") != "")
    rated_tags = join_rating_totals(ratings, non_blank_tags).withColumn(
        "tag_text", F.trim(F.lower("tag"))
    )
    entity_totals = sum_pair_totals(
        explode_by_entity(rated_tags), ["tag_text", "is_user", "entity_id"]
    )
    pair_count = F.sum(user_rows_only("pairs"))
    return entity_totals.groupBy("tag_text").agg(
        pair_count.alias("pairs"),
        F.count_if("is_user").alias("users"),
        F.count_if(~F.col("is_user")).alias("movies"),
        (F.sum(user_rows_only("good_pairs")) / pair_count).alias("good_share"),
        (F.sum(user_rows_only("rating_sum")) / pair_count).alias("avg_rating"),
        F.avg(user_rows_only(F.col("rating_sum") / F.col("pairs"))).alias(
            "avg_user_rating"
        ),
    )
