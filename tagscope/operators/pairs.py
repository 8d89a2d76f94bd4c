"""Rating-tag pairs: the many-to-many join of tags and ratings on user and movie.

Use ``rating_tag_pairs`` or ``labelled_pairs`` only when the individual pairs are needed. For
aggregates use ``join_rating_totals``, which pre-aggregates the ratings to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.times import time_diff
from tagscope.operators.balance import (
    join_totals,
    number_duplicates,
    get_shuffle_partitions,
)
from tagscope.operators.ranking import top_n_rows, preview
from tagscope.sources.workspace import materialize

PAIR_KEY = ["user_id", "movie_id"]
GOOD_RATING_THRESHOLD = 4.0
# Keys with at least this many tags and pairs are salted. Beyond the hottest keys, hash partitioning is even enough.
HOT_KEY_MIN_TAGS = 1_000
HOT_KEY_MIN_PAIRS = 1_000_000
MAX_HOT_KEYS = 10_000


def is_good_rating(threshold: float = GOOD_RATING_THRESHOLD) -> Column:
    return F.col("rating") >= threshold


def with_lag(pairs: DataFrame) -> DataFrame:
    """Add ``lag_seconds``, which is negative if the tag came first."""
    return pairs.withColumn("lag_seconds", time_diff("tagged_at", "rated_at"))


def count_rows_per_key(ratings: DataFrame, tags: DataFrame, min_tags: int) -> DataFrame:
    """Return ``n_tags`` and ``n_ratings`` for each (user, movie) key with ratings and at least ``min_tags`` tags."""
    tag_counts = _count_tags_per_key(tags, min_tags)
    return (
        join_totals(ratings.select(*PAIR_KEY), tag_counts, PAIR_KEY)
        .groupBy(*tag_counts.columns)
        .agg(F.count("*").alias("n_ratings"))
    )


def _count_tags_per_key(tags: DataFrame, min_tags: int) -> DataFrame:
    return (
        tags.groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_tags"))
        .filter(F.col("n_tags") >= min_tags)
    )


def join_pairs(
    ratings: DataFrame,
    tags: DataFrame,
    min_tags: int = HOT_KEY_MIN_TAGS,
    min_pairs: int = HOT_KEY_MIN_PAIRS,
) -> DataFrame:
    """Join tags and ratings, salting each hot key to spread its pairs across partitions.

    Adaptive query execution splits a key that is skewed on one side, but cannot detect fan-out from
    two moderately sized sides. The pairs of such a key form a grid, which is split into nearly square
    tiles. Each row is replicated only to the tiles in its own strip (grid row or column).
    """
    # Every key has at least one tag, so only a higher threshold can rule out hot keys from the tags alone.
    if min_tags > 1 and _count_tags_per_key(tags, min_tags).isEmpty():
        return tags.join(ratings, PAIR_KEY)
    pair_count = F.col("n_tags").cast("double") * F.col("n_ratings")
    num_partitions = get_shuffle_partitions(tags)
    candidate_keys = count_rows_per_key(ratings, tags, min_tags).filter(
        pair_count >= min_pairs
    )
    hot_keys = candidate_keys.orderBy(pair_count.desc()).limit(MAX_HOT_KEYS).toArrow()
    if not hot_keys.num_rows:
        return tags.join(ratings, PAIR_KEY)
    tile_size = F.greatest(F.sqrt(pair_count / num_partitions), F.lit(16))
    strip_counts = {
        f"_{side}_strips": F.least(
            F.ceil(F.col(f"n_{side}s") / tile_size), F.lit(num_partitions)
        )
        for side in ("tag", "rating")
    }
    hot_key_grids = F.broadcast(
        tags.sparkSession.createDataFrame(hot_keys)
        .withColumns(strip_counts)
        .drop("n_tags", "n_ratings")
    )

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns, "copy_no"), f"_{side}_strips")
        tile_id = F.col("_tag") * F.col("_rating_strips") + F.col("_rating")
        return (
            number_duplicates(df.join(hot_key_grids, PAIR_KEY))
            .withColumn(f"_{side}", salt)
            .withColumn(
                f"_{other_side}",
                F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_strips") - 1)),
            )
            .select(*df.columns, tile_id.alias("_tile"))
            .withColumn(
                "_task",
                F.pmod(F.hash(*PAIR_KEY) + F.col("_tile"), num_partitions).cast("int"),
            )
            .repartitionById(num_partitions, "_task")
        )

    salted_pairs = partition_by_tile(tags, "tag", "rating").join(
        partition_by_tile(ratings, "rating", "tag"), [*PAIR_KEY, "_tile", "_task"]
    )
    unsalted_pairs = tags.join(hot_key_grids, PAIR_KEY, "left_anti").join(
        ratings.join(hot_key_grids, PAIR_KEY, "left_anti"), PAIR_KEY
    )
    return unsalted_pairs.unionByName(salted_pairs.drop("_tile", "_task"))


def rating_tag_pairs(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all rating-tag pairs with their lag."""
    return with_lag(join_pairs(ratings, tags))


def labelled_pairs(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the pairs usable for training: those with a non-null tag and a non-null rating."""
    return join_pairs(
        ratings.filter(F.col("rating").isNotNull()),
        tags.filter(F.col("tag").isNotNull()),
    )


def semi_join_on_pair_key(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep the rows whose (user, movie) key occurs in ``other_df``, without join fan-out."""
    return join_totals(df, other_df.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi")


def get_first_pairs(ratings: DataFrame, tags: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first pairs ordered by user, movie, tag time, rating time, tag and rating, with ``row_no``.

    Only the first ``limit`` matching rows of each side can appear in the result, so only those are joined.
    """
    first_ratings = materialize(
        top_n_rows(
            semi_join_on_pair_key(ratings, tags),
            [*PAIR_KEY, "rated_at", "rating"],
            limit,
        )
    )
    first_tags = top_n_rows(
        semi_join_on_pair_key(tags, first_ratings),
        [*PAIR_KEY, "tagged_at", "tag"],
        limit,
    )
    sort_cols = [*PAIR_KEY, "tagged_at", "rated_at", "tag", "rating"]
    return preview(
        first_tags.join(first_ratings, PAIR_KEY).select(*sort_cols), sort_cols, limit
    )


def _rating_totals() -> list[Column]:
    rating = F.col("rating")
    return [
        F.count("*").alias("pairs"),
        F.count_if(is_good_rating()).alias("good_pairs"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("rating_squares"),
    ]


def rating_totals(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate non-null ratings per user and movie into the totals that apply to each matching tag."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy(*PAIR_KEY, *by)
        .agg(*_rating_totals())
    )


def join_rating_totals(
    ratings: DataFrame, tags: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each non-null tag row to the totals over its labelled pairs, dropping tags without ratings.

    The totals are ``pairs``, ``good_pairs``, ``rating_sum`` and ``rating_squares``. With ``by``, a
    tag row gets separate totals for each value of those rating columns.
    """
    tags = tags.filter(F.col("tag").isNotNull())
    # Most ratings have no tag, and filtering them out is far cheaper than aggregating them. Reusing the semi
    # join's partitioning for the aggregation would save a small shuffle, but keep a hot key in one task.
    return join_totals(
        tags, rating_totals(semi_join_on_pair_key(ratings, tags), by), PAIR_KEY
    )


def sum_pair_totals(rated_tags: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Sum the totals from ``join_rating_totals`` per group."""
    total_cols = ("pairs", "good_pairs", "rating_sum", "rating_squares")
    return rated_tags.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in total_cols)
    )


def build_labelled_texts(
    ratings: DataFrame, tags: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per distinct tag and group, with the totals over its labelled pairs.

    The tag text is a model's only input, so training and testing on these rows is equivalent to using the pairs.
    """
    return sum_pair_totals(join_rating_totals(ratings, tags), [*by, "tag"])


def aggregate_pairs_by_text(pairs: DataFrame) -> DataFrame:
    """Compute the same totals as ``build_labelled_texts`` from already joined labelled pairs."""
    return pairs.groupBy("tag").agg(*_rating_totals())
