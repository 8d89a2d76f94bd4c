"""Statistics on the time lag between a user rating a movie and tagging it.

Most (user, movie) keys have few rows on at least one side and are joined directly. A *dense* key has
many rows on both. Its timestamps are sorted instead, which avoids work quadratic in the key's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.times import SECONDS_PER_DAY, utc_year, year_label
from tagscope.operators.balance import broadcast_table_if_small, join_totals
from tagscope.operators.pairs import PAIR_KEY, join_pairs, count_rows_per_key, with_lag
from tagscope.operators.ranking import with_prefix_sum, with_prefix_sums
from tagscope.sources.workspace import materialize

# Exclusive upper bound of each band, in seconds of absolute lag between rating and tag.
LAG_BANDS = {
    "minute": 60,
    "hour": 3_600,
    "day": SECONDS_PER_DAY,
    "month": 30 * SECONDS_PER_DAY,
    "year": 365 * SECONDS_PER_DAY,
}
PERCENT_POINTS = (1, 5, 25, 50, 75, 95, 99)
DENSE_ROWS = 32

_BANDS = [*LAG_BANDS, "longer"]
# The signed lag buckets in ascending order, and the inclusive lower bound of each except the first.
_RANGES = [
    *(["before", band] for band in reversed(_BANDS)),
    ["same", _BANDS[0]],
    *(["after", band] for band in _BANDS),
]
_EDGES = [
    *(1 - limit for limit in reversed(LAG_BANDS.values())),
    0,
    1,
    *LAG_BANDS.values(),
]
_EXACT = "decimal(19,0)"


def _split_by_density(
    ratings: DataFrame, tags: DataFrame
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Return the joined pairs of sparse keys, and the rating and tag timestamps of dense keys (or None)."""
    ratings, tags = ratings.select(*PAIR_KEY, "rated_at"), tags.select(
        *PAIR_KEY, "tagged_at"
    )
    dense_keys = materialize(
        count_rows_per_key(ratings, tags, DENSE_ROWS)
        .filter(F.col("n_ratings") >= DENSE_ROWS)
        .select(*PAIR_KEY)
    )
    if dense_keys.isEmpty():
        return with_lag(tags.join(ratings, PAIR_KEY)), None
    dense_lookup = broadcast_table_if_small(dense_keys)
    sparse_pairs = tags.join(dense_lookup, PAIR_KEY, "left_anti").join(
        ratings.join(dense_lookup, PAIR_KEY, "left_anti"), PAIR_KEY
    )
    return with_lag(sparse_pairs), tuple(
        materialize(df.join(dense_lookup, PAIR_KEY, "left_semi"))
        for df in (ratings, tags)
    )


def _count_dense_lag_buckets(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Count pairs and sum lags per bucket for dense keys, using prefix sums over rating timestamps.

    Probing the prefix sums at each tag's bucket edges gives the pairs whose lag is at least that
    edge. They are added to the bucket that starts there and subtracted from the previous one.
    """
    cutoff_times = F.array(
        F.lit(2**63 - 1), *(F.col("tagged_at") - edge for edge in _EDGES)
    )
    probes = tags.select("*", F.posexplode(cutoff_times).alias("range_no", "rated_at"))
    is_probe = F.col("range_no").isNotNull()
    is_rating = F.col("range_no").isNull().cast("long")
    weights = {
        "pairs": is_rating,
        "seconds": (is_rating * F.col("rated_at")).cast(_EXACT),
    }
    prefix_sums = with_prefix_sums(
        probes.unionByName(ratings, True), PAIR_KEY, ["rated_at", is_probe], weights
    )
    lag_sum = F.sum(
        F.col("pairs") * F.col("tagged_at").cast(_EXACT) - F.col("seconds")
    ).alias("lag_sum")
    edge_totals = (
        prefix_sums.filter(is_probe)
        .groupBy("user_id", "range_no")
        .agg(F.sum("pairs").alias("pairs"), lag_sum)
    )
    return edge_totals.union(
        edge_totals.select(
            "user_id", F.col("range_no") - 1, -F.col("pairs"), -F.col("lag_sum")
        )
    )


def lag_distribution(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute a histogram of pairs by lag direction (tag before or after the rating) and lag band."""
    sparse_pairs, dense_inputs = _split_by_density(ratings, tags)
    lag = F.col("lag_seconds")
    bucket_index = sum((lag >= edge).cast("int") for edge in _EDGES).alias("range_no")
    sparse_counts = sparse_pairs.select(
        "user_id",
        bucket_index,
        F.lit(1).alias("pairs"),
        lag.cast(_EXACT).alias("lag_sum"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("pairs", "lag_sum")]
    user_totals = (
        (
            sparse_counts.union(_count_dense_lag_buckets(*dense_inputs))
            if dense_inputs
            else sparse_counts
        )
        .groupBy("range_no", "user_id")
        .agg(*sum_exprs)
    )
    bucket_totals = (
        user_totals.filter(F.col("pairs") > 0)
        .groupBy("range_no")
        .agg(*sum_exprs, F.count("*").alias("users"))
    )
    bucket_labels = F.get(F.lit(_RANGES), "range_no")
    # The unpartitioned window is safe: it spans one row per bucket, 13 at most.
    total_pairs = F.sum("pairs").over(Window.partitionBy())
    return bucket_totals.select(
        bucket_labels[0].alias("direction"),
        bucket_labels[1].alias("band"),
        "pairs",
        "users",
        (F.col("pairs") / total_pairs).alias("pair_share"),
        (F.col("lag_sum").cast("double") / F.col("pairs")).alias("avg_lag"),
    )


def _downsample_times(
    df: DataFrame, by: Sequence[str], time_col: str, relative_error: float, weight: str
) -> DataFrame:
    """Keep the weighted median of each block of sorted timestamps. Rank error per group is at most ``relative_error``."""
    ranked = join_totals(
        with_prefix_sum(df, by, [time_col], F.lit(1), "position"),
        df.groupBy(*by).count(),
        by,
    )
    position = F.col("position")
    stride = 2 * F.floor(F.col("count") * relative_error) + 1
    block_size = F.least(stride, F.col("count") - position + position % stride)
    return ranked.filter(position % stride == F.floor(block_size / 2)).select(
        *df.columns, block_size.alias(weight)
    )


def lag_quantiles(
    ratings: DataFrame,
    tags: DataFrame,
    percentiles: Sequence[int] = PERCENT_POINTS,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute nearest-rank lag percentiles per UTC year of the rating and overall (``all``).

    Rank error is at most ``relative_error`` times the pair count and comes only from dense keys,
    whose sides are each downsampled to fewer than ``2 / relative_error`` weighted timestamps.
    """

    def select_weighted_lags(pairs: DataFrame, weight: Column) -> DataFrame:
        return pairs.select(
            utc_year("rated_at").alias("year"), "lag_seconds", weight.alias("weight")
        )

    sparse_pairs, dense_inputs = _split_by_density(ratings, tags)
    lags = select_weighted_lags(sparse_pairs, F.lit(1))
    if dense_inputs:
        ratings_with_year = dense_inputs[0].withColumn("year", utc_year("rated_at"))
        sampled_ratings = materialize(
            _downsample_times(
                ratings_with_year,
                [*PAIR_KEY, "year"],
                "rated_at",
                relative_error / 2,
                "ratings",
            )
        )
        sampled_tags = materialize(
            _downsample_times(
                dense_inputs[1], PAIR_KEY, "tagged_at", relative_error / 2, "tags"
            )
        )
        sampled_pairs = with_lag(
            join_pairs(sampled_ratings, sampled_tags, DENSE_ROWS, min_pairs=100_000)
        )
        lags = lags.union(
            select_weighted_lags(sampled_pairs, F.col("ratings") * F.col("tags"))
        )
    lags_with_rollup = lags.withColumn("year", F.explode(F.array("year", F.lit(None))))
    lag_counts = materialize(
        lags_with_rollup.groupBy("year", "lag_seconds").agg(
            F.sum("weight").alias("weight")
        )
    )
    ranked = with_prefix_sum(
        lag_counts, ["year"], ["lag_seconds"], F.col("weight"), "below"
    )
    year_totals = lag_counts.groupBy("year").agg(F.sum("weight").alias("pairs"))
    targets = year_totals.withColumn(
        "percent_point", F.explode(F.lit(list(percentiles)))
    )
    target_rank = F.greatest(
        F.ceil(F.col("pairs").cast(_EXACT) * F.col("percent_point") / 100).cast("long"),
        F.lit(1),
    )
    candidates = join_totals(ranked, targets.withColumn("rank", target_rank), ["year"])
    return candidates.filter(
        (F.col("rank") - F.col("below")).between(1, F.col("weight"))
    ).select(
        year_label("year").alias("year_label"), "percent_point", "pairs", "lag_seconds"
    )
