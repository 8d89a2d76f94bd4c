"""Ranking and prefix sums over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.balance import join_totals
from tagscope.sources.workspace import materialize

SortOrder = Sequence[Column | str]

MAX_WINDOW_ROWS = 100_000


def with_prefix_sums(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, weights: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum of each named weight within each group. Ties are ordered arbitrarily.

    Rows are range-partitioned into similarly sized partitions. Each partition computes its own running
    sums, offset by the totals of the preceding partitions.
    """
    range_keys = [*by, "_range"]
    weight_cols = {name: f"_weight_{name}" for name in weights}
    helper_cols = {
        "_range": F.spark_partition_id(),
        **{weight_cols[name]: weight for name, weight in weights.items()},
    }
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(helper_cols)
    )

    def build_exclusive_sums(window, prefix: str) -> list[Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return [
            (F.sum(col).over(running_window) - F.col(col)).alias(prefix + name)
            for name, col in weight_cols.items()
        ]

    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(col).alias(col) for col in weight_cols.values()))
        .select(
            *range_keys,
            *build_exclusive_sums(Window.partitionBy(*by).orderBy("_range"), "_start_"),
        )
    )
    local_sums = partitioned_df.select(
        "*",
        *build_exclusive_sums(
            Window.partitionBy(*range_keys).orderBy(*order_by), "_within_"
        ),
    )
    prefix_sums = (
        (F.col(f"_start_{name}") + F.col(f"_within_{name}")).alias(name)
        for name in weights
    )
    return join_totals(local_sums, offsets, range_keys).select(
        *df.columns, *prefix_sums
    )


def with_prefix_sum(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of a single weight. See ``with_prefix_sums``."""
    return with_prefix_sums(df, by, order_by, {output_col: weight})


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group under a total ordering, with a 1-based row number.

    For small limits, Spark applies a map-side window group limit, so a large group is never shuffled to
    one task in full. Above the threshold for that optimization, row numbers come from ``with_prefix_sum``.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return numbered_df.filter(F.col(output_col) <= limit)
    numbered_df = with_prefix_sum(df, by, order_by, F.lit(1), output_col).filter(
        F.col(output_col) < limit
    )
    return numbered_df.withColumn(output_col, (F.col(output_col) + 1).cast("int"))


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    score_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``place`` to a materialized DataFrame: 1 plus the number of rows in the group with a higher score.

    Inputs with at most ``max_window_rows`` rows are ranked with a plain window function.
    """
    if df.count() <= max_window_rows:
        return df.withColumn(
            "place", F.rank().over(Window.partitionBy(*by).orderBy(F.desc(score_col)))
        )
    score_counts = df.groupBy(*by, score_col).count()
    preceding_counts = with_prefix_sum(
        score_counts, by, [F.desc(score_col)], F.col("count"), "ahead"
    )
    ranks = preceding_counts.select(
        *by, score_col, (F.col("ahead") + 1).cast("int").alias("place")
    )
    return join_totals(df, ranks, [*by, score_col])


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last. A per-task top-N avoids a full sort."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(limit)


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 50) -> DataFrame:
    """Return ``top_n_rows`` with a ``row_no`` column. The unpartitioned window covers only those rows."""
    row_no = F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, order_by)))
    return top_n_rows(df, order_by, limit).select(row_no.alias("row_no"), "*")
