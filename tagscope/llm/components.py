"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.balance import join_totals
from tagscope.sources.workspace import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``: the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type. Edges are undirected; self-loops, duplicates
    and edges with a null endpoint are ignored. Even a long chain converges in a logarithmic number of iterations.
    Neighbours are only aggregated with ``min``, so a high-degree node's edges never have to go to a single task.
    """
    src_col, dst_col = edges.columns
    normalized_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize(normalized_edges.distinct())
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release_materialized(previous_edges)
    members = current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return members.union(current_edges.select("low").distinct().select("low", "low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_totals(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_totals(edges, min_neighbours, ["high"])
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )
