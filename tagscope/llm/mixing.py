"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

A source whose target is 1.4 times its size contributes one full copy of every document, plus a sample
for the remaining 0.4. Each document gets an inclusion probability and is ranked by its random odds
divided by its inclusion odds; the lowest ranks form the sample. The sample size is fixed in advance,
in the unit of ``size``: a constant size yields a fixed number of documents, and a word count yields a
fixed number of words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.expressions import hash_uniform
from tagscope.operators.balance import broadcast_table_if_small, join_totals
from tagscope.sources.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source weights and per-document sampling preference.

    ``weights`` has the columns ``source`` and ``weight``; sources without a positive weight are
    excluded. The total budget, ``budget`` times the corpus size, is split across sources by weight.
    Each source is capped at ``max_copies`` times its own size, and any excess is redistributed to the
    others. Inclusion probabilities are proportional to ``preference``, and are flattened if any would
    otherwise exceed 1. A null or negative size or preference is treated as 0.
    """

    weights: DataFrame
    size: Column
    preference: Column
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and max_copies of at least 1"
            )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, inclusion`` and the number of ``copies`` for each row.

    Documents are never truncated, so a source can miss its target by up to half the size of the document
    at the sample cutoff. A null source is treated as its own source, and a source of size 0 gets no copies.
    Rows with the same id and text get the same random draw, so they are sampled together like one larger
    document. Other columns are ignored, empty input gives empty output, and the result does not depend
    on partitioning.
    """
    sampling_units = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocated = _with_copies(
        sampling_units, _build_sampling_plan(sampling_units, config)
    )
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, keeping all columns. Texts are not shuffled."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    allocated = _with_copies(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(config)), plan
    )
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    return [
        F.col("source"),
        F.greatest(config.size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(config.preference.cast("double"), F.lit(0.0)).alias("preference"),
        hash_uniform(F.lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: split the budget by weight, subject to per-source caps."""
    size_cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(config.max_copies)
    ).otherwise(0.0)
    saturation_window = Window.orderBy(F.try_divide(size_cap, "weight"), "source")
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    budget_left = config.budget * F.sum("source_size").over(all_rows) - F.coalesce(
        F.sum(size_cap).over(preceding), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding), F.lit(0.0)
    )
    levels = sources.withColumn("level", F.try_divide(budget_left, weight_left))
    return levels.withColumn(
        "target", F.least(size_cap, F.col("weight") * F.max("level").over(all_rows))
    )


def _compute_sampling_designs(
    sampling_units: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``whole`` copies, sampled ``fraction`` and inclusion probability ``slope``."""
    # Sum as decimals so that row order cannot cause floating-point differences that would change a rank.
    weighted_preference_sum = F.sum(
        (F.col("preference") * F.col("size")).cast("decimal(38, 12)")
    ).cast("double")
    totals = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(weighted_preference_sum, F.sum("size")).alias("mean_preference"),
        F.max("preference").alias("top_preference"),
        F.ceil(F.sqrt(F.count("*"))).alias("buckets"),
    )
    weights = config.weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_totals(totals, weights, ["source"], "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = sampling_rate - F.floor(sampling_rate)
    mean = F.col("mean_preference")
    slope = F.least(
        F.try_divide(fraction, mean),
        F.try_divide(1 - fraction, F.col("top_preference") - mean),
    )
    design_columns = {
        "whole": F.floor(sampling_rate),
        "fraction": fraction,
        "slope": F.greatest(slope, F.lit(0.0)),
    }
    return (
        _with_targets(weighted, config)
        .withColumns(design_columns)
        .fillna(0.0, ["mean_preference"])
    )


def _with_pareto_rank(sampling_units: DataFrame, designs: DataFrame) -> DataFrame:
    """Add ``inclusion``, the Pareto ``rank`` and its approximate quantile ``bucket`` within the source."""
    draw = F.col("draw")
    inclusion = F.col("inclusion")
    fraction = F.col("fraction")
    raw_inclusion = fraction + F.col("slope") * (
        F.col("preference") - F.col("mean_preference")
    )
    quantile = 1 - (1 - fraction) / (1 - fraction + F.col("rank") * fraction)
    return (
        join_totals(sampling_units, designs, ["source"])
        .withColumn(
            "inclusion", F.least(F.greatest(raw_inclusion, F.lit(0.0)), F.lit(1.0))
        )
        .withColumn(
            "rank", F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)
        )
        .withColumn("bucket", F.floor(quantile * F.col("buckets")))
    )


def _compute_remaining_budget(sizes: DataFrame, order_col: str) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, and subtract the preceding groups' total from the budget (``room``)."""
    preceding = (
        Window.partitionBy("source")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sizes.groupBy("source", order_col).agg(
        F.sum("size").alias("size"), F.max("room").alias("room")
    )
    return totals.withColumn(
        "room", F.col("room") - F.coalesce(F.sum("size").over(preceding), F.lit(0))
    )


def _build_sampling_plan(sampling_units: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's sampling design with its sample cutoff (``last_bucket`` and ``last_rank``).

    Bucket totals locate the bucket containing the cutoff, and only that bucket is sorted. As a result,
    no task ranks more than roughly the square root of a source's document count.
    """
    designs = materialize(_compute_sampling_designs(sampling_units, config))
    ranked = _with_pareto_rank(
        sampling_units, broadcast_table_if_small(designs)
    ).filter(F.col("rank").isNotNull())
    buckets = _compute_remaining_budget(
        ranked.withColumn("room", F.col("fraction") * F.col("source_size")), "bucket"
    )
    sampled_buckets = buckets.filter(F.col("room") > 0).groupBy("source")
    last_buckets = materialize(
        sampled_buckets.agg(
            F.max("bucket").alias("bucket"), F.min("room").alias("room")
        )
    )
    boundary_ranks = _compute_remaining_budget(
        join_totals(ranked, last_buckets, ["source", "bucket"]), "rank"
    )
    last_ranks = (
        boundary_ranks.filter(F.col("size") / 2 <= F.col("room"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    cutoffs = join_totals(
        last_buckets.select("source", F.col("bucket").alias("last_bucket")),
        last_ranks,
        ["source"],
        "left",
    )
    return broadcast_table_if_small(
        materialize(join_totals(designs, cutoffs, ["source"], "left"))
    )


def _with_copies(sampling_units: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = (F.col("bucket") < F.col("last_bucket")) | (
        F.col("rank") <= F.col("last_rank")
    )
    return _with_pareto_rank(sampling_units, plan).withColumn(
        "copies", (F.col("whole") + F.when(is_sampled, 1).otherwise(0)).cast("int")
    )
