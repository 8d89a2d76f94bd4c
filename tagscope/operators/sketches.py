"""Approximate distinct counts and frequent items using bounded-size sketches."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import total
from tagscope.functions.text import words
from tagscope.functions.times import month_label, utc_month
from tagscope.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of movies and users per UTC month."""
    return ratings.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count("*").alias("ratings_count"),
        F.hll_sketch_agg("movie_id", HLL_LG_CONFIG_K).alias("films"),
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall (``all``) by merging ``monthly_sketches``."""
    aggregations = [
        total("ratings_count").alias("ratings_count"),
        F.hll_sketch_estimate(F.hll_union_agg("films")).alias("films_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
    ]
    periods = F.array(month_label("month"), F.format_string("%04d", F.year("month")))
    by_period = (
        sketches.withColumn("time_span", F.explode(periods))
        .groupBy("time_span")
        .agg(*aggregations)
    )
    return by_period.unionByName(
        sketches.agg(F.lit("all").alias("time_span"), *aggregations)
    )


def _summarize_words(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield lower-bound counts for up to ``max_counters`` words, then the partition total under a null word."""
    summary = pa.table(
        {"word": pa.array([], pa.string()), "estimate": pa.array([], pa.int64())}
    )
    total_words = 0
    for batch in batches:
        batch_words = pc.list_flatten(batch["words"]).cast(pa.string())
        total_words += len(batch_words)
        batch_counts = pa.table(
            batch_words.value_counts().flatten(), summary.column_names
        )
        merged = pa.concat_tables([summary, batch_counts]).group_by(
            "word", use_threads=False
        )
        summary = merged.aggregate([("estimate", "sum")]).rename_columns(
            {"estimate_sum": "estimate"}
        )
        if summary.num_rows > max_counters:
            counts = summary["estimate"].to_numpy()
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
            summary = pa.table({"word": summary["word"], "estimate": counts}).filter(
                counts > 0
            )
    yield from summary.to_batches()
    yield pa.record_batch(
        {"word": [None], "estimate": [total_words]}, schema=summary.schema
    )


def find_frequent_words(
    lines: DataFrame, min_support: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support`` in a single pass.

    Uses a Misra-Gries (1982) summary with ``1 / max_error`` counters per partition. An ``estimate``
    never overcounts, and undercounts by at most ``max_error * total_words``. Words less than
    ``max_error`` below the support threshold may be returned as false positives.
    """
    summaries = lines.select(words("line_text").alias("words")).mapInArrow(
        lambda batches: _summarize_words(batches, math.ceil(1 / max_error)),
        "word string, estimate long",
    )
    counts = materialize(
        summaries.groupBy("word").agg(F.sum("estimate").alias("estimate"))
    )
    total_words = counts.filter(F.col("word").isNull()).select("estimate").scalar()
    candidates = counts.filter(F.col("word").isNotNull()).withColumn(
        "total_words", total_words
    )
    return candidates.filter(
        F.col("estimate") >= (min_support - max_error) * F.col("total_words")
    )
