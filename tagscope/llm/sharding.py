"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix (Gustedt 2008).

The matrix gives the number of rows each input partition sends to each receiver, and is sampled from the
distribution a uniform permutation would produce. Each partition permutes its rows and splits them according
to its matrix row; after the exchange, receivers permute again. All steps, including sampling, use built-in SQL.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.llm.expressions import floor_div, hash_uniform
from tagscope.operators.balance import broadcast_table_if_small, get_shuffle_partitions
from tagscope.sources.workspace import checkpoint, materialize

MAX_BROADCAST_CELLS = 1_000_000
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_POSITION_MASK = 2**33 - 1


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot`` (consecutive within each shard). Shard row counts differ by at most one.

    Assignment never depends on column values, so nulls, long texts and duplicates need no special handling
    and there is no key skew. Input columns named ``shard`` or ``slot`` are replaced. If there are fewer rows
    than shards, or none, the trailing shards are empty. The result is deterministic for a given seed and
    input partitioning; a checkpoint keeps partitions stable between the count and the exchange. A shard
    larger than an input partition is split across several receivers, so few shards do not limit parallelism.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    checkpointed = checkpoint(df.select(F.struct("*").alias("row")))
    indexed = checkpointed.select(
        "row",
        F.spark_partition_id().alias("sender"),
        F.monotonically_increasing_id().alias("id"),
    )
    partition_counts = dict(indexed.groupBy("sender").count().collect())
    send_counts = [
        partition_counts.get(sender, 0)
        for sender in range(max(partition_counts, default=0) + 1)
    ]
    num_splits = math.ceil(len(send_counts) / num_shards)
    base_size, remainder = divmod(sum(send_counts), num_shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
    recv_counts = [
        size * (i + 1) // num_splits - size * i // num_splits
        for size in shard_sizes
        for i in range(num_splits)
    ]

    permuted = indexed.sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.lit("send"), "id"), "id"
    )
    with_position = permuted.withColumn(
        "position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    )
    matrix = sample_communication_matrix(
        df.sparkSession, send_counts, recv_counts, seed
    )
    with_receiver = _range_join_cells(
        with_position,
        matrix,
        stride=1 + sum(send_counts) // (len(send_counts) * len(recv_counts)),
    )

    shard = floor_div(F.col("receiver"), num_splits)
    shard_size = base_size + (shard < remainder).cast("long")
    first_slot = floor_div(shard_size * (F.col("receiver") % num_splits), num_splits)
    receiver_window = Window.partitionBy("receiver").orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), "id"), "id"
    )
    slot = first_slot + F.row_number().over(receiver_window) - 1
    data_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_receiver.select(
        *data_columns, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file is sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    spark: SparkSession,
    send_counts: Sequence[int],
    recv_counts: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample a random matrix with the given row and column sums, and return its non-zero cells.

    Each cell assigns the ``sender``'s rows from position ``start`` (inclusive) to ``end`` (exclusive) to
    ``receiver``. Senders are bisected recursively, and each step splits the group's per-receiver counts
    between the two halves. The matrix is therefore sampled in parallel and never collected on one node.
    """
    sender_offsets = _padded_prefix_sums(send_counts)
    receiver_offsets = _padded_prefix_sums(recv_counts)
    groups = spark.range(0, 1, 1, 1).select(
        F.col("id").alias("sender"),
        F.from_json(F.lit(json.dumps(sender_offsets)), "array<long>").alias("senders"),
        F.from_json(F.lit(json.dumps(receiver_offsets)), "array<long>").alias("bounds"),
    )
    mid = F.shiftright(F.size("senders"), 1)
    group_seed = F.xxhash64(F.lit(seed), "sender", mid)
    left_bounds = _sample_multivariate_hypergeometric(
        F.col("bounds"),
        F.get("senders", mid) - F.get("senders", 0),
        group_seed,
        len(recv_counts),
    )
    halves = F.array(
        F.struct(
            "sender",
            F.slice("senders", 1, mid + 1).alias("senders"),
            F.col("drawn").alias("bounds"),
        ),
        F.struct(
            (F.col("sender") + mid).alias("sender"),
            F.slice("senders", mid + 1, mid + 1).alias("senders"),
            F.zip_with("bounds", "drawn", lambda total, left: total - left).alias(
                "bounds"
            ),
        ),
    )
    for level in range(1, (len(send_counts) - 1).bit_length() + 1):
        groups = groups.withColumn("drawn", left_bounds).select(F.inline(halves))
        if level % 7 == 0:
            groups = groups.repartition(get_shuffle_partitions(groups), "sender")
    starts, ends = (
        F.slice("bounds", start_index, len(recv_counts)) for start_index in (1, 2)
    )
    ranges = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    cells = groups.select("sender", F.posexplode(ranges).alias("receiver", "range"))
    return cells.select("sender", "receiver", "range.*").filter(
        F.col("end") > F.col("start")
    )


def _padded_prefix_sums(counts: Sequence[int]) -> list[int]:
    """Return prefix sums starting at 0, after zero-padding ``counts`` to a power-of-two length."""
    padding = [0] * (2 ** (len(counts) - 1).bit_length() - len(counts))
    return [0, *accumulate([*counts, *padding])]


def _sample_multivariate_hypergeometric(
    bounds: Column, draws: Column, seed: Column, num_categories: int
) -> Column:
    """Sample a multivariate hypergeometric by bisecting the categories. ``bounds`` and the result are prefix sums."""

    def bisect_level(drawn: Column, step: Column) -> Column:
        def build_params(index: Column) -> Column:
            left = F.shiftright(index, 1)
            right = F.shiftright(index + 1, 1)
            lower_bound = F.get(bounds, left * 2 * step)
            return F.struct(
                (F.get(bounds, right * 2 * step) - lower_bound).alias("total"),
                (F.get(bounds, index * step) - lower_bound).alias("marked"),
                (F.get(drawn, right) - F.get(drawn, left)).alias("draws"),
                F.xxhash64(seed, index * step).alias("seed"),
                F.get(drawn, left).alias("earlier"),
            )

        params = F.transform(F.sequence(F.lit(0), 2 * F.size(drawn) - 2), build_params)
        return F.transform(
            params,
            lambda p: p.earlier
            + sample_hypergeometric(p.total, p.marked, p.draws, p.seed),
        )

    steps = F.lit(
        [2**power for power in reversed(range((num_categories - 1).bit_length()))]
    ).cast("array<int>")
    return F.aggregate(steps, F.array(F.lit(0), draws), bisect_level)


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of marked items in ``draws`` draws without replacement, using the Gumbel-max trick.

    The support is truncated; the excluded outcomes have a combined probability below 1e-19.
    """
    marked_fraction = marked / F.greatest(total, F.lit(1))
    mean = draws * marked_fraction
    radius = (
        10
        * F.sqrt(
            mean
            * (1 - marked_fraction)
            * (total - draws)
            / F.greatest(total - 1, F.lit(1))
        )
        + 30
    )
    min_outcome = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - radius))
    max_outcome = F.least(marked, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (marked - k) / (k + 1) * (draws - k) / (total - marked - draws + k + 1)
        )
        candidate = make_candidate(
            acc.log_weight - F.ln(-F.ln(hash_uniform(seed, k))), k
        )
        return make_state(
            acc.log_weight + F.ln(pmf_ratio), F.greatest(acc.best, candidate)
        )

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(-math.inf), min_outcome)
    )
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial_state, update_state
    ).best.outcome


def _range_join_cells(df: DataFrame, matrix: DataFrame, stride: int) -> DataFrame:
    """Range-join each row to the matrix cell containing its position, using bins about one cell wide as the join key."""
    bins = F.sequence(
        floor_div(F.col("start"), stride), floor_div(F.col("end") - 1, stride)
    )
    cells = broadcast_table_if_small(
        materialize(matrix.withColumn("stretch", F.explode(bins))), MAX_BROADCAST_CELLS
    )
    candidates = df.withColumn("stretch", floor_div(F.col("position"), stride)).join(
        cells, ["sender", "stretch"]
    )
    return candidates.filter(
        F.col("position").between(F.col("start"), F.col("end") - 1)
    )
