"""Stochastic gradient descent for the text-to-rating model, using iterative parameter mixing.

Examples are randomly partitioned into shards. In each pass, every shard runs SGD on its own
examples starting from the current weights. The results are then averaged (McDonald, Hall and Mann
2010), weighted per term by the shard's sum of squared feature values. Memory is linear in the
vocabulary size, whereas the exact solver stores an entry for every pair of co-occurring terms.
"""

import hashlib
import json
import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.stats import total
from tagscope.operators.balance import repeat_rows
from tagscope.operators.ridge import DEFAULT_PENALTY
from tagscope.operators.scoring import RatingModel
from tagscope.operators.vocabulary import Vocabulary
from tagscope.sources import storage
from tagscope.sources.workspace import materialize, release_materialized

logger = logging.getLogger(__name__)

# Split frequent texts into examples of at most this many pairs so they spread across all shards.
PAIRS_PER_EXAMPLE = 16


@dataclass(frozen=True)
class SgdSettings:
    """Hyperparameters for minimizing ``(MSE + penalty * sum(coef ** 2)) / 2``.

    Training stops early after ``patience`` consecutive passes that improve the best objective by less
    than ``tolerance``. Each shard runs as one task. ``shards`` affects the fitted weights, so it is
    configured rather than derived from the data; on a cluster, raise it to the number of cores.
    """

    penalty: float = DEFAULT_PENALTY
    max_passes: int = 1_000
    tolerance: float = 1e-3
    patience: int = 5
    learning_rate: float = 0.2
    batch_size: int = 256
    shards: int = 8
    seed: int = 42


@dataclass
class SgdCheckpoint:
    """The state needed to resume training. ``objectives[k]`` is the objective after ``k`` passes.

    Each pass evaluates the objective at its starting weights, so until training finishes,
    ``weights`` (intercept last) are one pass ahead of ``objectives``.
    """

    fingerprint: str
    weights: list[float]
    objectives: list[float] = field(default_factory=list)
    finished: bool = False


class SgdFit(NamedTuple):
    model: RatingModel
    objectives: list[float]
    pairs: int

    @property
    def passes(self) -> int:
        return len(self.objectives) - 1


def should_stop(objectives: list[float], settings: SgdSettings) -> bool:
    """Return whether training has reached ``max_passes`` or met the early stopping criterion."""
    passes = len(objectives) - 1
    improvements = np.minimum.accumulate(objectives)[:-1] - objectives[1:]
    has_plateaued = passes >= settings.patience and bool(
        np.all(improvements[-settings.patience :] < settings.tolerance)
    )
    return has_plateaued or passes >= settings.max_passes


class _MiniBatch:
    """A mini-batch stored as a sparse COO matrix whose last column is the constant 1 for the intercept."""

    def __init__(self, examples: pa.RecordBatch, num_columns: int):
        entries = pc.list_flatten(examples["features"])
        num_rows = examples.num_rows
        self.row = np.append(
            pc.list_parent_indices(examples["features"]).to_numpy(), np.arange(num_rows)
        )
        self.column = np.append(
            entries.field("term_index").to_numpy(), np.full(num_rows, num_columns - 1)
        )
        self.value = np.append(entries.field("weight").to_numpy(), np.ones(num_rows))
        self.pairs = examples["pairs"].to_numpy()
        self.rating = examples["rating"].to_numpy()

    def errors(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column]) - self.rating

    def step(
        self, weights: np.ndarray, learning_rate: float, penalty: float
    ) -> np.ndarray:
        """Return the weights after one gradient step.

        Each weight's update is damped by a bound on its curvature. This prevents overshooting on
        terms that dominate the batch, while rare terms still update at the full learning rate.
        """

        def weighted_column_sums(example_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                self.column,
                self.value * (self.pairs * example_values)[self.row],
                len(weights),
            )

        l2_penalty = np.append(
            np.full(len(weights) - 1, penalty * self.pairs.sum()), 0.0
        )
        gradient = weighted_column_sums(self.errors(weights)) + l2_penalty * weights
        curvature = weighted_column_sums(np.bincount(self.row, self.value)) + l2_penalty
        return weights - gradient / (1 / learning_rate + curvature)


def _run_pass(
    shards: DataFrame, start: np.ndarray, number: int, settings: SgdSettings
) -> tuple[np.ndarray, float]:
    """Run pass ``number`` and return the averaged weights and the total squared error at the ``start`` weights."""
    # Scale up the learning rate: a shard takes fewer steps than sequential SGD, and averaging reduces the noise.
    learning_rate = settings.learning_rate * settings.shards**0.5 / number

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([settings.seed, number])
        weights = start
        mixing_weights = np.zeros(len(start))
        squared_error = 0.0
        for batch in batches:
            indices = rng.permutation(batch.num_rows)
            for offset in range(0, batch.num_rows, settings.batch_size):
                mini_batch = _MiniBatch(
                    batch.take(indices[offset : offset + settings.batch_size]),
                    len(start),
                )
                squared_error += mini_batch.pairs @ mini_batch.errors(start) ** 2
                mixing_weights += np.bincount(
                    mini_batch.column,
                    mini_batch.pairs[mini_batch.row] * mini_batch.value**2,
                    len(start),
                )
                weights = mini_batch.step(weights, learning_rate, settings.penalty)
        sums = np.concatenate(
            [weights * mixing_weights, mixing_weights, [squared_error]]
        )
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    sums_df = (
        shards.mapInArrow(train_shard, "position long, value double")
        .groupBy("position")
        .sum("value")
    )
    sums = sums_df.toArrow().sort_by("position")["sum(value)"].to_numpy()
    weighted_sums, mixing_weights = sums[:-1].reshape(2, -1)
    return weighted_sums / np.where(mixing_weights > 0, mixing_weights, 1), float(
        sums[-1]
    )


def _shard_examples(
    texts: DataFrame, vocabulary: Vocabulary, num_shards: int, seed: int
) -> DataFrame:
    examples = repeat_rows(
        texts.withColumn("features", vocabulary.features("tag")),
        "examples",
        "example_no",
    )
    return (
        examples.select(
            F.xxhash64(F.lit(seed), "tag", "example_no").alias("ticket"),
            "features",
            (F.col("rating_sum") / F.col("pairs")).alias("rating"),
            (F.col("pairs") / F.col("examples")).alias("pairs"),
        )
        .repartition(num_shards, "ticket")
        .sortWithinPartitions("ticket")
        .drop("ticket")
    )


def _restore_checkpoint(
    spark: SparkSession, path: str | None, fresh: SgdCheckpoint
) -> SgdCheckpoint:
    """Return the saved checkpoint if it exists and its fingerprint matches; otherwise return ``fresh``."""
    if path is None or not storage.exists(spark, path):
        return fresh
    saved = SgdCheckpoint(**json.loads(storage.read_small_file(spark, path)))
    return saved if saved.fingerprint == fresh.fingerprint else fresh


def fit_sgd(
    texts: DataFrame,
    vocabulary: Vocabulary,
    settings: SgdSettings = SgdSettings(),
    checkpoint_path: str | None = None,
) -> SgdFit:
    """Train on labelled texts, initializing the coefficients to zero and the intercept to the mean rating.

    If ``checkpoint_path`` is set, weights and objectives are saved after every pass, and a later
    call with the same data and settings resumes from that checkpoint.
    """
    spark = texts.sparkSession
    texts = materialize(
        texts.withColumn("examples", F.ceil(F.col("pairs") / PAIRS_PER_EXAMPLE))
    )
    # Each example is labelled with its text's mean rating, so within-text variance is irreducible error.
    within_text_error = F.col("rating_squares") - F.pow("rating_sum", 2) / F.col(
        "pairs"
    )
    content_hash_expr = F.bit_xor(F.xxhash64("tag", "pairs", F.round("rating_sum", 3)))
    pairs, rating_sum, irreducible_error, content_hash = texts.agg(
        total("pairs"), total("rating_sum"), total(within_text_error), content_hash_expr
    ).first()
    if not pairs:
        return SgdFit(RatingModel(vocabulary, np.zeros(vocabulary.size), 0.0), [0.0], 0)

    fingerprint_input = json.dumps(
        [content_hash, asdict(settings), vocabulary.terms, vocabulary.idf.tolist()]
    )
    initial_checkpoint = SgdCheckpoint(
        hashlib.sha256(fingerprint_input.encode()).hexdigest(),
        [0.0] * vocabulary.size + [rating_sum / pairs],
    )
    checkpoint = _restore_checkpoint(spark, checkpoint_path, initial_checkpoint)
    shards = _shard_examples(
        texts, vocabulary, settings.shards, settings.seed
    ).persist()
    try:
        while not checkpoint.finished:
            weights = np.array(checkpoint.weights)
            averaged_weights, squared_error = _run_pass(
                shards, weights, len(checkpoint.objectives) + 1, settings
            )
            mse = max(squared_error + irreducible_error, 0.0) / pairs
            checkpoint.objectives.append(
                float(mse + settings.penalty * weights[:-1] @ weights[:-1]) / 2
            )
            logger.info(
                "objective after %d passes: %.6f",
                len(checkpoint.objectives) - 1,
                checkpoint.objectives[-1],
            )
            checkpoint.finished = should_stop(checkpoint.objectives, settings)
            if not checkpoint.finished:
                checkpoint.weights = averaged_weights.tolist()
            if checkpoint_path:
                storage.write_small_file(
                    spark, checkpoint_path, json.dumps(asdict(checkpoint))
                )
    finally:
        shards.unpersist()
        release_materialized(texts)
    model = RatingModel(
        vocabulary, np.array(checkpoint.weights[:-1]), checkpoint.weights[-1]
    )
    return SgdFit(model, checkpoint.objectives, pairs)
