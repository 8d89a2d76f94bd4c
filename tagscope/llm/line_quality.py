"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al. 2001).

Each line is classified as good or bad from its own features and the features and states of its two neighbours.
A document's score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

import math
import operator
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.corpus import sample_labelled_documents, apply_text_udf

MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 16
MIN_SCORE = 0.3
L2_PENALTY = 10.0
MIN_SPREAD = 0.02
TEXTS_PER_BATCH = 256
NUM_LINE_FEATURES = 10

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?")))
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    "!?",
    _SYMBOLS,
)
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 255)
    for byte in range(256)
)
_UNCLASSIFIED_BYTES = bytes(byte for byte in range(256) if _BYTE_TO_CLASS[byte] == 255)


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the good state (state 1) and state transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def judge(self) -> Column:
        """Score the ``text`` column, returning a struct of ``score`` and the ``line_scores`` of its non-blank lines."""

        @F.arrow_udf("score double, line_scores array<float>")
        def score_texts(texts: pa.Array) -> pa.Array:
            offsets = range(0, max(len(texts), 1), TEXTS_PER_BATCH)
            return pa.concat_arrays(
                [
                    self._judge(texts.slice(offset, TEXTS_PER_BATCH).to_pylist())
                    for offset in offsets
                ]
            )

        return score_texts(F.col("text").cast("binary"))

    def _judge(self, texts: list[bytes | None]) -> pa.StructArray:
        documents = [_split_lines(text or b"") for text in texts]
        line_counts = np.array([len(lines) for lines in documents], np.int64)
        doc_indices = np.repeat(np.arange(len(texts)), line_counts)
        line_features = np.fromiter(
            (row for lines in documents for row in _extract_line_features(lines)),
            (np.float32, NUM_LINE_FEATURES),
        )
        lengths = np.fromiter(
            (len(line) for lines in documents for line in lines), float
        )
        is_start = np.diff(doc_indices, prepend=-1) != 0
        prob_good = forward_backward(
            _add_context_features(line_features, is_start) @ self.weights,
            self.transitions,
            is_start,
        )[0][:, 1].sum(axis=0)
        scores = np.bincount(doc_indices, prob_good * lengths, len(texts)) / np.maximum(
            np.bincount(doc_indices, lengths, len(texts)), 1
        )
        line_scores = pa.ListArray.from_arrays(
            np.append(0, line_counts.cumsum()).astype(np.int32),
            prob_good.astype(np.float32),
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores.clip(0, 1)), line_scores], ["score", "line_scores"]
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineModel:
    """Fit on one random segment of up to ``max_lines`` lines from each of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, and lines inherit their document's label. Two of every three
    segments are concatenated into one sequence so that the CRF also sees state changes. With no labels,
    all weights are 0 and every line scores 0.5.
    """

    def sample_line_features(text: bytes) -> list[float]:
        lines = _split_lines(text)
        start = zlib.crc32(text) % max(len(lines) - max_lines + 1, 1)
        return [
            value
            for row in list(_extract_line_features(lines[: start + max_lines]))[start:]
            for value in row
        ]

    sample = sample_labelled_documents(
        docs,
        labels,
        apply_text_udf(sample_line_features, "array<float>"),
        max_documents,
    )
    segments = sample["features"].combine_chunks()
    segment_indices = np.repeat(
        np.arange(len(segments)),
        segments.value_lengths().to_numpy() // NUM_LINE_FEATURES,
    )
    line_features = (
        segments.flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES).astype(float)
    )
    is_good = sample["good"].to_numpy().astype(bool)[segment_indices]
    is_start = np.diff(2 * segment_indices // 3, prepend=-1) != 0
    features = _add_context_features(line_features, is_start)
    # Standardise by the mean and standard deviation of good lines, so rare kinds of junk stand out in small samples.
    scaling_matrix = np.eye(features.shape[1])
    if is_good.any():
        std = features[is_good, :-1].std(axis=0) + MIN_SPREAD
        scaling_matrix[:-1, :-1], scaling_matrix[-1, :-1] = (
            np.diag(1 / std),
            -features[is_good, :-1].mean(axis=0) / std,
        )
    scaled_model = fit_crf(features @ scaling_matrix, is_good.astype(int), is_start)
    return LineModel(scaling_matrix @ scaled_model.weights, scaled_model.transitions)


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the per-line ``line_scores`` and ``line_is_good``.

    Blank lines are skipped, and a null or blank text scores 0. Each row is scored independently from
    its full text. Other columns are ignored, and empty input gives empty output.
    """
    scored_df = docs.select("doc_id", model.judge().alias("judged")).select(
        "doc_id", "judged.*"
    )
    return scored_df.withColumn(
        "line_is_good", F.transform("line_scores", lambda score: score >= 0.5)
    )


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop the rows that ``score_documents`` scores below ``min_score``, preserving all columns. Needs no shuffle."""
    return docs.filter(model.judge().score >= min_score)


def _split_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _extract_line_features(lines: list[bytes]) -> Iterator[tuple[float, ...]]:
    """Yield each line's features, scaled to roughly [0, 1]. None checks for a final period, which wrapped prose lacks."""
    seen = set()
    for line in lines:
        words, char_classes = line.split(), line.translate(
            _BYTE_TO_CLASS, _UNCLASSIFIED_BYTES
        )
        # Ignore a leading capital and a trailing period, which would otherwise skew the ratios of short lines.
        char_classes = char_classes[
            line[:1].isupper() : len(char_classes) - line.endswith(b".")
        ]
        yield (
            *[
                math.sqrt(char_classes.count(class_id) / len(line))
                for class_id in range(len(_CHAR_CLASSES))
            ],
            math.log(len(line)) / 8,
            math.log(len(line) / len(words)) / 3,
            1 - len(set(words)) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            line in seen,
        )
        seen.add(line)


def _add_context_features(
    line_features: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features and a bias term. Boundary lines are padded with their own features."""
    prev_features = np.where(
        is_start[:, None], line_features, np.roll(line_features, 1, axis=0)
    )
    next_features = np.where(
        np.roll(is_start, -1)[:, None],
        line_features,
        np.roll(line_features, -1, axis=0),
    )
    return np.hstack(
        [
            line_features,
            prev_features,
            next_features,
            np.ones((len(line_features), 1), line_features.dtype),
        ]
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the marginals ``[previous state, state, line]`` and log partition function of concatenated sequences.

    ``emissions`` is each line's score for state 1 relative to state 0, and ``is_start`` marks where sequences begin.
    """
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=0)
    potentials = np.exp(
        transitions[:, :, None] * ~is_start
        + np.outer([0, 1], emissions.clip(-100, 100))
    )
    next_potentials = np.where(
        np.roll(is_start, -1), 1.0, np.roll(potentials, -1, axis=2)
    )
    forward = (
        np.roll(_scan_messages(potentials, max_length), 1, axis=1)[:, None] * potentials
    )
    joint = (
        forward
        * _scan_messages(next_potentials.transpose(1, 0, 2)[:, :, ::-1], max_length)[
            :, ::-1
        ]
    )
    return joint / joint.sum(axis=(0, 1)), np.log(forward.sum(axis=(0, 1))).sum()


def _scan_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the normalised message at each position with a prefix scan, in O(log ``max_length``) array passes."""
    products = potentials / potentials.sum(axis=(0, 1))
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products.sum(axis=0)


def fit_crf(
    features: np.ndarray,
    states: np.ndarray,
    is_start: np.ndarray,
    penalty: float = L2_PENALTY,
) -> LineModel:
    """Maximise the conditional log-likelihood of the states, minus the L2 term ``penalty * ||w||^2 / 2``."""
    transition_counts = np.bincount(
        (2 * np.roll(states, 1) + states)[~is_start], minlength=4
    )
    observed = np.concatenate([states @ features, transition_counts])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, log_partition = forward_backward(
            features @ parameters[:-4], parameters[-4:].reshape(2, 2), is_start
        )
        expected = np.concatenate(
            [
                marginals[:, 1].sum(axis=0) @ features,
                marginals[:, :, ~is_start].sum(axis=2).ravel(),
            ]
        )
        loss = (
            log_partition
            - observed @ parameters
            + penalty * parameters @ parameters / 2
        )
        return loss, expected - observed + penalty * parameters

    initial_hessian = np.diag(
        np.append(np.zeros(features.shape[1]), transition_counts / 4) + penalty
    )
    initial_hessian[:-4, :-4] += features.T @ features / 4
    parameters = _minimize_bfgs(loss_and_gradient, np.linalg.inv(initial_hessian))
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimize_bfgs(
    objective: Callable, inverse_hessian: np.ndarray, max_iter: int = 200
) -> np.ndarray:
    """Minimise ``objective`` using BFGS with a backtracking line search, starting from zero."""
    x = np.zeros(len(inverse_hessian))
    loss, gradient = objective(x)
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-5:
            break
        step /= max(1.0, np.abs(step).max() / 4)
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 0:
            projection = np.eye(len(x)) - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        x, (loss, gradient) = x + step, trial
    return x
