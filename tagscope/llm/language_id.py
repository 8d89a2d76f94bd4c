"""Language identification by error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword, and one logistic classifier over hashed byte n-grams predicts each
bit. Loss-weighted decoding (Escalera et al. 2010) picks the nearest codeword, weighting each bit by
its classifier's accuracy on that language.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.corpus import apply_text_udf
from tagscope.llm.expressions import hash_uniform
from tagscope.sources.workspace import materialize

UNDETERMINED = "und"
MAX_TRAINING_PASSAGES = 24_000
PASSAGE_CHARS = 60
PASSAGES_PER_DOCUMENT = 4
MIN_DOCUMENTS = 50
MIN_MARGIN = 0.5
HASH_BITS = 17
MAX_NGRAM_SIZE = 4
EPOCHS = 3
BLOCK_BYTES = 2**16

_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# One row per n-gram size (1 to 4 bytes): odd multipliers that mix into the high bits, and masks that select the bytes.
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. Every matrix has one column per codeword bit.

    ``code`` (+1 or -1) and ``trust`` (decoding weights) have one row per language; ``weights`` has one per n-gram hash.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return normalised language scores, inversely proportional to each codeword's weighted logistic loss."""
        distances = (self.trust * np.logaddexp(0, -self.code * logits)).sum(axis=1)
        inverse_distances = 1 / np.maximum(distances, 1e-300)
        return inverse_distances / inverse_distances.sum()

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """Return the predicted language, its score, and its margin over the runner-up."""
        decoded_text = text.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, decoded_text)):
            return UNDETERMINED, 0.0, 0.0
        weight_sums = np.zeros(self.code.shape[1])
        num_ngrams = 0
        for hashes in _iter_ngram_hash_blocks(decoded_text):
            weight_sums += np.ones(len(hashes), np.float32) @ self.weights.take(
                hashes, axis=0
            )
            num_ngrams += len(hashes)
        scores = self.decode(weight_sums * _length_scale(num_ngrams))
        runner_up, best = np.sort(np.append(scores, 0.0))[-2:]
        return self.languages[scores.argmax()], float(best), float(best - runner_up)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction depends only on the row's full, untruncated text. It is ambiguous if the runner-up's
    score is within ``min_margin``; ties are broken by language name. Null or empty texts, texts with
    no letters, and all texts if the model has no languages get ``und``, a score of 0 and the flag.
    Duplicate rows each get an output row, other columns are ignored, and empty input gives empty output.
    """
    prediction = apply_text_udf(
        model.predict, "lang_pred string, score double, lead double"
    ).alias("best")
    is_ambiguous = (F.col("best.lead") < min_margin).alias("ambiguous")
    return docs.select("doc_id", prediction).select(
        "doc_id", "best.lang_pred", "best.score", is_ambiguous
    )


def fit_language_model(
    docs: DataFrame, max_passages: int = MAX_TRAINING_PASSAGES, seed: int = 42
) -> LanguageModel:
    """Fit on at most ``max_passages`` short passages, sampled evenly across the languages in ``lang``.

    Passages are sampled from any position in a text and deduplicated. Rows with a null ``lang`` or
    with no letters are ignored.
    """
    sample = _sample_passages(docs, max_passages, seed).toArrow()
    labels = sample["lang"].to_pylist()
    languages = tuple(sorted(set(labels)))
    label_indices = np.array([languages.index(label) for label in labels], int)
    ngram_hashes = [
        np.concatenate(list(_iter_ngram_hash_blocks(passage)))
        for passage in sample["passage"].to_pylist()
    ]
    codewords = build_codewords(len(languages), seed)
    weights, is_correct = _fit_bit_classifiers(ngram_hashes, codewords[label_indices])
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, label_indices, is_correct)
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def build_codewords(num_languages: int, seed: int = 42) -> np.ndarray:
    """Build an exhaustive code for up to six languages; for more, pick the best separated of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        2 * (np.arange(num_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    off_diagonal = ~np.eye(num_languages, dtype=bool)
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=lambda code: (code @ code.T)[off_diagonal].max(),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_passages(docs: DataFrame, max_passages: int, seed: int) -> DataFrame:
    """Sample ``lang, passage`` rows in a seeded random order. Documents are downsampled before any split or shuffle."""
    labelled_docs = docs.select("lang", "text").filter(
        F.isnotnull("lang") & _has_letter(F.col("text"))
    )
    # Duplicate texts hash to the same value, so the sampling rate must be based on the distinct count.
    text_counts = materialize(
        labelled_docs.groupBy("lang").agg(
            F.approx_count_distinct("text").alias("texts")
        )
    )
    num_languages = text_counts.count()
    if num_languages > max_passages:
        raise ValueError(
            f"max_passages must be at least the number of languages, {num_languages}"
        )
    quota = max_passages // max(num_languages, 1)
    target_docs = max(quota / PASSAGES_PER_DOCUMENT, MIN_DOCUMENTS)
    sampled_docs = labelled_docs.join(F.broadcast(text_counts), "lang").filter(
        hash_uniform(F.lit(seed), "text") * F.col("texts") < target_docs
    )

    def with_sort_key(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), passage).alias("ticket"), passage.alias("passage")
        )

    chunks = F.regexp_extract_all(
        "text", F.lit(rf"\S.{{0,{PASSAGE_CHARS - 1}}}(?!\S)|\S{{1,{PASSAGE_CHARS}}}"), 0
    )
    shuffled_chunks = F.sort_array(
        F.transform(F.filter(F.array_distinct(chunks), _has_letter), with_sort_key)
    )
    # Cap each text at twice its share of the quota, so a very long one cannot dominate its language's sample.
    max_per_text = F.ceil(2 * quota / F.least("texts", F.lit(target_docs))).cast("int")
    passages = sampled_docs.select(
        "lang", F.inline(F.slice(shuffled_chunks, 1, max_per_text))
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("ticket"), "passage")
    )
    sampled_passages = passages.withColumn("rank", rank).filter(F.col("rank") <= quota)
    return sampled_passages.orderBy(
        F.xxhash64("lang", "passage"), "lang", "passage"
    ).limit(max_passages)


def _iter_ngram_hash_blocks(text: str) -> Iterator[np.ndarray]:
    """Yield blocks of 1- to 4-byte n-gram hashes, after lowercasing and collapsing ASCII non-letters to one space."""
    normalized = b" %b    " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )
    windows = np.ndarray(len(normalized) - MAX_NGRAM_SIZE, "<u4", normalized, strides=1)
    for start in range(0, len(windows), BLOCK_BYTES):
        ngrams = windows[start : start + BLOCK_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams * _HASH_MULTIPLIERS >> 32 - HASH_BITS).ravel()


def _length_scale(num_ngrams):
    """Scale logits to grow with sqrt(length), capped at one passage so long mixed-language texts stay ambiguous."""
    return np.sqrt(np.minimum(num_ngrams, MAX_NGRAM_SIZE * PASSAGE_CHARS)) / num_ngrams


def _fit_bit_classifiers(
    ngram_hashes: list[np.ndarray], targets: np.ndarray, batch_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression for all bits at once with AdaGrad.

    Returns the weights and a mask of the bits predicted correctly for each passage before it was first
    trained on (progressive validation).
    """
    weights = np.zeros((2**HASH_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    is_correct = np.zeros(targets.shape, bool)
    for epoch in range(EPOCHS):
        for start in range(0, len(ngram_hashes), batch_size):
            batch = slice(start, start + batch_size)
            counts = np.array([len(hashes) for hashes in ngram_hashes[batch]])
            active_hashes, col_indices = np.unique(
                np.concatenate(ngram_hashes[batch]), return_inverse=True
            )
            flat_indices = (
                np.repeat(np.arange(len(counts)), counts) * len(active_hashes)
                + col_indices
            )
            features = np.bincount(
                flat_indices,
                np.repeat(_length_scale(counts), counts),
                len(counts) * len(active_hashes),
            )
            features = features.reshape(len(counts), -1)
            margins = features @ weights[active_hashes] * targets[batch]
            if epoch == 0:
                is_correct[batch] = margins > 0
            gradient = features.T @ (
                -targets[batch] * np.exp(-np.logaddexp(0, margins))
            )
            squared_grad_sums[active_hashes] += gradient**2
            weights[active_hashes] -= gradient / np.sqrt(
                squared_grad_sums[active_hashes]
            )
    return weights, is_correct
