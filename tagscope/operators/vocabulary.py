"""Fitted vocabulary and TF-IDF feature extraction."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.text import tokens

# Default vocabulary size limit. A vocabulary is sent to every task, so its size is checked wherever one is built.
MAX_TERMS = 250_000
TOKENS_PER_SLICE = 200_000
FEATURES_TYPE = "array<struct<term_index: int, occurrences: long, weight: double>>"


class VocabularyTooLargeError(ValueError):
    """Raised when a vocabulary has too many terms to send to every task."""


class SparseRows(NamedTuple):
    """Non-zero features of a batch of texts in coordinate (COO) format, sorted by row and term index."""

    row: np.ndarray
    term_index: np.ndarray
    occurrences: np.ndarray
    weight: np.ndarray


def collect_terms(df: DataFrame, max_terms: int = MAX_TERMS) -> pa.Table:
    """Collect one row per ``term`` to the driver in UTF-8 byte order, raising if there are over ``max_terms``."""
    terms = df.limit(max_terms + 1).toArrow()
    if terms.num_rows > max_terms:
        raise VocabularyTooLargeError(
            f"more than {max_terms} terms; raise the limit, or score by join"
        )
    return terms.sort_by("term")


def slice_by_token_count(token_lists: pa.Array) -> list[slice]:
    """Split a batch into row slices of bounded token count, as n-grams use far more memory than tokens."""
    token_counts = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(token_counts) - token_counts) // TOKENS_PER_SLICE
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(token_counts)]
    return list(map(slice, bounds, bounds[1:]))


def extract_ngrams(
    token_lists: pa.Array,
    max_words: int,
    allowed_first: pa.Array | None = None,
    allowed_next: pa.Array | None = None,
) -> pa.Table:
    """Return every n-gram (``term``) in a batch of texts with its source ``row`` index. Runs on executors.

    ``allowed_first`` and ``allowed_next`` optionally restrict an n-gram's first and subsequent words.
    """
    # Copy the input: Arrow's if_else returns corrupt strings for a slice with a non-zero offset.
    token_lists = pa.concat_arrays([token_lists])
    words = pc.list_flatten(token_lists).cast(pa.string())
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    ngrams, next_words = (
        words if allowed is None else pc.if_else(pc.is_in(words, allowed), words, None)
        for allowed in (allowed_first, allowed_next)
    )
    tables = [pa.table({"row": row_indices, "term": ngrams})]
    for offset in range(1, min(max_words, len(words))):
        ngrams = pc.binary_join_element_wise(ngrams[:-1], next_words[offset:], " ")
        tables.append(
            pa.table({"row": row_indices[offset:], "term": ngrams}).filter(
                row_indices[offset:] == row_indices[:-offset]
            )
        )
    return pa.concat_tables(tables).drop_null()


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms in UTF-8 byte order with their inverse document frequencies.

    A term is an n-gram of up to ``max_words`` tokens; its position is its feature index.
    """

    terms: list[str]
    idf: np.ndarray
    max_words: int = 2

    @classmethod
    def from_table(cls, df: DataFrame, max_words: int = 2) -> "Vocabulary":
        """Build a vocabulary from a DataFrame with ``term`` and ``idf`` columns."""
        return cls.from_arrow(collect_terms(df.select("term", "idf")), max_words)

    @classmethod
    def from_arrow(cls, terms: pa.Table, max_words: int = 2) -> "Vocabulary":
        return cls(terms["term"].to_pylist(), terms["idf"].to_numpy(), max_words)

    @property
    def size(self) -> int:
        return len(self.terms)

    def to_table(self, spark: SparkSession, **extra_columns: np.ndarray) -> DataFrame:
        """Return a DataFrame with one row per term, holding its index, IDF and any ``extra_columns``."""
        term_index = np.arange(self.size, dtype=np.int32)
        columns = {
            "term": pa.array(self.terms, pa.string()),
            "term_index": term_index,
            "idf": self.idf,
            **extra_columns,
        }
        return spark.createDataFrame(pa.table(columns))

    def weigh(self, token_lists: pa.Array) -> SparseRows:
        """Compute TF-IDF weights of in-vocabulary terms, L2-normalized per text. Runs on executors."""
        terms = pa.array(self.terms, pa.string())
        chunks = [
            self._weigh_slice(token_lists[rows], rows.start, terms)
            for rows in slice_by_token_count(token_lists)
        ]
        return SparseRows(*map(np.concatenate, zip(*chunks)))

    def _weigh_slice(
        self, token_lists: pa.Array, row_offset: int, terms: pa.Array
    ) -> SparseRows:
        ngrams = extract_ngrams(token_lists, self.max_words)
        vocab_indices = pc.index_in(ngrams["term"], terms).fill_null(-1).to_numpy()
        flat_indices = ngrams["row"].to_numpy() * self.size + vocab_indices
        unique_indices, occurrences = np.unique(
            flat_indices[vocab_indices >= 0], return_counts=True
        )
        row, term_index = np.divmod(unique_indices, max(self.size, 1))
        weight = occurrences * self.idf[term_index]
        l2_norm = np.sqrt(np.bincount(row, weight * weight))
        return SparseRows(
            row_offset + row,
            term_index.astype(np.int32),
            occurrences,
            weight / l2_norm[row],
        )

    def features(self, text_col: Column | str) -> Column:
        """Return each text's non-zero TF-IDF features in index order.

        The array is empty if the text is null or has no in-vocabulary terms. No shuffle or row ID is
        needed. The Arrow UDF is about three times as fast as the equivalent higher-order SQL
        functions, which Spark evaluates in interpreted mode.
        """

        @F.arrow_udf(FEATURES_TYPE)
        def tfidf(token_lists: pa.Array) -> pa.Array:
            row, *fields = self.weigh(token_lists)
            offsets = np.searchsorted(row, np.arange(len(token_lists) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, SparseRows._fields[1:])
            )

        return tfidf(tokens(text_col))
