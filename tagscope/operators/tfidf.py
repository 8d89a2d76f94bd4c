"""Terms of texts, fitting a vocabulary on them, and TF-IDF tables."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import total, zero_if_null
from tagscope.functions.text import tokens
from tagscope.functions.times import utc_year
from tagscope.operators.balance import join_totals
from tagscope.operators.ranking import top_n_per_group
from tagscope.operators.vocabulary import (
    MAX_TERMS,
    Vocabulary,
    VocabularyTooLargeError,
    extract_ngrams,
    slice_by_token_count,
)

MAX_FEATURES = 2_000


def smooth_idf(documents, doc_freq, log=F.log):
    """Inverse document frequency of columns or arrays, as if one more document held every term."""
    return log((1 + documents) / (1 + doc_freq)) + 1


def explode_terms(
    texts: DataFrame, text: str, keep: Sequence[str], max_words: int = 2
) -> DataFrame:
    """One row per occurrence of a ``term``, with its length in ``words`` and the columns to keep."""
    places = [f"_word{place}" for place in range(max_words)]
    shifted = [
        F.slice("_tokens", place + 1, F.array_size("_tokens"))
        for place in range(max_words)
    ]
    windows = texts.select(*keep, tokens(text).alias("_tokens")).select(
        *keep, F.inline(F.arrays_zip(*shifted)).alias(*places)
    )
    phrase = F.col(places[0])
    cells = [F.lit(1), phrase]
    for length, word in enumerate(places[1:], start=2):
        phrase = F.concat(phrase, F.lit(" "), word)
        cells += [F.lit(length), phrase]
    terms = windows.select(
        *keep, F.stack(F.lit(max_words), *cells).alias("words", "term")
    )
    return terms.filter(F.col("term").isNotNull())


def _count_terms_per_text(
    texts: DataFrame, text: str, keep: Sequence[str], max_words: int
) -> DataFrame:
    """Sort each text's terms and measure the runs of equal ones."""
    words = F.col("_tokens")
    terms = F.col("_terms")
    ends = F.col("_ends")
    phrases = [words]
    for place in range(2, max_words + 1):
        followers = F.slice(words, place, F.array_size(words))
        phrases.append(
            F.zip_with(
                phrases[-1],
                followers,
                lambda phrase, word: F.concat(phrase, F.lit(" "), word),
            )
        )
    last_places = F.transform(
        terms,
        lambda term, place: F.when(~term.eqNullSafe(F.get(terms, place + 1)), place),
    )
    runs = F.transform(
        ends,
        lambda end, k: F.struct(
            terms[end], end - F.coalesce(F.get(ends, k - 1), F.lit(-1))
        ),
    )
    word_count = (
        F.octet_length("term") - F.octet_length(F.replace("term", F.lit(" "))) + 1
    )
    return (
        texts.select(*keep, tokens(text).alias("_tokens"))
        .select(
            *keep, F.sort_array(F.array_compact(F.concat(*phrases))).alias("_terms")
        )
        .withColumn("_ends", F.array_compact(last_places))
        .select(*keep, F.inline(runs).alias("term", "occurrences"))
        .select(
            *keep, "term", word_count.alias("words"), F.col("occurrences").cast("long")
        )
    )


def count_terms(
    texts: DataFrame,
    text: str,
    by: Sequence[str],
    max_words: int = 2,
    one_text_each: bool = False,
) -> DataFrame:
    """The ``occurrences`` of each term per group of texts. A phrase never spans two texts.

    If the groups have ``one_text_each``, nothing is shuffled and a task holds the terms of one text at a time.
    """
    if one_text_each:
        return _count_terms_per_text(texts, text, by, max_words)
    terms = explode_terms(texts, text, by, max_words)
    return terms.groupBy(*by, "term", "words").agg(F.count("*").alias("occurrences"))


class VocabularyFit(NamedTuple):
    """A vocabulary with the counts per term that it was fitted from."""

    vocabulary: Vocabulary
    occurrences: np.ndarray
    doc_freq: np.ndarray


def _find_candidate_words(
    documents: DataFrame, cap: int
) -> tuple[pa.Array, pa.Array | None]:
    """The words that can start a term within the cap, and those that can follow in one.

    A phrase is never more frequent than any of its words, and loses a tie to its first. So it must
    start with one of the ``cap`` leading words and go on with words as frequent as the last of them.
    If too many words tie there to be listed, any word may follow.
    """
    ranked = (
        documents.select(F.explode(tokens("text")).alias("word"), "copies")
        .groupBy("word")
        .agg(F.sum("copies").alias("occurrences"))
        .orderBy(F.desc("occurrences"), "word")
        .limit(2 * cap)
        .toArrow()
    )
    words = ranked["word"].combine_chunks()
    counts = ranked["occurrences"].to_numpy()
    contenders = words if len(words) <= cap else words.filter(counts >= counts[cap - 1])
    return words[:cap], contenders if len(contenders) < 2 * cap else None


def _count_candidates(documents: DataFrame, cap: int, max_words: int) -> DataFrame:
    """``occurrences`` and ``doc_freq`` of the terms that can make the cap. A null term counts all documents."""
    first_words, later_words = _find_candidate_words(documents, cap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            whole[part]
            for whole in batches
            for part in slice_by_token_count(whole["tokens"])
        ):
            every_row = pa.table(
                {
                    "row": np.arange(batch.num_rows),
                    "term": pa.nulls(batch.num_rows, pa.string()),
                }
            )
            terms = pa.concat_tables(
                [
                    extract_ngrams(
                        batch["tokens"], max_words, first_words, later_words
                    ),
                    every_row,
                ]
            )
            in_rows = terms.group_by(["row", "term"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            copies = batch["copies"].take(in_rows["row"])
            uses = pc.multiply(in_rows["count_all"], copies)
            counts = pa.table({"term": in_rows["term"], "uses": uses, "rows": copies})
            sums = counts.group_by("term", use_threads=False).aggregate(
                [("uses", "sum"), ("rows", "sum")]
            )
            yield from sums.select(["term", "uses_sum", "rows_sum"]).to_batches()

    return (
        documents.select(tokens("text").alias("tokens"), "copies")
        .mapInArrow(count, "term string, uses_sum long, rows_sum long")
        .groupBy("term")
        .agg(
            F.sum("uses_sum").alias("occurrences"), F.sum("rows_sum").alias("doc_freq")
        )
    )


def fit_vocabulary_with_counts(
    texts: DataFrame,
    text: str,
    copies: str | None = None,
    max_features: int = MAX_FEATURES,
    max_words: int = 2,
    max_terms: int = MAX_TERMS,
) -> VocabularyFit:
    """Keep the most frequent terms, ties going to the first in byte order, and fit their idf.

    A row is one document, or as many as its ``copies`` column says. A first pass counts single
    words. The second counts only the phrases that these leave a chance, so the result is exact
    although the mass of rare phrases is never shuffled, and nothing is shuffled by document.
    """
    if max_features > max_terms:
        raise VocabularyTooLargeError(
            f"more than {max_terms} terms would be sent to every task; raise the limit"
        )
    weight = F.col(copies) if copies else F.lit(1)
    documents = texts.select(
        F.col(text).alias("text"), weight.cast("long").alias("copies")
    )
    top = (
        _count_candidates(documents, max_features, max_words)
        .orderBy(F.col("term").isNotNull(), F.desc("occurrences"), "term")
        .limit(max_features + 1)
        .toArrow()
    )
    document_count = top["doc_freq"].to_numpy().max(initial=0)
    terms = top.drop_null().sort_by("term")
    doc_freq = terms["doc_freq"].to_numpy()
    vocabulary = Vocabulary(
        terms["term"].to_pylist(),
        smooth_idf(document_count, doc_freq, np.log),
        max_words,
    )
    return VocabularyFit(vocabulary, terms["occurrences"].to_numpy(), doc_freq)


def fit_vocabulary(
    texts: DataFrame,
    text: str,
    copies: str | None = None,
    max_features: int = MAX_FEATURES,
    max_words: int = 2,
    max_terms: int = MAX_TERMS,
) -> Vocabulary:
    """The vocabulary of ``count_and_fit`` alone."""
    return fit_vocabulary_with_counts(
        texts, text, copies, max_features, max_words, max_terms
    ).vocabulary


def tfidf_transform(
    texts: DataFrame, text: str, vocabulary: Vocabulary, keep: Sequence[str]
) -> DataFrame:
    """One row per text and known term in it, with its ``occurrences`` and ``weight``."""
    names = vocabulary.to_table(texts.sparkSession).select("term_index", "term")
    features = texts.select(*keep, F.inline(vocabulary.features(text)))
    return features.join(F.broadcast(names), "term_index").select(
        *keep, "term", "occurrences", "weight"
    )


def with_sparse_vectors(
    texts: DataFrame, text: str, vocabulary: Vocabulary
) -> DataFrame:
    """Add ``features`` in the layout in which MLlib stores a sparse vector.

    Once written as Parquet, the column can be read back as a struct or as ``VectorUDT``.
    """
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(vocabulary.size).alias("size"),
        F.col("features.term_index").alias("indices"),
        F.col("features.weight").alias("values"),
    )
    return texts.withColumn("features", vocabulary.features(text)).withColumn(
        "features", vector
    )


def get_top_terms(
    texts: DataFrame, text: str, document: str, limit: int = 5
) -> DataFrame:
    """The terms with the highest occurrences times idf in each document, which may span many rows.

    The vocabulary has no cap here, so it stays a table and is joined.
    """
    texts = texts.filter(F.col(text).isNotNull())
    counts = count_terms(texts, text, [document]).drop("words")
    documents = texts.agg(F.count_distinct(document)).scalar()
    # Looking at the occurrences gives both uses of the counts one plan, so they share its shuffle.
    idf = counts.groupBy("term").agg(
        F.count_if(F.col("occurrences") > 0).alias("doc_freq")
    )
    idf = idf.select("term", smooth_idf(documents, F.col("doc_freq")).alias("idf"))
    scored = join_totals(counts, idf, ["term"]).withColumn(
        "score", F.col("occurrences") * F.col("idf")
    )
    top = top_n_per_group(scored, [document], [F.desc("score"), "term"], limit, "place")
    return top.select(document, "place", "term", "occurrences", "score")


def vocabulary_drift(tags: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per UTC year, how much of the tag text the vocabulary knows, and the term it misses most."""
    texts = (
        tags.filter(F.col("tag").isNotNull())
        .groupBy(utc_year("tagged_at").alias("tag_year"), "tag")
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    coverage = (
        texts.withColumn("known_terms", F.size(vocabulary.features("tag")))
        .groupBy("tag_year")
        .agg(
            F.sum(copies).alias("tag_count"),
            total(F.when(F.col("known_terms") == 0, copies)).alias("uncovered_tags"),
        )
    )
    is_known = F.col("term_index").isNotNull()
    terms = (
        explode_terms(texts, "tag", ["tag_year", "copies"], vocabulary.max_words)
        .groupBy("tag_year", "term")
        .agg(F.sum(copies).alias("copies"))
        .join(F.broadcast(vocabulary.to_table(tags.sparkSession)), "term", "left")
        .groupBy("tag_year")
        .agg(
            F.sum(copies).alias("term_count"),
            (total(F.when(is_known, copies)) / F.sum(copies)).alias("known_share"),
            F.min(F.when(~is_known, F.struct(-copies, "term")))["term"].alias(
                "top_unknown_term"
            ),
        )
    )
    return coverage.join(terms, "tag_year", "left").withColumn(
        "term_count", zero_if_null("term_count")
    )
