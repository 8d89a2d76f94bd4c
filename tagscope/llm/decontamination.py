"""Find benchmark passages in documents by winnowing (Schleimer et al. 2003), using only built-in SQL functions.

The fingerprint of a window of words is its minimum n-gram hash. Adjacent windows usually share a
fingerprint, so each text has only a few, while identical windows always have the same one. Documents
and benchmark items are joined on fingerprint, and each candidate is expanded to the surrounding windows
and verified by exact match. No shared window is missed, and hash collisions cause no false positives.

A window shared by many items, such as a prompt template, is searched for only once. Its occurrences
carry just a digest of the item ids, which avoids a join fan-out of one row per item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.corpus import filter_by_key, row_key
from tagscope.llm.expressions import ascii_lower
from tagscope.operators.balance import broadcast_table_if_small, join_totals
from tagscope.sources.workspace import materialize

# Matches a sequence of ASCII alphanumeric or non-ASCII characters.
WORD = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"
WINDOW_WORDS = 10
GRAM_WORDS = 4
MAX_BROADCAST_WINDOWS = 1_000_000


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``spans`` that match ``items`` and the sorted ``item_ids``.

    ``items`` has ``item_id`` and ``text``. Any ``window`` consecutive words of an item count as a match;
    shorter items must match in full. Matching ignores ASCII case and ASCII punctuation. A span is a
    maximal sequence of matched words, with zero-based ``start`` (inclusive) and ``end`` (exclusive).

    Texts are never truncated; null and empty texts have no words and match nothing. Items with a null id
    match but are omitted from ``item_ids``, which is deduplicated. Duplicate documents each get an output row
    and other columns are ignored. Empty input gives empty output, and with no items nothing is flagged.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    word_counts = docs.select(row_key(), n_words.alias("n_words"))
    windows = _build_item_windows(items, window, gram)
    contaminated = materialize(
        _merge_contaminated_spans(
            _find_all_occurrences(docs, windows, window, gram), windows
        )
    )
    return word_counts.join(contaminated, "key", "left").select(
        "key.doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a span, preserving all columns."""
    occurrences = _find_all_occurrences(
        docs, _build_item_windows(items, window, gram), window, gram
    )
    return filter_by_key(
        docs, materialize(occurrences.select("key").distinct()), "anti"
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0
    ).alias("words")


def _with_ngram_hashes(rows: DataFrame, gram: int) -> DataFrame:
    """Add ``grams``, a hash of every ``gram`` consecutive ``words``, built by repeatedly doubling the n-gram size."""
    rows = rows.withColumn(
        "grams",
        (
            F.col("words")
            if gram > 1
            else F.transform("words", lambda word: F.xxhash64(word))
        ),
    )
    current_size = 1
    while current_size < gram:
        shift = min(current_size, gram - current_size)
        num_ngrams = F.greatest(F.size("grams") - shift, F.lit(0))
        slices = F.slice("grams", 1, num_ngrams), F.slice(
            "grams", 1 + shift, num_ngrams
        )
        rows = rows.withColumn(
            "grams", F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))
        )
        current_size += shift
    return rows


def winnow(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per selected ``fingerprint`` of ``words``, with the ``start`` of the first window that has it.

    A fingerprint is selected when the previous minimum leaves the sliding window or a new minimum
    enters it, so each selection covers at most ``window - gram + 1`` windows.
    """
    start = F.col("start")
    fingerprint = F.col("fingerprint")
    previous_hash, *window_hashes = (
        F.get("grams", start + offset) for offset in range(-1, window - gram + 1)
    )
    # A non-outer explode would make the optimizer recompute all hashes just to filter out empty arrays.
    windows = _with_ngram_hashes(rows, gram).select(
        "*", F.posexplode_outer("grams").alias("start", "first_gram")
    )
    minima = windows.filter(window_hashes[-1].isNotNull()).withColumn(
        "fingerprint", F.least("first_gram", *window_hashes)
    )
    is_new = (start == 0) | (F.least(previous_hash, window_hashes[-1]) <= fingerprint)
    return minima.filter(is_new).drop("grams", "first_gram")


def _build_item_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Materialize the distinct item windows: ``phrase``, ``length`` in words, ``item_ids`` and their digest ``owners``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and the window's length")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("item_id", _extract_words()).withColumn(
        "start", F.explode(starts)
    )
    words = F.slice("words", "start", window)
    phrases = windows.select(
        "item_id",
        F.array_join(words, " ").alias("phrase"),
        F.size(words).alias("length"),
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    distinct_windows = (
        phrases.filter(F.col("length") > 0).groupBy("phrase", "length").agg(item_ids)
    )
    return materialize(
        distinct_windows.withColumn(
            "owners", F.unhex(F.sha2(F.to_json("item_ids"), 256))
        )
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, min_words: int, max_words: int, gram: int
) -> DataFrame:
    """Return ``key, start, length, owners`` for each match of an item window of ``min_words`` to ``max_words`` words."""
    gram = min(gram, min_words)
    windows_per_fingerprint = min_words - gram + 1
    prefixes = windows.select(
        "length", F.slice(F.split("phrase", " "), 1, min_words).alias("words")
    )
    item_fingerprints = winnow(prefixes, min_words, gram).select(
        "fingerprint", "length"
    )

    # Keep only the few words around each fingerprint, so shuffle size stays linear if the join is not broadcast.
    context = F.slice(
        "words", F.col("start") + 1, windows_per_fingerprint - 1 + max_words
    )
    doc_fingerprints = winnow(docs.select(row_key(), _extract_words()), min_words, gram)
    candidates = doc_fingerprints.select(
        "key", "start", "fingerprint", context.alias("context")
    ).join(
        broadcast_table_if_small(
            materialize(item_fingerprints.distinct()), MAX_BROADCAST_WINDOWS
        ),
        "fingerprint",
    )
    candidate_windows = candidates.withColumn(
        "offset", F.explode(F.lit(list(range(windows_per_fingerprint))))
    ).select(
        "key",
        (F.col("start") + F.col("offset")).alias("start"),
        F.array_join(F.slice("context", F.col("offset") + 1, "length"), " ").alias(
            "phrase"
        ),
    )
    return candidate_windows.join(windows, "phrase").select(
        "key", "start", "length", "owners"
    )


def _find_all_occurrences(
    docs: DataFrame, windows: DataFrame, window: int, gram: int
) -> DataFrame:
    is_short = F.col("length") < window
    occurrences = _find_occurrences(
        docs, windows.filter(~is_short), window, window, gram
    )
    # Winnowing can miss matches shorter than its window, so short items get a second pass with a smaller window.
    if min_words := windows.filter(is_short).agg(F.min("length")).first()[0]:
        return occurrences.union(
            _find_occurrences(
                docs, windows.filter(is_short), min_words, window - 1, gram
            )
        )
    return occurrences


def _collect_distinct_elements(array_col: Column | str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))


def _merge_contaminated_spans(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent occurrences, returning ``key, spans, item_ids`` per contaminated document."""
    matched_positions = _collect_distinct_elements(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("hit")
    doc_matches = occurrences.groupBy("key").agg(
        matched_positions, F.collect_set("owners").alias("owners")
    )
    span_starts = F.filter(
        "hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    doc_spans = materialize(doc_matches.select("key", spans.alias("spans"), "owners"))

    item_ids_by_digest = windows.select("owners", "item_ids").dropDuplicates(["owners"])
    doc_items = join_totals(
        doc_spans.select("key", F.explode("owners").alias("owners")),
        item_ids_by_digest,
        ["owners"],
    )
    return doc_spans.drop("owners").join(
        doc_items.groupBy("key").agg(
            _collect_distinct_elements("item_ids").alias("item_ids")
        ),
        "key",
    )
