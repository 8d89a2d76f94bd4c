"""Learn quality rules as a decision list, using sequential covering with reduced-error pruning (Cohen 1995)."""

import operator
import string
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.corpus import sample_labelled_documents, apply_text_udf

MAX_TRAINING_DOCUMENTS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# ASCII punctuation that is uncommon in plain prose.
RARE_PUNCTUATION = "!#$%&*+/<=>@[\\]^_`{|}~"

COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_digits long, n_rare_marks long"
)
# Features that a rule can test, as (numerator, denominator) column pairs.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_rare_marks", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
)

_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_CHAR_CLASSES = tuple(
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, RARE_PUNCTUATION)
)


class Condition(NamedTuple):
    """A threshold test on ``RATIO_FEATURES[statistic]``: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        numerator, denominator = RATIO_FEATURES[self.statistic]
        return f"{numerator} / greatest({denominator}, 1) {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. Documents that match no rule are kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """Return SQL over the ``COUNTS_SCHEMA`` columns giving the first matching rule's 1-based number, or null."""
        conjunctions = (
            " AND ".join(condition.sql() for condition in rule) for rule in self.rules
        )
        branches = "".join(
            f"\n  WHEN {predicate} THEN {rule_no}"
            for rule_no, predicate in enumerate(conjunctions, 1)
        )
        return f"CASE{branches}\nEND" if branches else "CAST(NULL AS INT)"


def text_counts() -> Column:
    """Return a ``COUNTS_SCHEMA`` struct computed over the full ``text``. All counts are 0 for null text.

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an
    earlier one. ``n_repeat_words`` counts the words covered by 5-grams that occur more than once.
    """
    return apply_text_udf(_compute_text_counts, COUNTS_SCHEMA)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols, *class_counts = (
        len(text) - len(text.translate(None, chars))
        for chars in (SYMBOLS, *_CHAR_CLASSES)
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        *class_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Only n-grams with duplicate hashes are compared exactly."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if len(duplicate_hashes) == 0:
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngram_counts = Counter(
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in candidate_starts
    )
    repeated_starts = [
        start
        for start in candidate_starts
        if ngram_counts[b" ".join(words[start : start + REPEAT_WINDOW])] > 1
    ]
    return int(
        np.minimum(np.diff(repeated_starts, append=len(words)), REPEAT_WINDOW).sum()
    )


def fit_decision_list(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DecisionList:
    """Learn rules from a random sample of at most ``max_documents`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``quality``. The list is empty if no example has quality 0.
    """
    sample = sample_labelled_documents(
        docs, labels, text_counts(), max_documents
    ).flatten()
    ratios = [
        sample[f"features.{numerator}"].to_numpy()
        / np.maximum(sample[f"features.{denominator}"].to_numpy(), 1)
        for numerator, denominator in RATIO_FEATURES
    ]
    return fit_sequential_covering(
        np.column_stack(ratios), ~sample["good"].to_numpy().astype(bool)
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNTS_SCHEMA`` columns, ``base_failed``, rejecting ``rule_no`` and ``kept``.

    The base check fails texts with fewer than ten words, including null and empty ones, and texts with
    over 20% of their words in repeated n-grams. A row is kept if it passes this check and matches no
    rule. Rows are evaluated independently, regardless of their ids. Other columns are ignored, and
    empty input gives empty output.
    """
    counts = docs.select("doc_id", text_counts().alias("counts")).select(
        "doc_id", "counts.*"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = counts.withColumns(
        {"base_failed": base_failed, "rule_no": F.expr(rules.sql())}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule_no"))


def fit_sequential_covering(
    features: np.ndarray, is_bad: np.ndarray, min_gain_fraction: float = 0.002
) -> DecisionList:
    """Repeatedly grow a rule on two thirds of the examples, prune it on the rest, and remove the examples it covers.

    The examples must be in random order. Training stops at the first rule whose true positives exceed
    its false positives by no more than ``min_gain_fraction`` of all examples.
    """
    rules = []
    min_gain = min_gain_fraction * len(is_bad)
    while is_bad.any():
        rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
        grow_mask = rank_in_class % 3 != 0
        rule = _prune_rule(
            _grow_rule(features[grow_mask], is_bad[grow_mask]),
            features[~grow_mask],
            is_bad[~grow_mask],
        )
        covered = _matches_rule(rule, features)
        if not rule or 2 * is_bad[covered].sum() - covered.sum() <= min_gain:
            break
        # Keep only the last condition per feature and direction, since later thresholds are stricter.
        rules.append(
            tuple(
                {
                    (condition.statistic, condition.above): condition
                    for condition in rule
                }.values()
            )
        )
        features = features[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _matches_rule(rule: tuple[Condition, ...], features: np.ndarray) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(features) for condition in rule),
        np.ones(len(features), bool),
    )


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> tuple[Condition, ...]:
    rule = []
    while not is_bad.all() and (condition := _find_best_condition(features, is_bad)):
        rule.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return tuple(rule)


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin between examples."""
    best_condition, best_score = None, (1e-9, 0.0)
    for feature_index, column in enumerate(features.T):
        order = np.argsort(column, kind="stable")
        sorted_values = column[order]
        splits = np.flatnonzero(np.diff(sorted_values) > 1e-12)
        if len(splits) == 0:
            continue
        n_below = splits + 1
        n_bad_below = np.cumsum(is_bad[order])[splits]
        for above, n_covered, true_positives in (
            (True, len(is_bad) - n_below, is_bad.sum() - n_bad_below),
            (False, n_below, n_bad_below),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered / is_bad.mean()
            )
            low, high = sorted_values[splits[gains.argmax()] + np.arange(2)]
            score = (gains.max(), (high - low) / column.std())
            if score > best_score:
                best_condition = Condition(
                    feature_index, above, _round_threshold(low, high)
                )
                best_score = score
    return best_condition


def _round_threshold(low: float, high: float) -> float:
    """Round the midpoint to a short decimal to keep rules readable."""
    return round(float(low + high) / 2, 1 - int(np.floor(np.log10(high - low))))


def _prune_rule(
    rule: tuple[Condition, ...], features: np.ndarray, is_bad: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the fewest errors on the held-out pruning set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: np.count_nonzero(_matches_rule(prefix, features) != is_bad),
        default=(),
    )
