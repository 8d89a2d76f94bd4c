import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagscope.llm import queries
from tagscope.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_sequential_covering,
    fit_decision_list,
)
from tagscope.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    create_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(doc_id, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_are_exact_and_rules_generalize_to_held_out_labels(
    spark, data_dir, stored_documents, stored_quality
):
    result = queries.quality_rule_verdicts(spark, data_dir).withColumn(
        "fold", F.crc32(F.expr("string(doc_id)")) % 5
    )
    table = result.toArrow()
    assert_rows(
        table.select(BASE_COLUMNS),
        [compute_base_counts(row["doc_id"], row["text"]) for row in stored_documents],
    )
    rows = table.to_pylist()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    held_out_rows = [
        row
        for row in rows
        if row["fold"] == 0
        and row["doc_id"] in stored_quality
        and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == stored_quality[row["doc_id"]] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)
    assert not all(row["kept"] for row in held_out_rows)


def test_handles_edge_case_documents_and_labels(spark, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 1),
        (9, 0),
        (None, 0),
        (6, None),
        (404, 0),
    ]
    decision_list = fit_decision_list(
        docs, create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert len(decision_list.rules) == bool(odd_rows)
    assert_rows(
        apply_quality_rules(docs, decision_list).select(*BASE_COLUMNS),
        [compute_base_counts(*row[:2]) for row in odd_rows],
    )


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é\n", " \n", "a\r\n"], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    result = apply_quality_rules(documents(spark, texts), DecisionList(()))
    assert_rows(
        result.select(*BASE_COLUMNS),
        [compute_base_counts(*row) for row in enumerate(texts)],
    )


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 4))
    true_labels = ((features[:, 0] > 0.6) & (features[:, 1] <= 0.5)) | (
        features[:, 2] > 0.9
    )
    decision_list = fit_sequential_covering(
        features, true_labels ^ (rng.random(len(true_labels)) < 0.03)
    )
    assert sorted(
        len({condition.statistic for condition in rule}) for rule in decision_list.rules
    ) == [1, 2]
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in decision_list.rules
        ],
        axis=0,
    )
    assert np.mean(rejected == true_labels) > 0.99


def test_reports_first_matching_rule(spark):
    decision_list = DecisionList(
        (
            (Condition(0, True, 0.1), Condition(2, False, 0.2)),
            (Condition(3, True, 0.1),),
        )
    )
    texts = [
        generate_prose(1, 30),
        generate_prose(1, 30).replace(" ", "### "),
        generate_prose(1, 30).upper().replace(" ", "### "),
    ]
    result = apply_quality_rules(documents(spark, texts), decision_list)
    assert_rows(
        result.select("doc_id", "rule_no", "kept"),
        [(0, None, True), (1, 1, False), (2, 2, False)],
    )
