import textwrap
from itertools import product

import numpy as np
import pytest

from tagscope.llm import queries
from tagscope.llm.line_quality import (
    drop_low_quality,
    fit_crf,
    fit_line_model,
    forward_backward,
    score_documents,
)
from tagscope.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    create_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.fit_default_line_model(spark, data_dir)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    is_start = np.array([1, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    emissions = rng.normal(0, 2, len(is_start))
    transitions = rng.normal(0, 2, (2, 2))
    states = np.array(list(product((0, 1), repeat=len(is_start))))
    prev_states = np.roll(states, 1, axis=1)
    weights = np.exp(
        states @ emissions + (transitions[prev_states, states] * ~is_start).sum(axis=1)
    )
    marginals, log_partition = forward_backward(emissions, transitions, is_start)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals[:, 1].sum(axis=0) == pytest.approx(
        weights @ states / weights.sum()
    )
    assert marginals[1, 0][~is_start] == pytest.approx(
        (weights @ (prev_states > states) / weights.sum())[~is_start]
    )


def test_fit_crf_learns_state_persistence():
    rng = np.random.default_rng(1)
    states = np.cumsum(rng.random(4_000) < 0.05) % 2
    features = np.column_stack(
        [states + rng.normal(0, 1, len(states)), np.ones(len(states))]
    )
    is_start = np.arange(len(states)) % 200 == 0
    crf = fit_crf(features, states, is_start)
    marginals, _ = forward_backward(features @ crf.weights, crf.transitions, is_start)
    assert np.mean((features[:, 0] > 0.5) == states) < 0.72
    assert np.mean((marginals[:, 1].sum(axis=0) > 0.5) == states) > 0.85


def test_classifies_held_out_documents_accurately(
    spark, data_dir, stored_documents, stored_quality
):
    result = queries.document_quality(spark, data_dir).collect()
    assert len(result) == len(stored_documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row.held_out and stored_quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_labels_each_line_and_weights_score_by_line_length(spark, model):
    clean_lines = [generate_prose(seed, 60).replace("\n", " ") for seed in range(3)]
    # Append synthetic low-quality lines.
    lines = [
        *clean_lines,
        *(
            " | ".join(split_words(generate_prose(seed, 20).replace(".", "")))
            for seed in range(3)
        ),
    ]
    [row] = score_documents(documents(spark, ["\n\n".join(lines)]), model).collect()
    assert row.line_is_good == [True] * 3 + [False] * 3
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines))), abs=1e-6
    )


def test_keeps_clean_prose_regardless_of_formatting(spark, model):
    text = " ".join(split_words(generate_prose(0, 400)))
    variants = [text, textwrap.fill(text, 60), text.lower().replace(".", "")]
    assert drop_low_quality(documents(spark, variants), model).count() == len(variants)


def test_scoring_and_filtering_agree_on_edge_cases(spark, model, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    scores = [row.score for row in score_documents(docs, model).collect()]
    assert all(
        0 <= score <= 1 if split_words(row[1]) else score == 0
        for row, score in zip(odd_rows, scores, strict=True)
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select(docs.columns[:5]),
        [row for row, score in zip(odd_rows, scores) if score >= 0.3],
    )


@pytest.mark.parametrize(
    "labels", [[], [(3, 0), (None, 1), (6, None)]], ids=["none", "useless"]
)
def test_score_is_neutral_without_labelled_lines(spark, labels):
    line_model = fit_line_model(
        create_edge_case_documents(spark),
        create_local_df(spark, labels, "doc_id long, quality int"),
    )
    assert_rows(
        score_documents(documents(spark, ["line\n" * 50_000]), line_model).select(
            "score"
        ),
        [(0.5,)],
    )
