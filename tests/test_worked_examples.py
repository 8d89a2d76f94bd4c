"""Tests that check queries against hand-computed results on small tables. All data is synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagscope.operators import results
from tagscope.operators.ratings import good_ratings
from tagscope.plans.catalog import get_all_queries
from tagscope.sources.tables import read_table
from tests.odd_tables import to_line_rows, write_tables
from tests.support import assert_rows

NEW_YEAR_2020_EPOCH = 1_577_836_800


def _make_results_json(open_qa=None, stderr="N/A", choice=None) -> str:
    tasks = {
        "open_qa": {"exact_match,none": open_qa, "exact_match_stderr,none": stderr}
    }
    return json.dumps(
        {
            "results": tasks
            | ({"choice": {"gpt_eval_score,none": choice}} if choice else {})
        }
    )


def _make_run_samples(
    model: str, stamp: str, task: str, *samples: tuple
) -> list[tuple]:
    return [(model, stamp, task, *sample) for sample in samples]


RESULT_FILES = {
    "./logs/small/2_results.json": _make_results_json(
        119 / 300, 0.02829149642514497, 235 / 3
    ),
    "./logs/small/z/1_results.json": _make_results_json(0.9),
    "./logs/large/1_results.json": _make_results_json(0.45, 0.028770804599878946, 69.0),
    "./logs/large/2_results.json": _make_results_json("N/A"),
    "./logs/tied/1_results.json": _make_results_json("0.45"),
    "./logs/1_results.json": _make_results_json(1),
}
SMALL, SMALL_OLD, LARGE, LARGE_FAILED, TIED, NO_MODEL = RESULT_FILES

TABLES = {
    "movie_ratings": [
        *[(1, 10, 5.0, NEW_YEAR_2020_EPOCH)] * 2,
        (1, 20, 4.0, NEW_YEAR_2020_EPOCH + 50),
        (2, 10, 2.0, NEW_YEAR_2020_EPOCH + 100),
        (2, 10, None, NEW_YEAR_2020_EPOCH - 1),
        (3, 30, 4.2, NEW_YEAR_2020_EPOCH - 1),
    ],
    "movie_tags": [
        (1, 10, "Dark ", NEW_YEAR_2020_EPOCH + 10),
        (2, 10, "dark", NEW_YEAR_2020_EPOCH + 40),
        (1, 20, None, NEW_YEAR_2020_EPOCH + 50),
        *[(9, 40, "dark sea", NEW_YEAR_2020_EPOCH)] * 2,
        (9, 50, "?", NEW_YEAR_2020_EPOCH - 1),
    ],
    "tag_model": [("dark", 1.0, 1.0)],
    "corpus_lines": to_line_rows(
        {"a": ["z z\tb a", "B c d e f g h i"], "blank": [" "]}
    ),
    "upload_lines": to_line_rows(
        {
            "f": [
                "\N{BYTE ORDER MARK}id,x,note\r",
                '1,2,""\r',
                '-3,"4.5",NA',
                "no,fit",
                '1,2,"',
            ]
        }
    ),
    "item_images": [(1, b"x"), (2, b"")],
    "open_items": [
        (
            1,
            1,
            "q",
            "yes",
            None,
            True,
            {"structural": "verify", "semantic": "attr", "detailed": None},
        ),
        (2, 2, " ", "no", None, None, None),
        (3, 1, "q", None, None, False, None),
    ],
    "choice_items": [
        (1, 1, "q", ["x", "y"], "A"),
        (2, 7, "q", ["x", "x", None], "D"),
        (3, 1, "q", None, ""),
    ],
    "eval_samples": [
        *_make_run_samples(
            "a", "1", "open_qa", (1, "yes", "no"), (2, "no", "no"), (9, "x", "x")
        ),
        *_make_run_samples(
            "a",
            "2",
            "open_qa",
            (1, "yes", "yes"),
            (1, "yes", "yes"),
            (2, "no", "No."),
            (3, None, None),
        ),
        *_make_run_samples("b", "1", "open_qa", (1, "Yes", "yes"), (2, "no", "maybe")),
        *_make_run_samples("a", "2", "choice", (1, "A", " a "), (2, "D", "D)")),
        *_make_run_samples("b", "1", "choice", (8, "A", "a"), (9, "A", "b")),
    ],
    "result_files": list(RESULT_FILES.items()),
}


def _make_confusion_rows(
    model: str, expected_letter: str, **predicted_counts: int
) -> list[tuple]:
    counts = {
        letter: predicted_counts.get(letter, 0)
        for letter in ("A", "B", "C", "D", "other")
    }
    return [
        (model, expected_letter, letter, count, count / sum(counts.values()))
        for letter, count in counts.items()
    ]


EXPECTED = {
    "leaderboard": [
        ("small", 39.666666666667, 2.829149642514, 3, 78.333333333333, 1),
        ("large", 45.0, 2.877080459988, 1, 69.0, 2),
        ("tied", 45.0, None, 1, None, None),
    ],
    "metric_series": [
        (SMALL, "open_qa", "small", 119 / 300),
        (SMALL, "choice", "small", 235 / 3),
        (SMALL_OLD, "open_qa", "small", 0.9),
        (LARGE, "open_qa", "large", 0.45),
        (LARGE, "choice", "large", 69.0),
        (LARGE_FAILED, "open_qa", "large", None),
        (TIED, "open_qa", "tied", 0.45),
        (NO_MODEL, "open_qa", None, 1.0),
    ],
    "metrics_wide": [
        (SMALL, "open_qa", 119 / 300, 0.02829149642514497, None, None, None),
        (SMALL, "choice", None, None, None, None, 235 / 3),
        (SMALL_OLD, "open_qa", 0.9, None, None, None, None),
        (LARGE, "open_qa", 0.45, 0.028770804599878946, None, None, None),
        (LARGE, "choice", None, None, None, None, 69.0),
        (LARGE_FAILED, "open_qa", None, None, None, None, None),
        (TIED, "open_qa", 0.45, None, None, None, None),
        (NO_MODEL, "open_qa", 1.0, None, None, None, None),
    ],
    "dataset_quality_report": [
        ("null_rating", 6, 1),
        ("off_scale_rating", 6, 1),
        ("repeated_rating_row", 6, 1),
        ("conflicting_ratings", 4, 1),
        ("few_movies", 3, 3),
        ("null_tag", 6, 1),
        ("repeated_tag_row", 6, 1),
        ("tag_without_rating", 6, 3),
    ],
    "movie_rating_stats": [
        (10, 3, 2, 2, 4.0, 1.0, 2, 2),
        (20, 1, 1, 1, 4.0, None, 0, 0),
        (30, 1, 1, 1, 4.2, None, 0, 0),
        (40, 0, 0, 0, None, None, 2, 1),
        (50, 0, 0, 0, None, None, 1, 1),
    ],
    "top_movies_by_year": [(2019, 1, 30, 1), (2020, 1, 10, 1), (2020, 2, 20, 1)],
    "tag_rating_stats": [("dark", 3, 2, 1, 2 / 3, 4.0, 3.5)],
    "ratings_report_by_month": [
        ("2019-12", 2, 2, 2, 1, 4.2, 1, 41.0),
        ("2020-01", 4, 2, 2, 3, (14 / 3 + 2) / 2, 4, (10 + 10 + 0 - 60) / 4),
    ],
    "movie_top_terms": [
        (10, 1, "dark", 2, 2 * (math.log(4 / 3) + 1)),
        (40, 1, "dark sea", 2, 2 * (math.log(2) + 1)),
        (40, 2, "sea", 2, 2 * (math.log(2) + 1)),
        (40, 3, "dark", 2, 2 * (math.log(4 / 3) + 1)),
    ],
    "vocabulary_drift": [(2019, 1, 1, 0, None, None), (2020, 4, 0, 8, 0.5, "dark sea")],
    "top_words_per_file": [
        ("a", rank, word, 1 + (word == "z"), 12, 11)
        for rank, word in enumerate("zBabcdefgh", 1)
    ],
    "csv_schema_inference": [
        ("f", 1, "id", 2, 0, "bigint"),
        ("f", 2, "x", 2, 0, "double"),
        ("f", 3, "note", 1, 1, "string"),
    ],
    "benchmark_items_validation": [
        *(("open_qa", 2, problem) for problem in ("no_question", "no_image")),
        ("open_qa", 3, "no_answer"),
        *(
            ("choice", 2, problem)
            for problem in ("no_image", "null_option", "repeated_option", "bad_letter")
        ),
        *(("choice", 3, problem) for problem in ("no_answer", "option_count")),
    ],
    "choice_confusion": [
        *_make_confusion_rows("a", "A", A=1),
        *_make_confusion_rows("a", "D", other=1),
        *_make_confusion_rows("b", "A", A=1, B=1),
    ],
    "lenient_match_scores": [
        ("a", "1", "open_qa", 3, 2, 2, 0.0),
        ("a", "2", "open_qa", 3, 1, 2, 100 / 3),
        ("b", "1", "open_qa", 2, 0, 1, 50.0),
        ("a", "2", "choice", 2, 1, 2, 50.0),
        ("b", "1", "choice", 2, 1, 1, 0.0),
    ],
    "accuracy_by_question_type": [
        row
        for model, correct in (("a", 1), ("b", 0))
        for row in [
            (model, "structural", "verify", 1, correct, float(correct)),
            (model, "semantic", "attr", 1, correct, float(correct)),
            (model, "balanced", "true", 1, correct, float(correct)),
            (model, "balanced", "(none)", 1, 0, 0.0),
        ]
    ]
    + [
        *(("a", facet, "(none)", 2, 0, 0.0) for facet in ("structural", "semantic")),
        *(("b", facet, "(none)", 1, 0, 0.0) for facet in ("structural", "semantic")),
        ("a", "detailed", "(none)", 3, 1, 1 / 3),
        ("b", "detailed", "(none)", 2, 0, 0.0),
        ("a", "balanced", "false", 1, 0, 0.0),
    ],
    "eval_coverage_audit": [
        ("a", "1", "open_qa", 3, 0, 1, 1, 0, False),
        ("a", "2", "open_qa", 3, 1, 0, 0, 0, True),
        ("b", "1", "open_qa", 2, 0, 1, 0, 1, False),
        ("a", "2", "choice", 2, 0, 1, 0, 0, False),
        ("b", "1", "choice", 2, 0, 3, 2, 0, False),
    ],
    "paired_model_difference": [("open_qa", "a", "b", 2, 0, 1, 0, 0.5, 0.5)],
    "run_regressions": [
        ("a", "open_qa", 1, "improved", "no", "yes"),
        ("a", "open_qa", 2, "regressed", "no", "No."),
    ],
    "item_difficulty": [
        ("open_qa", 1, 2, 1, 0.5, "yes", 1),
        ("open_qa", 2, 2, 0, 0.0, "No.", 1),
        ("open_qa", 3, 1, 0, 0.0, None, 0),
        ("choice", 1, 1, 1, 1.0, None, 0),
        ("choice", 2, 1, 0, 0.0, "D)", 1),
        ("choice", 8, 1, 1, 1.0, None, 0),
        ("choice", 9, 1, 0, 0.0, "B", 1),
    ],
    "subset_vs_full_scores": [
        ("a", "open_qa", 3, 100 / 3, 1, 3, 100 / 3, 1),
        ("b", "open_qa", 2, 0.0, 2, 2, 0.0, 2),
        ("a", "choice", 2, 50.0, 1, 2, 50.0, 1),
        ("b", "choice", 2, 50.0, 1, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def computed(spark, worked_dir):
    """Yield result futures by query name. Queries run concurrently because each alone leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    queries = get_all_queries()
    yield {
        name: pool.submit(
            lambda query: query(spark, worked_dir).toArrow(), queries[name]
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(computed, name):
    assert_rows(computed[name].result(), EXPECTED[name])


def test_good_ratings_accepts_custom_threshold_and_columns(spark, worked_dir):
    filtered_df = good_ratings(
        read_table(spark, worked_dir, "movie_ratings"), 4.2, ["rating", "movie_id"]
    )
    assert_rows(filtered_df, [(5.0, 10), (5.0, 10), (4.2, 30)])


def test_requested_metrics_determine_output_columns(spark, worked_dir):
    tasks = results.explode_tasks(
        results.parse_files(read_table(spark, worked_dir, "result_files"))
    )
    metrics = ["gpt_eval_score", "absent", "exact_match"]
    metrics_df = results.select_numeric_metrics(
        tasks.filter(tasks.source_file == LARGE), metrics
    )
    assert_rows(
        metrics_df,
        [(LARGE, "choice", 69.0, None, None), (LARGE, "open_qa", None, None, 0.45)],
    )
