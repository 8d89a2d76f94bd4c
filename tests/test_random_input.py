"""Fuzz tests that run readers, writers and parsers on thousands of synthetic random strings."""

import json
import random

import pytest

from tagscope.jobs.compare import read_comparison_cells, write_comparison_table
from tagscope.operators.results import LOG_ROOT, parse_files
from tagscope.plans import benchmarks, features, ingest, scoring, streams, words
from tagscope.sources.tables import RESULT_FILES_SCHEMA, create_local_df
from tests.odd_tables import BOM, to_line_rows, write_tables
from tests.support import assert_matches_sql, assert_rows, get_reference_sql

TEXT_FRAGMENTS = [
    *'"",,\\ \t\r\n\f\v#\'.-\x00\x1a',
    BOM,
    "\N{NEXT LINE}",
    "\N{LINE SEPARATOR}",
    "\N{NO-BREAK SPACE}",
    "0",
    "4",
    "5",
    "ab",
    "AB",
    "Я",
    "😀",
    "NA",
    "null",
]


def _generate_random_strings(seed: int, count: int = 3_000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def noise_dir(spark, tmp_path_factory) -> str:
    texts = _generate_random_strings(1)
    lines = [text.replace("\n", "") for text in texts]
    quoted = ['"' + line.replace('"', '""') + '"' for line in lines]
    records = [
        "a,b,c,d",
        *(f"1,2,{field},3" for field in lines + quoted),
        *(f"1,2,4,{line}" for line in lines),
    ]
    tables = {
        "movie_tags": [(user_id, 1, text, 1) for user_id, text in enumerate(texts)],
        "tag_model": [("ab", 2.0, 1.0), ("ab ab", 3.0, -1.0), ("null", 1.5, 0.5)],
        "upload_lines": to_line_rows({"d/ratings.csv": records, "d/tags.csv": records}),
        "corpus_lines": to_line_rows({"book.txt": lines}),
        "eval_samples": [
            (name, "1", name, item_id, "ab", texts[item_id])
            for item_id, name in enumerate(_generate_random_strings(2, 25))
        ],
    }
    return write_tables(spark, tmp_path_factory.mktemp("noise"), tables)


@pytest.mark.parametrize(
    "query",
    [
        ingest.tags_csv_round_trip,
        ingest.ratings_csv_ingest,
        ingest.tags_csv_ingest,
        ingest.csv_schema_inference,
        words.word_count_job,
        words.sorted_word_counts,
        streams.stream_word_count,
        features.tag_tfidf,
        scoring.predict_rating_function,
        benchmarks.eval_logs_job,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_random_input(spark, noise_dir, query):
    assert_matches_sql(query(spark, noise_dir), get_reference_sql(query), noise_dir)


def _reference_parse_status(body: str) -> str:
    try:
        results = json.loads(body).get("results")
        if results is None:
            return "no_results"
        return (
            "ok"
            if all(isinstance(metrics, dict) for metrics in results.values())
            else "broken"
        )
    except (ValueError, AttributeError):
        return "broken"


def test_parse_status_of_corrupted_json_matches_strict_parser(spark):
    valid_json = '{"results": {"task": {"first": -0.5e3, "second": "N/A", "third": null}}, "config": [1, true]}'
    rng, bodies = random.Random(3), []
    for _ in range(5_000):
        start = rng.randrange(len(valid_json) + 1)
        bodies.append(
            valid_json[:start]
            + rng.choice([*TEXT_FRAGMENTS, *"{}[]:/", ""])
            + valid_json[start + rng.randrange(3) :]
        )
    file_rows = [
        (f"./logs/m/{index}_results.json", body) for index, body in enumerate(bodies)
    ]
    parsed_df = parse_files(create_local_df(spark, file_rows, RESULT_FILES_SCHEMA))
    assert_rows(
        parsed_df.select("body", "status"),
        [(body, _reference_parse_status(body)) for body in bodies],
    )


def test_comparison_table_round_trips_arbitrary_task_names_metric_keys_and_values(
    spark, tmp_path
):
    keys = sorted(set(_generate_random_strings(4, 60)))
    texts = iter(_generate_random_strings(5))
    tasks = {
        task: {key: f"{next(texts)}?" for key in keys}
        for task in sorted(set(_generate_random_strings(6, 40)))
    }
    files_df = create_local_df(
        spark,
        [("./logs/m/1_results.json", json.dumps({"results": tasks}))],
        RESULT_FILES_SCHEMA,
    )
    assert (
        write_comparison_table(
            files_df, LOG_ROOT, f"{tmp_path}/table", f"{tmp_path}/rejects"
        )
        == keys
    )
    cells_df = read_comparison_cells(spark, f"{tmp_path}/table", keys).select(
        "task_name", "metric_key", "text_value"
    )
    assert_rows(
        cells_df,
        [
            (task, key, text)
            for task, metrics in tasks.items()
            for key, text in metrics.items()
        ],
    )
