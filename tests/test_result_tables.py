"""Tests for tables built from result files on disk. All documents, including the malformed ones, are synthetic."""

import csv
import json

import pytest

from tagscope.cli import main
from tagscope.jobs import compare
from tagscope.operators import results
from tagscope.sources.result_tree import read_result_tree
from tagscope.sources.tables import RESULT_FILES_SCHEMA, read_table, create_local_df
from tests.support import assert_rows, list_part_files

METRICS = {
    "alias": "qa",
    "exact_match,none": 0.39666666666666667,
    "c,none": "N/A",
    "submission,none": None,
}
TREE = {
    "m 1%/1_results.json": json.dumps(
        {"results": {"qa, hard": METRICS, "only": {"alias": "x"}}}, indent=2
    ),
    "m2/deep/2_results.json": '{"config": 1}',
    "m2/3_results.json": '{"results":',
    "m 1%/4_results.json": "",
    "m2/notes.txt": "notes",
}


@pytest.fixture
def root(tmp_path) -> str:
    for name, body in TREE.items():
        path = tmp_path / "logs" / "old" / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return f"{tmp_path}/logs/old/logs"


def _read_output_lines(output_dir) -> set[str]:
    return {
        line
        for path in list_part_files(output_dir)
        for line in path.read_text().splitlines()
    }


def test_comparison_table_quotes_commas_keeps_placeholders_and_rejects_malformed_files(
    spark, root, tmp_path
):
    for _ in range(2):
        compare.write_comparison_table(
            read_result_tree(spark, root),
            root,
            f"{tmp_path}/table",
            f"{tmp_path}/rejects",
        )
    assert _read_output_lines(tmp_path / "table") == {
        'source_file,task,"c,none","exact_match,none","submission,none"',
        f'{root}/m 1%/1_results.json,"qa, hard",N/A,0.39666666666666667,',
        f"{root}/m 1%/1_results.json,only,,,",
    }
    assert _read_output_lines(tmp_path / "rejects") == {
        "file_path",
        f"{root}/m2/3_results.json",
        f"{root}/m 1%/4_results.json",
    }


def test_strict_mode_raises_before_writing_output(spark, root, tmp_path):
    files_df = read_result_tree(spark, root)
    with pytest.raises(compare.InvalidResultFileError):
        compare.write_comparison_table(
            files_df, root, f"{tmp_path}/table", f"{tmp_path}/rejects", strict=True
        )
    assert not (tmp_path / "table").exists()


def test_model_name_is_first_directory_under_log_root(spark, root):
    parsed_df = results.parse_files(read_result_tree(spark, f"{root}/"), f"{root}/")
    assert_rows(parsed_df.select("model_name").distinct(), [("m 1%",), ("m2",)])


def test_raises_when_metric_keys_exceed_limit(spark, root):
    with pytest.raises(ValueError, match="more than 2 metric keys"):
        results.collect_metric_keys(
            results.explode_tasks(
                results.parse_files(read_result_tree(spark, root), root)
            ),
            max_keys=2,
        )


def test_reingesting_file_replaces_all_its_stored_metrics(spark, tmp_path):
    def make_files_df(**metrics_by_model):
        rows = [
            (
                f"./logs/{model}/1_results.json",
                json.dumps({"results": {"task": metrics}}),
            )
            for model, metrics in metrics_by_model.items()
        ]
        return create_local_df(spark, rows, RESULT_FILES_SCHEMA)

    stored_metrics = compare.StoredMetrics(spark, str(tmp_path))
    stored_metrics.merge(
        make_files_df(kept={"a": 1}, changed={"a": 1, "b": 2}, emptied={"a": 1})
    )
    for _ in range(2):
        stored_metrics.merge(make_files_df(changed={"b": 3, "c": 4}, emptied={}))
        metrics_df = stored_metrics.read().select(
            "model_name", "metric_key", "number_value"
        )
        assert_rows(
            metrics_df,
            [("kept", "a", 1.0), ("changed", "b", 3.0), ("changed", "c", 4.0)],
        )
        assert len(list(tmp_path.iterdir())) == 2


def test_leaderboard_includes_very_large_document(spark, tmp_path):
    document = {
        "config": "x" * 25_000_000,
        "results": {"open_qa": {"exact_match,none": 0.5}},
    }
    (tmp_path / "large").mkdir()
    (tmp_path / "large" / "1_results.json").write_text(json.dumps(document))
    parsed_df = results.parse_files(
        read_result_tree(spark, str(tmp_path)), str(tmp_path)
    )
    leaderboard_df = results.leaderboard(
        results.extract_main_scores(results.explode_tasks(parsed_df))
    )
    assert_rows(leaderboard_df, [("large", 50.0, None, 1, None, None)])


def test_parser_preserves_number_formatting_and_requires_strict_json(spark):
    bodies = [
        '{"results": {"t": {"a": 69.0, "b": 1E-3, "c": "\\ud800"}}}',
        '{"results": {"t": {"a": NaN}}}',
    ]
    files_df = create_local_df(
        spark,
        [(f"./logs/m/{index}_results.json", body) for index, body in enumerate(bodies)],
        RESULT_FILES_SCHEMA,
    )
    pivoted_df = results.pivot_metrics(
        results.explode_tasks(results.parse_files(files_df)), ["a", "b", "c"]
    )
    assert_rows(pivoted_df.drop("source_file"), [("t", "69.0", "1E-3", "?")])


def test_leaderboard_command_supports_arbitrary_tasks(spark, tmp_path):
    documents = {
        "a/1": {
            "sums": {"acc,x,none": 0.9, "acc,x_stderr,none": 0.5},
            "poems": {"rhyme": 3, "alias": 1},
        },
        "a/old/2": {"sums": {"acc,x,none": ".5", "acc,x_stderr,none": "1e-2"}},
        "a/3": {"sums": {"acc,x,none": "N/A"}},
        "b/1": {"sums": {"acc,x,none": 0.5}, "poems": {"rhyme": 4, "rhyme_stderr": 1}},
        "c/1": {"sums": {"acc,x,none": 0.25}},
        "1": {"sums": {"acc,x,none": 1}},
    }
    for name, tasks in {**documents, "c+/empty": None}.items():
        path = tmp_path / "logs" / f"{name}_results.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"results": tasks}) if tasks else "")
    command = [
        "leaderboard",
        "--logs",
        f"{tmp_path}/logs",
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    assert _read_output_lines(tmp_path / "out/leaderboard") == {
        "model_name,poems/rhyme/score,poems/rhyme/stderr,poems/rhyme/place,"
        '"sums/acc,x,none/score","sums/acc,x,none/stderr","sums/acc,x,none/place"',
        "a,3.0,,2,0.5,0.01,1",
        "b,4.0,1.0,1,0.5,,1",
        "c,,,,0.25,,3",
    }
    assert len(_read_output_lines(tmp_path / "out/series")) == 1 + 6
    assert _read_output_lines(tmp_path / "out/rejects") == {
        "file_path",
        f"{tmp_path}/logs/c+/empty_results.json",
    }
    main([*command, "--tasks", "poems", "sums", "--metrics", "rhyme"])
    assert (
        len(_read_output_lines(tmp_path / "out/series"))
        == len(_read_output_lines(tmp_path / "out/leaderboard"))
        == 1 + 2
    )


def test_model_comparison_has_one_row_per_model_and_is_overwritten_on_rerun(
    spark, data_dir, odd_dir, tmp_path
):
    for input_dir in (data_dir, odd_dir):
        compare.write_model_comparison(
            read_table(spark, input_dir, "eval_samples"), str(tmp_path)
        )
    rows = [
        row
        for path in list_part_files(tmp_path)
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    scores = [
        (row["model_name"], row["open_qa_score_pct"], row["open_qa_stderr_pct"])
        for row in rows
    ]
    assert scores == [
        ("042", "", ""),
        ("_m3", "0.0", "0.0"),
        ("m1", "0.0", "0.0"),
        ("org/Модель 2", "50.0", "50.0"),
    ]
