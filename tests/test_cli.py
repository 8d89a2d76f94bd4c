"""End-to-end tests that chain CLI commands in typical user workflows."""

import pytest

from tagscope.cli import main
from tagscope.sources.tables import table_path
from tests.support import list_part_files

pytestmark = pytest.mark.usefixtures("spark")


def test_train_then_report(csv_dir, tmp_path, capsys):
    main(["stage", "--input", csv_dir, "--output", f"{tmp_path}/staged"])
    main(
        [
            "train",
            "--input",
            f"{tmp_path}/staged",
            "--model",
            f"{tmp_path}/model",
            "--max-features",
            "5000",
        ]
    )
    assert (
        "ratings: written\ntags: written\ntrainRows:2 holdoutRmse:"
        in capsys.readouterr().out
    )
    main(
        [
            "report",
            "--input",
            csv_dir,
            "--model",
            f"{tmp_path}/model",
            "--output",
            f"{tmp_path}/report.txt",
        ]
    )
    labels = [
        line.partition(":")[0]
        for line in (tmp_path / "report.txt").read_text().splitlines()
    ]
    assert labels == [
        "ratingsCount",
        "filmsUnique",
        "goodRating",
        "timeDifference",
        "avgRating",
        "rmse",
    ]


def test_report_on_tables_with_imported_model(odd_dir, tmp_path, capsys):
    model_args = ["--model", table_path(odd_dir, "tag_model"), "--intercept", "3"]
    job_stages_args = ["--job-stages", table_path(odd_dir, "job_stages")]
    main(
        [
            "report",
            "--input",
            odd_dir,
            "--output",
            f"{tmp_path}/report.txt",
            *model_args,
            *job_stages_args,
        ]
    )
    assert "\nstages:4 tasks:11\n" in capsys.readouterr().out


def test_word_count_in_batch_and_streaming_modes(tmp_path, capsys):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "a.txt").write_text("tide moon tide")
    input_args = ["--input", f"{tmp_path}/texts"]
    output_args = ["--counts", f"{tmp_path}/counts", "--output", f"{tmp_path}/tide.txt"]
    main(["word-count", *input_args, "--word", "tide", *output_args])
    assert capsys.readouterr().out == "2\n"
    main(["stream", "word-count", *input_args, "--output", f"{tmp_path}/stream"])
    assert "|tide|2|" in capsys.readouterr().out.replace(" ", "")


def test_uploaded_files_are_ingested_once(tmp_path, capsys):
    # Synthetic uploads, each with one malformed line.
    for day in ("d1", "d2"):
        (tmp_path / "uploads" / day).mkdir(parents=True)
        (tmp_path / "uploads" / day / "ratings.csv").write_text(
            "header\r\n1,2,4.0,5\r\n1,2,9,5\r\n"
        )
        (tmp_path / "uploads" / day / "tags.csv").write_text("header\n1,2,in\rside,5\n")
        main(
            [
                "ingest",
                "--input",
                f"{tmp_path}/uploads",
                "--output",
                f"{tmp_path}/stored",
            ]
        )
    assert capsys.readouterr().out.endswith(
        "ratings: 2 stored, 2 in quarantine\ntags: 2 stored, 0 in quarantine\n"
    )


def test_report_requires_by_join_when_model_exceeds_max_terms(
    odd_dir, csv_dir, tmp_path, capsys
):
    model_args = ["--model", table_path(odd_dir, "tag_model"), "--intercept", "3"]
    command = [
        "report",
        "--input",
        csv_dir,
        "--output",
        f"{tmp_path}/report.txt",
        *model_args,
    ]
    main(command)
    report = capsys.readouterr().out
    with pytest.raises(ValueError, match="more than 3 terms"):
        main([*command, "--max-terms", "3"])
    main([*command, "--max-terms", "3", "--by-join", "--preview"])
    output = capsys.readouterr().out
    assert output.startswith(
        report
    ) and "|2|1|10|1300|1000|dark|4.0|2.3" in output.replace(" ", "")


@pytest.mark.parametrize(
    "way", [[], ["--by-join", "--max-terms", "3"]], ids=["in tasks", "by join"]
)
def test_score_accepts_any_text_column(spark, odd_dir, tmp_path, way):
    model_args = ["--model", table_path(odd_dir, "tag_model"), "--intercept", "3", *way]
    main(
        [
            "score",
            "--input",
            table_path(odd_dir, "documents"),
            "--column",
            "text",
            "--output",
            str(tmp_path),
            *model_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path)).filter(
        "text = ' dark '"
    ).first().prediction == pytest.approx(2.3)


def test_evaluate_then_compare(odd_dir, tmp_path, capsys):
    log_dir = f"{tmp_path}/logs"
    models = ["model_b", "mine=tagscope.operators.stand_ins:load_stand_in"]
    main(
        [
            "evaluate",
            "--input",
            odd_dir,
            "--logs",
            log_dir,
            "--batch-size",
            "4",
            "--models",
            *models,
        ]
    )
    main(
        [
            "comparison-table",
            "--logs",
            log_dir,
            "--output",
            f"{tmp_path}/table",
            "--strict",
        ]
    )
    main(["compare-models", "--samples", log_dir, "--output", f"{tmp_path}/models"])

    def read_csv_rows(subdir: str) -> list[str]:
        return [
            line
            for path in list_part_files(tmp_path / subdir)
            for line in path.read_text().splitlines()[1:]
        ]

    assert len(read_csv_rows("table")) == 4
    assert [row.partition(",")[0] for row in read_csv_rows("models")] == [
        "mine",
        "model_b",
    ]
    capsys.readouterr()
    main(
        [
            "stream",
            "latest-results",
            "--input",
            log_dir,
            "--output",
            f"{tmp_path}/standings",
        ]
    )
    assert "|mine|choice|1|" in capsys.readouterr().out.replace(" ", "")


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "user_avg_rating",
            "--input",
            odd_dir,
            "--output",
            f"{tmp_path}/users",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/users").count() == 6


@pytest.mark.parametrize(
    "wrong", [["--models", "nobody"], ["--models", "model_a", "--tasks", "choise"]]
)
def test_unknown_models_and_tasks_are_rejected(wrong):
    with pytest.raises(SystemExit):
        main(["evaluate", "--input", "tables", "--logs", "logs", *wrong])
