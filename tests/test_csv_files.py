"""Tests for reading CSV with explicit and inferred schemas. The malformed lines are synthetic."""

import csv

import pytest
from pyspark.sql import functions as F

from tagscope.functions.csv_lines import MISSING_TOKENS
from tagscope.sources.csv_files import (
    RATINGS_CSV,
    TAGS_CSV,
    read_dataset,
    read_dataset_inferred,
)
from tests.support import assert_rows, settings


def _write_csv_folder(tmp_path, dataset, *lines: str, header: str | None = None) -> str:
    text = "\n".join([header or ",".join(dataset.header), *lines, ""])
    (tmp_path / f"{dataset.name}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path)


@pytest.mark.parametrize(("tokens", "na"), [((), "NA"), (MISSING_TOKENS, None)])
def test_parses_escaped_quotes_and_optional_missing_tokens(spark, tmp_path, tokens, na):
    input_dir = _write_csv_folder(
        tmp_path,
        TAGS_CSV,
        '1,1,"""artsy""",5',
        '1,2,"a, ""b"", c",6',
        "1,3,NA,7",
        "1,4,,8",
    )
    expected = [
        (1, 1, '"artsy"', 5),
        (1, 2, 'a, "b", c', 6),
        (1, 3, na, 7),
        (1, 4, None, 8),
    ]
    assert_rows(read_dataset(spark, TAGS_CSV, input_dir, tokens), expected)


def test_missing_tokens_apply_to_numeric_columns(spark, tmp_path):
    input_dir = _write_csv_folder(tmp_path, RATINGS_CSV, "1,1,NA,5", "1,2,NaN,6")
    assert_rows(
        read_dataset(spark, RATINGS_CSV, input_dir, MISSING_TOKENS),
        [(1, 1, None, 5), (1, 2, None, 6)],
    )


@pytest.mark.parametrize(
    "dataset", [RATINGS_CSV, TAGS_CSV], ids=lambda dataset: dataset.name
)
def test_accepts_bom_before_header(spark, tmp_path, dataset):
    input_dir = _write_csv_folder(
        tmp_path,
        dataset,
        "1,2,3,4",
        header="\N{BYTE ORDER MARK}" + ",".join(dataset.header),
    )
    assert read_dataset(spark, dataset, input_dir).first().user_id == 1


@pytest.mark.parametrize(
    ("header", "line", "complaint"),
    [
        (None, "1,x7,4.0,5", "x7"),
        (None, "1,2,4,5,6", "MALFORMED_CSV_RECORD"),
        ("movieId,userId,rating,timestamp", "1,2,4.0,5", "header does not conform"),
    ],
)
def test_malformed_ratings_file_raises(spark, tmp_path, header, line, complaint):
    with pytest.raises(Exception, match=complaint):
        read_dataset(
            spark,
            RATINGS_CSV,
            _write_csv_folder(tmp_path, RATINGS_CSV, line, header=header),
        ).collect()


@pytest.mark.parametrize(
    "awkward",
    ['a ""\n\n1,2,"b",3\r\n' * 40, 'no "line", feed\r'],
    ids=["spanning", "plain"],
)
def test_single_tags_file_is_split_across_partitions(spark, tmp_path, awkward):
    rows = [
        (user_id, 7, awkward if user_id % 9 == 0 else f"tag {user_id}", 5)
        for user_id in range(900)
    ]
    with open(tmp_path / "tags.csv", "w", newline="") as file:
        csv.writer(file).writerows([TAGS_CSV.header, *rows])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        tags = (
            read_dataset(spark, TAGS_CSV, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_rows(tags.drop_columns("task"), rows)
    assert len(set(tags["task"].to_pylist())) >= 8


@pytest.mark.parametrize(
    ("header", "lines", "complaint"),
    [
        (None, ['1,1,"never closed,5', "1,2,dark,6"], "stray quote"),
        (None, ['1,1,5" nail,5', '1,2,7" nail,6'], "stray quote"),
        (None, ["1,1,dark,5,6"], "MALFORMED"),
        ("movieId,userId,tag,timestamp", ["1,2,dark,5"], "bad userId movieId"),
    ],
)
def test_malformed_tags_file_raises(spark, tmp_path, header, lines, complaint):
    with pytest.raises(Exception, match=complaint):
        read_dataset(
            spark,
            TAGS_CSV,
            _write_csv_folder(tmp_path, TAGS_CSV, *lines, header=header),
        ).collect()


def test_schema_inference_keeps_numeric_looking_tags_as_strings(spark, tmp_path):
    tags = read_dataset_inferred(
        spark, TAGS_CSV, _write_csv_folder(tmp_path, TAGS_CSV, "1,1,042,5", "1,2,1e3,6")
    )
    assert [dtype for _, dtype in tags.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
    ]
    assert_rows(tags, [(1, 1, "042", 5), (1, 2, "1e3", 6)])


def test_schema_inference_rejects_non_integer_timestamps(spark, tmp_path):
    with pytest.raises(ValueError, match="timestamp holds date"):
        read_dataset_inferred(
            spark,
            TAGS_CSV,
            _write_csv_folder(tmp_path, TAGS_CSV, "1,1,dark,2020-01-01"),
        )


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, TAGS_CSV, str(tmp_path))
