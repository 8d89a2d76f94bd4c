"""End-to-end tests for the word count job and its text file I/O."""

import pytest

from tagscope.jobs import word_count
from tagscope.operators.words import lookup_word_counts
from tagscope.sources import text_files
from tagscope.sources.tables import FILE_LINES_SCHEMA, create_local_df
from tests.support import assert_rows, list_part_files, settings


@pytest.mark.parametrize(("word", "count"), [("harbor", "3\n"), ("HARBOR", "0\n")])
def test_writes_word_counts_and_lookup_result_as_plain_text(
    spark, tmp_path, word, count
):
    (tmp_path / "texts" / "deep").mkdir(parents=True)
    (tmp_path / "texts" / "a.txt").write_text(
        "harbor Harbor harbor,\tharbor\n\n  old  harbor\r\n"
    )
    (tmp_path / "texts" / "deep" / "b.txt").write_text(
        'порт "old" old', encoding="utf-8"
    )
    word_count.run(
        spark, f"{tmp_path}/texts", word, f"{tmp_path}/counts", f"{tmp_path}/count.txt"
    )
    output = "".join(
        path.read_text(encoding="utf-8")
        for path in list_part_files(tmp_path / "counts")
    )
    assert output == '"old"\t1\nHarbor\t1\nharbor\t3\nharbor,\t1\nold\t2\nпорт\t1\n'
    assert (tmp_path / "count.txt").read_text() == count


def test_missing_input_or_counts_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        word_count.run(
            spark,
            f"{tmp_path}/absent",
            "word",
            f"{tmp_path}/counts",
            f"{tmp_path}/count.txt",
        )
    with pytest.raises(FileNotFoundError):
        text_files.read_counts(spark, f"{tmp_path}/counts")


def test_sort_order_and_lookup_work_across_files_and_splits(spark, tmp_path):
    counts = sorted(
        (f"{prefix}{index}", index + 1) for prefix in "aZé😀ｚ" for index in range(100)
    )
    expected_lines = [f"{word}\t{count}" for word, count in counts]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "400",
    }
    with settings(spark, small_partitions_conf):
        text_files.write_counts(
            create_local_df(spark, counts[::-1], word_count.WORD_COUNTS_SCHEMA),
            str(tmp_path),
        )
        assert_rows(
            text_files.read_numbered_lines(spark, str(tmp_path)).drop("file_path"),
            list(enumerate(expected_lines, 1)),
        )
    part_files = list_part_files(tmp_path)
    assert len(part_files) > 1
    assert [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ] == expected_lines
    lookup_df = lookup_word_counts(
        text_files.read_counts(spark, str(tmp_path)), ["Z0", "😀99", "😀", "Z0"]
    )
    assert_rows(lookup_df, [("Z0", 1), ("😀99", 100), ("😀", 0)])


def test_reingested_file_is_not_double_counted(spark, tmp_path):
    lines = [("a", 1, "tide tide"), ("b", 1, "tide moon")]
    for batch in (lines[:1], lines, lines):
        totals = word_count.update_word_counts(
            create_local_df(spark, batch, FILE_LINES_SCHEMA), str(tmp_path)
        )
    assert_rows(totals, [("tide", 3), ("moon", 1)])
