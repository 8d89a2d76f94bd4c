"""Tests for ingesting duplicate and out-of-order batches. The malformed lines are synthetic."""

import itertools

from tagscope.jobs import ingest
from tagscope.sources.tables import (
    FILE_LINES_SCHEMA,
    RATINGS_SCHEMA,
    TAGS_SCHEMA,
    create_local_df,
)
from tests.odd_tables import to_line_rows
from tests.support import assert_rows


def _make_upload_df(spark, path: str, *lines: str):
    return create_local_df(
        spark, to_line_rows({path: ["header", *lines]}), FILE_LINES_SCHEMA
    )


def test_ratings_ingest_is_idempotent_and_quarantines_bad_lines_with_reason(
    spark, tmp_path
):
    first_batch_df = _make_upload_df(
        spark, "d1/ratings.csv", "1,2,4.0,5", "1,2,4.0,5", "1,2,9,5\r"
    )
    ingest.ingest_ratings(first_batch_df, str(tmp_path))
    combined_df = first_batch_df.union(
        _make_upload_df(spark, "d2/ratings.csv", "3,4,0.5,6")
    )
    for _ in range(2):
        accepted_df, quarantined_df = ingest.ingest_ratings(combined_df, str(tmp_path))
        assert_rows(
            accepted_df.drop("file_path"),
            [(2, 1, 2, 4.0, 5), (3, 1, 2, 4.0, 5), (2, 3, 4, 0.5, 6)],
        )
        assert_rows(quarantined_df, [("d1/ratings.csv", 4, "1,2,9,5\r", "bad_rating")])


def test_missing_value_tokens_are_configurable(spark, tmp_path):
    lines_df = _make_upload_df(spark, "d1/tags.csv", "1,1,NA,5", "1,2,-,5")
    accepted_df, _ = ingest.ingest_tags(lines_df, str(tmp_path), missing_tokens=["-"])
    assert_rows(accepted_df.select("movie_id", "tag"), [(1, "NA"), (2, None)])


def test_ratings_merge_is_idempotent_and_order_independent(spark, tmp_path):
    batches = [
        _make_upload_df(
            spark, "d1/ratings.csv", "1,1,2.0,300", "1,2,5.0,50", "2,1,1.0,10"
        ),
        _make_upload_df(
            spark, "d2/ratings.csv", "1,1,5.0,200", "1,2,3.0,100", "2,1,4.0,9"
        ),
    ]
    for index, ordered_batches in enumerate(itertools.permutations(batches)):
        current_ratings = ingest.CurrentRatings(spark, f"{tmp_path}/{index}")
        current_ratings.start_from(
            create_local_df(spark, [(1, 1, 3.0, 100), (1, 2, 3.0, 100)], RATINGS_SCHEMA)
        )
        for batch_df in (*ordered_batches, ordered_batches[0]):
            current_ratings.merge(batch_df)
        expected = [
            (1, 1, 2.0, 300, "updated"),
            (1, 2, 3.0, 100, "unchanged"),
            (2, 1, 1.0, 10, "inserted"),
        ]
        assert_rows(current_ratings.table.read(), expected)


def test_tags_merge_deduplicates_redelivered_tags(spark, tmp_path):
    stored_tags = ingest.StoredTags(spark, str(tmp_path))
    stored_tags.start_from(create_local_df(spark, [(1, 1, "dark", 5)], TAGS_SCHEMA))
    for _ in range(2):
        stored_tags.merge(
            _make_upload_df(
                spark, "d1/tags.csv", "1,1,dark,5", "1,1,Dark,5", '1,1,"Dark",5'
            )
        )
        assert_rows(
            stored_tags.table.read(),
            [(1, 1, "dark", 5, "stored"), (1, 1, "Dark", 5, "delivered")],
        )
        assert stored_tags.table.next_number() == 2
