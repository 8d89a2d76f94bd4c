"""Streaming jobs that are stopped at the worst moment."""

import pytest
from pyspark.sql import functions as F

from tagscope.operators.pairs import rating_tag_pairs
from tagscope.plans import streams
from tagscope.sources.incremental import IncrementalTable
from tagscope.sources.models import load_model, load_tag_model
from tagscope.sources.tables import RATINGS_SCHEMA, TAGS_SCHEMA, create_local_df
from tagscope.streaming.evaluation import ResultTreeStream
from tagscope.streaming.job import STATE_STORE_CONF, StreamJob
from tagscope.streaming.models import ModelRefreshStream, TagScoringStream
from tagscope.streaming.ratings import (
    DailyRatingsStream,
    RatingsReportStream,
    TagLagStream,
)
from tagscope.streaming.replay import replay
from tests.support import (
    assert_rows,
    list_part_files,
    run_sql,
    collect_stage_metrics,
    get_reference_sql,
    collect_tuples,
)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ratings_report,
        streams.stream_daily_ratings,
        streams.stream_current_ratings,
        streams.stream_rating_tag_lag,
        streams.stream_model_refresh,
        streams.stream_word_count,
        streams.stream_eval_scores,
        streams.stream_latest_results,
    ],
    ids=lambda query: query.__name__,
)
def test_a_stop_between_writing_a_batch_and_saving_progress_changes_nothing(
    spark, odd_dir, monkeypatch, query
):
    statement = get_reference_sql(query)
    undisturbed = collect_tuples(
        run_sql(statement, odd_dir) if statement else query(spark, odd_dir)
    )
    append = IncrementalTable.append
    catch_up = StreamJob.catch_up
    stops = []

    def append_then_stop_once(table, rows, number=None):
        added = append(table, rows, number)
        if number == 1 and not stops:
            stops.append(number)
            raise InterruptedError("made-up stop")
        return added

    def restart_after_stop(job, *inboxes, **options):
        try:
            catch_up(job, *inboxes, **options)
        except Exception as error:
            assert "made-up stop" in str(error)
            catch_up(job, *inboxes, **options)

    monkeypatch.setattr(IncrementalTable, "append", append_then_stop_once)
    monkeypatch.setattr(StreamJob, "catch_up", restart_after_stop)
    assert_rows(query(spark, odd_dir), undisturbed)
    assert stops


def test_a_key_that_turns_hot_after_an_empty_start_is_spread_and_loses_no_pair(
    spark, tmp_path
):
    # User 0 is hot among the ratings, user 1 among the tags, and user 2 among both.
    def rows(hot_user: int, value: str, time: str):
        user = f"CASE WHEN id < 1000 THEN id WHEN id < 1400 THEN 2 ELSE {hot_user} END AS user_id"
        return spark.range(4_000).selectExpr(
            user, "7L AS movie_id", value, f"id AS {time}"
        )

    ratings = rows(0, "4D AS rating", "rated_at")
    tags = rows(1, "'dark' AS tag", "tagged_at")
    job = TagLagStream(spark, f"{tmp_path}/job")
    inboxes = [tmp_path / "ratings", tmp_path / "tags"]
    for inbox in inboxes:
        inbox.mkdir()
    job.catch_up(*map(str, inboxes))
    for half in (0, 1):
        for side, inbox in zip((ratings, tags), inboxes):
            side.filter(side[3] % 2 == half).write.parquet(str(inbox), mode="append")
        job.catch_up(*map(str, inboxes))
    assert_rows(job.pairs.read(), collect_tuples(rating_tag_pairs(ratings, tags)))
    files = (
        job.pairs.read()
        .filter("user_id < 4")
        .groupBy("user_id", "_metadata.file_path")
        .count()
    )
    largest_share = dict(
        collect_tuples(files.groupBy("user_id").agg(F.max("count") / F.sum("count")))
    )
    assert (
        max(largest_share[user] for user in (0, 1, 2)) < 0.25 and largest_share[3] == 1
    )


def test_ratings_without_a_tag_are_not_read_again_for_each_join(spark, tmp_path):
    ratings = spark.range(30_000).selectExpr(
        "id AS user_id", "7L AS movie_id", "4D AS rating", "0L AS rated_at"
    )
    tags = spark.range(30).selectExpr(
        "id AS user_id", "7L AS movie_id", "'dark' AS tag", "5L AS tagged_at"
    )
    job = TagLagStream(spark, f"{tmp_path}/job")
    # Dealing and storing take a pass each, finding earlier tags less than one, and the three batches' lookups two.
    assert (
        collect_stage_metrics(spark, lambda: replay(job, ratings, tags))["rows_read"]
        < 5 * 30_000
    )
    assert_rows(job.result(), [(user, 1, 0, 5.0) for user in range(30)])


def _ingest_batch(
    job: TagLagStream, folder, ratings: list[tuple], tags: list[tuple]
) -> None:
    create_local_df(job.spark, ratings, RATINGS_SCHEMA).write.parquet(
        f"{folder}/ratings", mode="append"
    )
    create_local_df(job.spark, tags, TAGS_SCHEMA).write.parquet(
        f"{folder}/tags", mode="append"
    )
    job.catch_up(f"{folder}/ratings", f"{folder}/tags")


@pytest.mark.parametrize(
    ("step", "options"), [("write", {}), ("compact", {"max_folders": 1})]
)
def test_nulls_and_copies_pair_once_after_a_stop_that_left_them_stored(
    spark, tmp_path, monkeypatch, step, options
):
    job = TagLagStream(spark, f"{tmp_path}/job")
    _ingest_batch(
        job,
        tmp_path,
        [(1, 1, None, 10), (2, None, 3.0, 0)],
        [(1, 1, None, 4), (None, 1, "dark", 0)],
    )
    original = getattr(job._seen, step)

    def then_stop(*arguments):
        original(*arguments, **options)
        raise InterruptedError("made-up stop")

    monkeypatch.setattr(job._seen, step, then_stop)
    ratings = [(1, 1, None, 10), (None, 1, 3.0, 0), (3, 1, 2.0, None)]
    with pytest.raises(Exception, match="made-up stop"):
        _ingest_batch(
            job,
            tmp_path,
            ratings,
            [(1, 1, None, 4), (2, None, "dark", 0), (3, 1, "", 1)],
        )
    restarted = TagLagStream(spark, job.folder)
    restarted.catch_up(f"{tmp_path}/ratings", f"{tmp_path}/tags")
    assert_rows(restarted.result(), [(1, 4, 4, -6.0), (3, 1, 0, None)])


def test_rows_stored_without_their_batch_count_as_earlier_ones(spark, tmp_path):
    job = TagLagStream(spark, f"{tmp_path}/job")
    _ingest_batch(job, tmp_path, [(1, 1, 4.0, 10)], [(1, 1, "dark", 30)])
    job._seen.write(
        spark.createDataFrame(job._seen.read().drop("batch_id").toArrow()), 0
    )
    _ingest_batch(job, tmp_path, [(1, 1, 3.0, 20)], [(1, 1, "comedy", 40)])
    assert_rows(job.result(), [(1, 4, 0, 20.0)])


def test_figures_are_published_after_each_batch(spark, tmp_path):
    deliveries = [
        ([(1, 1, 4.0, 0)], (1, 1, 1, 1, 4.0)),
        ([(1, 2, 2.0, 0), (2, 1, 5.0, 0)], (3, 2, 2, 2, 4.0)),
    ]
    for rows, figures in deliveries:
        create_local_df(spark, rows, RATINGS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        job = RatingsReportStream(spark, f"{tmp_path}/job")
        job.catch_up(f"{tmp_path}/inbox", files_per_batch=1)
        assert_rows(job.result(), [figures])


def test_a_late_rating_rewrites_only_its_own_day_and_the_session_stays_unchanged(
    spark, tmp_path
):
    job = DailyRatingsStream(spark, f"{tmp_path}/job")
    for rows in ([(1, 1, 4.0, 0), (1, 2, 3.0, 10**9)], [(2, 1, 2.0, 5)]):
        create_local_df(spark, rows, RATINGS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        job.catch_up(f"{tmp_path}/inbox")
    assert_rows(job.result().drop("rating_date"), [(2, 1, 3.0), (1, 0, 3.0)])
    assert (
        spark.read.parquet(str(max((tmp_path / "job" / "days").iterdir()))).count() == 1
    )
    assert not set(STATE_STORE_CONF) & set(spark.conf.getAll)


def test_broken_and_empty_result_files_are_quarantined_once(spark, tmp_path):
    # Made-up result files, the first two of them damaged.
    bodies = ["", '{"results":', '{"results": {"choice": {"gpt_eval_score,none": 50}}}']
    (tmp_path / "logs" / "m").mkdir(parents=True)
    job = ResultTreeStream(spark, f"{tmp_path}/job", f"{tmp_path}/logs")
    for number, body in enumerate(bodies):
        (tmp_path / "logs" / "m" / f"{number}_results.json").write_text(body)
        job.catch_up(job.root)
    assert_rows(
        job.quarantine.read(),
        [(f"{job.root}/m/{number}_results.json", bodies[number]) for number in (0, 1)],
    )
    assert_rows(job.result().drop("source_file"), [("m", "choice", 1, 50.0, 50.0)])


def test_scoring_that_stops_within_a_batch_appends_each_tag_once(
    spark, odd_dir, tmp_path
):
    model = load_tag_model(spark, odd_dir)

    class StopsAtComedy:
        def predict(self, text):
            return F.when(
                F.col(text) == "comedy", F.raise_error("made-up stop")
            ).otherwise(model.predict(text))

    for tag in ("dark", "dark", "comedy"):
        create_local_df(spark, [(1, 1, tag, 0)], TAGS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
    with pytest.raises(Exception, match="made-up stop"):
        TagScoringStream(spark, f"{tmp_path}/job", StopsAtComedy()).catch_up(
            f"{tmp_path}/inbox"
        )
    job = TagScoringStream(spark, f"{tmp_path}/job", model)
    job.catch_up(f"{tmp_path}/inbox")
    assert_rows(
        job.result().select("tag", "prediction"),
        [("dark", 2.3), ("dark", 2.3), ("comedy", 3.9)],
    )


def test_each_batch_leaves_a_loadable_model_and_the_ratings_are_summed_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tagscope.streaming.models.KEPT_MODELS", 1)
    ratings = create_local_df(spark, [(1, 1, 5.0, 0), (2, 1, 1.0, 0)], RATINGS_SCHEMA)
    job = ModelRefreshStream(
        spark, f"{tmp_path}/job", ratings, load_tag_model(spark, odd_dir).vocabulary
    )
    totals = []
    for batch, mean in enumerate((5.0, 3.0)):
        create_local_df(spark, [(batch + 1, 1, "dark", 0)], TAGS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        job.catch_up(f"{tmp_path}/inbox")
        assert load_model(
            spark, f"{tmp_path}/job/models/{batch:012d}"
        ).intercept == pytest.approx(mean)
        totals.append(list_part_files(tmp_path / "job" / "rating_totals"))
    assert totals[0] and totals[0] == totals[1]
    assert len(list((tmp_path / "job" / "models").iterdir())) == 1
