"""Tests for the ratings report, using a small hand-computed example, and for staging its inputs."""

import json

import numpy as np
import pytest

from tagscope.jobs import ratings_report
from tagscope.operators.report import COUNTING_JOB_GROUP, format_report
from tagscope.operators.scheduler_logs import extract_job_stages, count_stages_and_tasks
from tagscope.operators.scoring import RatingModel
from tagscope.operators.vocabulary import Vocabulary
from tagscope.sources.csv_files import RATINGS_CSV, read_dataset
from tagscope.sources.event_logs import parse_events, read_log_lines
from tagscope.sources.staging import stage_dataset
from tagscope.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows, list_part_files


def test_report_overwrites_existing_file_with_seven_ordered_lines(
    spark, csv_dir, tmp_path
):
    constant_model = RatingModel(Vocabulary(["dark"], np.ones(1)), np.zeros(1), 3.0)
    stage_rows = [
        ("app", "count_ratings_tags", *row)
        for row in [(0, 0, 2), (0, 1, 1), (1, 1, 1), (1, 2, None)]
    ]
    report_path = tmp_path / "report.txt"
    report_path.write_text("an earlier and much longer report\n" * 50)
    job_stages_df = create_local_df(spark, stage_rows, SCHEMAS["job_stages"])
    ratings_report.run(
        spark,
        csv_dir,
        f"{tmp_path}/staged",
        str(report_path),
        constant_model,
        job_stages_df,
    )
    assert report_path.read_text() == (
        "ratingsCount:5 tagsCount:5\n"
        "stages:3 tasks:3\n"
        "filmsUnique:3 usersUnique:3\n"
        "goodRating:3\n"
        "timeDifference:100.000000\n"
        "avgRating:3.500000\n"
        "rmse:1.732051\n"
    )


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (26243727.5, "26243727.500000"),
        (-1 / 128, "-0.007813"),
        (5e-7, "0.000001"),
        (-1e-9, "0.000000"),
        (None, "None"),
    ],
)
def test_floats_use_fixed_point_notation_and_round_half_away_from_zero(
    spark, value, text
):
    report_df = create_local_df(spark, [(value,)], "time_difference double")
    assert_rows(format_report(report_df), [(1, f"timeDifference:{text}")])


def test_staging_skips_complete_copies_and_rewrites_incomplete_ones(
    spark, csv_dir, tmp_path
):
    staging_dir = str(tmp_path / "staged")
    assert stage_dataset(spark, csv_dir, staging_dir) == {"ratings": True, "tags": True}
    part_files = list_part_files(staging_dir)
    assert stage_dataset(spark, csv_dir, staging_dir) == {
        "ratings": False,
        "tags": False,
    }
    assert list_part_files(staging_dir) == part_files

    # Simulate a truncated part file whose success marker is still present.
    part_files[0].write_text("userId,movieId,rating,timestamp\n1,10,4.0,1000\n")
    assert stage_dataset(spark, csv_dir, staging_dir) == {
        "ratings": True,
        "tags": False,
    }
    assert read_dataset(spark, RATINGS_CSV, staging_dir).count() == 5


def test_staging_rejects_existing_copy_of_different_source(
    spark, csv_dir, odd_dir, tmp_path
):
    stage_dataset(spark, csv_dir, str(tmp_path))
    with pytest.raises(ValueError, match="is a copy of"):
        stage_dataset(spark, odd_dir, str(tmp_path))


def test_report_sets_and_clears_counting_job_group(spark, csv_dir, tmp_path):
    sc = spark.sparkContext
    previous_job_ids = set(sc.statusTracker().getJobIdsForGroup(COUNTING_JOB_GROUP))
    ratings_report.run(spark, csv_dir, f"{tmp_path}/staged", f"{tmp_path}/report.txt")
    assert (
        set(sc.statusTracker().getJobIdsForGroup(COUNTING_JOB_GROUP)) - previous_job_ids
    )
    assert sc.getLocalProperty("spark.jobGroup.id") is None


def test_staging_refuses_to_overwrite_its_input(spark, csv_dir):
    with pytest.raises(ValueError, match="overwrite the input"):
        stage_dataset(spark, csv_dir, f"{csv_dir}/")


def test_counts_stages_and_tasks_from_event_logs(spark, tmp_path):
    def make_job_start_event(
        job_id: int, job_group: str | None, tasks_by_stage: dict[int, int]
    ) -> dict:
        return {
            "Event": "SparkListenerJobStart",
            "Job ID": job_id,
            "Properties": {"spark.jobGroup.id": job_group} if job_group else {},
            "Stage Infos": [
                {"Stage ID": stage_id, "Number of Tasks": num_tasks}
                for stage_id, num_tasks in tasks_by_stage.items()
            ],
        }

    # Synthetic event logs: one application whose log rolled over, and one that is still running.
    logs = {
        "events_1_app-1": [
            {"Event": "SparkListenerLogStart"},
            make_job_start_event(0, "counting", {0: 4, 1: 1}),
        ],
        "events_2_app-1": [
            make_job_start_event(1, "counting", {1: 1, 2: 8}),
            {"Event": "SparkListenerJobEnd", "Job ID": 1},
        ],
        "app-2.inprogress": [make_job_start_event(0, None, {0: 3})],
    }
    for name, events in logs.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, events)))
    counts_df = count_stages_and_tasks(
        extract_job_stages(parse_events(read_log_lines(spark, str(tmp_path))))
    )
    assert_rows(counts_df, [("app-1", "counting", 2, 3, 13), ("app-2", "", 1, 1, 3)])
