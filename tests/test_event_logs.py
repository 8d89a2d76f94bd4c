"""Tests for tables built from Spark event logs.

Expected values are hand-computed. The logs, including their malformed lines, are synthetic.
"""

import json

import pytest

from tagscope.cli import main
from tagscope.operators.scheduler_logs import count_logged_stages
from tagscope.sources.event_logs import parse_events, read_log_lines
from tests.odd_tables import EVENT_LOGS
from tests.support import assert_rows


@pytest.fixture
def logs(tmp_path) -> str:
    for path, lines in EVENT_LOGS.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("\n".join(lines))
    return f"{tmp_path}/eventlogs"


def test_counts_stages_and_quarantines_malformed_lines(spark, logs, tmp_path):
    main(["stage-counts", "--logs", logs, "--output", f"{tmp_path}/out"])
    expected = [
        ("app 1", "counting", 2, 3, 7, 1),
        ("app 1", "", 2, 1, 2, 1),
        ("app+2", "", 0, 0, 0, 5),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/job_groups"), expected)
    (rolling_path, rolling_lines), _, (in_progress_path, in_progress_lines) = (
        EVENT_LOGS.items()
    )
    malformed_lines = [
        (rolling_path, rolling_lines[6]),
        *((in_progress_path, line) for line in in_progress_lines[:5]),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine,
        [(f"file:{tmp_path}/{path}", line) for path, line in malformed_lines],
    )


def test_stage_profile_includes_stages_without_tasks_and_overwrites_output(
    spark, logs, tmp_path, caplog
):
    for _ in range(2):
        main(["stage-profile", "--logs", logs, "--output", f"{tmp_path}/out"])
    assert "6 damaged event log lines" in caplog.text
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/stages"),
        [
            ("app 1", 0, 5, 172, 1, 7, 27.5, 100),
            ("app 1", 1, 0, 0, 0, 0, None, None),
            ("app 1", 2, 0, 0, 0, 0, None, None),
            ("app 1", 7, 1, 3, 1, 3, None, None),
        ],
    )


def test_very_long_event_is_not_flagged_as_malformed(spark, tmp_path):
    properties = {"spark.jobGroup.id": "large", "plan": "x" * 21_000_000}
    event = {
        "Event": "SparkListenerJobStart",
        "Job ID": 0,
        "Stage IDs": [0],
        "Properties": properties,
    }
    (tmp_path / "app").write_text(json.dumps(event))
    assert_rows(
        count_logged_stages(parse_events(read_log_lines(spark, str(tmp_path)))),
        [("app", "large", 1, 1, 0, 0)],
    )
