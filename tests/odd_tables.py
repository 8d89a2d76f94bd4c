"""Small edge-case tables for tests. All data, including the malformed files, is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from tagscope.sources.tables import SCHEMAS, create_local_df, table_path

BOM = "\N{BYTE ORDER MARK}"
BIG_ID = 2**40 + 7
NEW_YEAR_2020_EPOCH = 1_577_836_800
LEAP_YEAR_SECONDS = 366 * 86_400

TAG_TEXTS = [
    "Dark Comedy",
    "dark comedy",
    "dark dark DARK a comedy",
    " dark ",
    "dark\t",
    "",
    " ",
    None,
    "NA",
    "null",
    "042",
    "1e3",
    "?",
    "a",
    '"',
    '""',
    '"artsy"',
    'a, "b", c',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "ends\n",
    "carriage\rreturn",
    "windows\r\nline",
    "ends\r",
    "#hash",
    "nul\x00byte",
    f"{BOM}marked",
    "Sci-Fi",
    "x_y 3d",
    "Misérables",
    "Mise\N{COMBINING ACUTE ACCENT}rables",
    "ФИЛЬМ года",
    "🎬 film",
    "𝒜𝒷 ｆｕｌｌ",
    'long, "text" ' * 3_000,
]

MOVIE_RATINGS = [
    (1, 10, 4.0, NEW_YEAR_2020_EPOCH - 1),
    (1, 10, 4.0, NEW_YEAR_2020_EPOCH - 1),
    (1, 10, 2.5, NEW_YEAR_2020_EPOCH),
    (1, 10, 3.0, NEW_YEAR_2020_EPOCH),
    (1, 10, None, NEW_YEAR_2020_EPOCH + 5),
    (1, 20, 5.0, 2_001),
    (2, 10, 0.5, NEW_YEAR_2020_EPOCH + LEAP_YEAR_SECONDS),
    (2, 30, 3.3, NEW_YEAR_2020_EPOCH + 2 * LEAP_YEAR_SECONDS + 1),
    (3, 20, None, 5_000),
    (-4, -1, 7.0, -1),
    (BIG_ID, BIG_ID, 4.5, 2**33),
    *(
        (5, movie_id, 1 + movie_id % 5, NEW_YEAR_2020_EPOCH + movie_id)
        for movie_id in range(100, 121)
    ),
]

MOVIE_TAGS = [
    *(
        (1, 10, text, NEW_YEAR_2020_EPOCH + 20 * index - 60)
        for index, text in enumerate(TAG_TEXTS)
    ),
    *(
        (5, 100 + index % 23, text, NEW_YEAR_2020_EPOCH + 10**index % LEAP_YEAR_SECONDS)
        for index, text in enumerate(TAG_TEXTS)
    ),
    (1, 10, "Dark Comedy", NEW_YEAR_2020_EPOCH - 60),
    (1, 20, "dark", 2_001 + 3_600),
    (2, 10, "sci fi comedy", 0),
    (2, 30, "года", NEW_YEAR_2020_EPOCH),
    (3, 20, "only a null rating", 5_100),
    (9, 99, "never rated", 9_000),
    (9, 98, None, 9_000),
    (-4, -1, "dark", -86_401),
    (BIG_ID, BIG_ID, "film", 0),
]

RATING_LINES = [
    f"{BOM}userId,movieId,rating,timestamp\r",
    "1,20,4.5,2002\r",
    "1,20,4.5,2002",
    "2,10,5,1",
    "1,10,3.0,1577836800",
    "5,100,1.5,1577836900",
    "3,20,04.50,7",
    "007,8,0.5,9",
    "",
    "\r",
    " ",
    "userId,movieId,rating,timestamp",
    "1,2,3",
    "1,2,3,5,4",
    "1,2,4.0,5\r\r",
    "-1,2,4.0,5",
    "1,2,4.0,2020-01-01",
    "1234567890123456789,2,4.0,5",
    "١,2,4.0,5",
    "1,2,4.25,5",
    "1,2,5.5,5",
    "1,2,0,5",
    "1,2,.5,5",
    "1,2,4.,5",
    "1,2,,5",
    "1,2,NA,5",
    '1,2,"4.0",5',
    "1,2, 4.0,5",
]
TAG_LINES = [
    "userId,movieId,tag,timestamp",
    '1,1,"""artsy""",5',
    '1,2,"a, ""b"", c",6\r',
    "1,3,NA,7",
    '1,3,"NA",7',
    "1,4,,8",
    '1,4,"",8',
    "1,5, na ,9",
    "1,5,042,9",
    "1,5,042,9",
    "1,20,dark,5601",
    "1,20,Dark,5601",
    "1,6,back\\slash\\,1",
    "1,6,in\rside,1",
    '1,7,"open,1',
    '1,7,mid"dle,1',
    '1,7,"a"b,1',
    "1,7,a,b,1",
    "x,7,a,1",
    "",
    "1,7,a,1\N{NEXT LINE}",
    '1,8,"' + 'long, ""text"" ' * 20_000 + '",1',
]
UPLOADS = {
    "uploads/d1/b1/ratings.csv": RATING_LINES,
    "uploads/d1/b1/tags.csv": TAG_LINES,
    "uploads/d2/b1/ratings.csv": [
        "userId,movieId,rating,timestamp",
        "8,8,4,-5",
        '8,"9",4.5,',
        "8,9,5,10",
    ],
    "uploads/d2/b1/tags.csv": ["userId,movieId,tag,timestamp"],
    "uploads/d2/b1/old_ratings.csv": ["only", "1", "", "2,3"],
}

TEXTS = {
    "texts/shelf0/a.txt": [
        f"{BOM}Title",
        "harbor Harbor harbor,\tharbor",
        "",
        "  old  harbor\r",
        "порт old\fpage\rturn",
        "one\vword no\N{NO-BREAK SPACE}break",
        'NA null 042 42 "quoted" back\\slash \\',
        "Quellmarrow Quellmarrow,",
    ],
    "texts/shelf2/b.txt": [
        "😀 ｚ z Z é e\N{COMBINING ACUTE ACCENT} \x01 old\x01",
        "x" * 3_000,
        "tide " * 20_000,
    ],
    "texts/shelf3/blank.txt": ["", " \t"],
}

OPEN_ITEMS = [
    (
        3,
        1,
        "Кто 😀?",
        "да",
        None,
        True,
        {"structural": "yes_no", "semantic": "scene", "detailed": None},
    ),
    (1, 1, " ", "нет", None, False, None),
    (
        2,
        2,
        "Что?",
        None,
        None,
        None,
        {"structural": "", "semantic": "(none)", "detailed": "x"},
    ),
    (4, 3, "", "Да", None, True, None),
    (5, 404, "Где?", " ", None, True, None),
    (BIG_ID, 4, None, "да", None, True, None),
]
CHOICE_ITEMS = [
    (1, 1, "Какой?", ["a", "b", "c"], "C"),
    (2, 4, "Какой?", None, "A"),
    (3, 4, "\t", [], None),
    (4, 1, "?", ["a"], "B"),
    (5, 3, "??", ["a", None, None, "a", "b"], "E"),
    (6, 1, "???", ["a", "A"], "a"),
    (7, 1, "????", [None, None], "A\n"),
]


def _make_run_samples(
    model: str, stamp: str, task: str, responses: dict[int, tuple]
) -> list[tuple]:
    return [
        (model, stamp, task, item_id, target, prediction)
        for item_id, (target, prediction) in responses.items()
    ]


_SAMPLES = [
    *_make_run_samples(
        "m1",
        "20260101_000000",
        "open_qa",
        {1: ("нет", "нет"), 2: (None, None), 3: ("да", "Да."), 4: ("?", "!")},
    ),
    *_make_run_samples(
        "m1",
        "20260201_000000",
        "open_qa",
        {1: ("нет", ""), 3: ("да", "да"), 4: ("Да", None), 77: ("x", "x")},
    ),
    *_make_run_samples(
        "m1",
        "20260101_000000",
        "choice",
        {1: ("C", " c "), 2: ("A", "А"), 4: ("B", "B\n"), 5: ("E", "e")},
    ),
    *_make_run_samples(
        "org/Модель 2",
        "20260101_000000",
        "open_qa",
        {1: ("нет", 'a\n"b"\\'), 3: ("да", "да"), 4: ("Да", "Да")},
    ),
    *_make_run_samples(
        "org/Модель 2",
        "20260101_000000",
        "choice",
        {1: ("C", "B"), 2: ("A", None), 4: ("B", "b")},
    ),
    *_make_run_samples(
        "_m3", "20260101_000000", "open_qa", {1: ("нет", ""), 4: ("Да", "да")}
    ),
    *_make_run_samples("_m3", "20260101_000000", "choice", {99: ("A", "A")}),
    *_make_run_samples("042", "20260101_000000", "другая задача " * 9, {1: ("x", "x")}),
]
EVAL_SAMPLES = _SAMPLES + _SAMPLES[::3]


def _make_results_json(**results) -> str:
    return json.dumps({"results": results, "config": {"note": "}]"}}, indent=1)


def _make_open_qa_metrics(score, stderr=0.02) -> dict:
    return {
        "alias": "open_qa",
        "exact_match,none": score,
        "exact_match_stderr,none": stderr,
    }


_EDGE_CASE_METRICS = {
    "alias_short": "x",
    "Alias": 1,
    "judge_alias,none": 'rule "plain",\n v2 ',
    "f0.5,none": 1e-7,
    "F0.5,none": -3,
    "`tick`": "",
    "task": "NaN",
    "flag": True,
    "list": [1],
    "nested": {"a": 1},
    "none": None,
    "text": "true",
}
RESULT_FILES = {
    "./logs/m1/20250101_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.9), choice={"gpt_eval_score,none": 69.0}
    ),
    "./logs/m1/20250201_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.3)
    ),
    "./logs/m1/retry/20250201_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics("0.45", "N/A")
    ),
    "./logs/m1/20250301_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics("N/A"), only={"alias": "x"}
    ),
    "./logs/m2/logs/old/20240101_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.45)
    )
    + "\n ",
    "./logs/m3/20240101_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.39666666666666667), choice={}
    ),
    "./logs/m4/20240101_000000_results.json": _make_results_json(
        choice={"gpt_eval_score,none": 70}, **{"a, b": _EDGE_CASE_METRICS}
    ),
    "./logs/20250101_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(1), Choice={"gpt_eval_score,none": 1}
    ),
    "./logs/m5/empty_results.json": "",
    "./logs/m5/cut_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.5)
    )[:-3],
    "./logs/m5/trailing_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.5)
    )
    + " x",
    "./logs/m5/closed_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.5)
    )
    + ",1]",
    "./logs/m5/twice_results.json": _make_results_json() + _make_results_json(),
    "./logs/m5/quotes_results.json": "{'results': {}}",
    "./logs/m5/array_results.json": f"[{_make_results_json()}]",
    "./logs/m5/null_results.json": "null",
    "./logs/m5/scalar_task_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(0.5), choice=3
    ),
    "./logs/m5/null_task_results.json": _make_results_json(open_qa=None),
    "./logs/m5/list_results.json": '{"results": []}',
    "./logs/m5/text_results.json": '{"results": "{}"}',
    "./logs/m5/absent_results.json": '{"Results": {}}',
    "./logs/m5/nothing_results.json": '{"results": null}',
    "./logs/m5/no_tasks_results.json": _make_results_json(),
    "./logs/m5/notes.txt": "notes",
    "./logs_smoke/m1/20260101_000000_results.json": _make_results_json(
        open_qa=_make_open_qa_metrics(1.0)
    ),
}


def _make_job_start_event(
    job_id: int,
    stage_ids: list[int],
    task_counts: dict[int, int] | None = None,
    **properties,
) -> str:
    stage_infos = task_counts and [
        {"Stage ID": stage_id, "Number of Tasks": num_tasks}
        for stage_id, num_tasks in task_counts.items()
    ]
    group_fields = (
        {"Properties": {"spark.jobGroup.id": properties["group"]}} if properties else {}
    )
    stage_fields = {"Stage IDs": stage_ids, "Stage Infos": stage_infos}
    return json.dumps(
        {
            "Event": "SparkListenerJobStart",
            "Job ID": job_id,
            **stage_fields,
            **group_fields,
        }
    )


def _make_task_end_event(
    stage_id: int, task_id: int, duration_ms: int, reason: str = "Success"
) -> str:
    task_info = {
        "Task ID": task_id,
        "Launch Time": 10**12,
        "Finish Time": 10**12 + duration_ms,
    }
    return json.dumps(
        {
            "Stage ID": stage_id,
            "Task Info": task_info,
            "Task End Reason": {"Reason": reason},
            "Event": "SparkListenerTaskEnd",
        }
    )


EVENT_LOGS = {
    "eventlogs/eventlog_v2_app 1/events_1_app 1": [
        _make_job_start_event(0, [0, 1], {0: 4, 1: 1, 9: 50}, group="counting"),
        *(
            _make_task_end_event(0, task_id, duration_ms)
            for task_id, duration_ms in enumerate([10, 40, 15, 100])
        ),
        _make_task_end_event(0, 4, 7, "TaskKilled"),
        _make_task_end_event(0, 5, 9)[:-1],
        " \t\r",
    ],
    "eventlogs/eventlog_v2_app 1/events_2_app 1": [
        _make_task_end_event(0, 3, 100) + "\r",
        _make_job_start_event(1, [1, 2], {1: 3}, group="counting"),
        _make_job_start_event(1, [1, 2], {1: 3}, group="counting"),
        _make_job_start_event(2, [1], {1: 2}, group=None),
        _make_job_start_event(3, []),
        _make_task_end_event(7, 6, 3, "success"),
    ],
    "eventlogs/app+2.inprogress": [
        *(
            "[]",
            "[]",
            "plain text",
            _make_job_start_event(0, [0]) + _make_job_start_event(1, [1]),
            "{'Event': 1}",
        ),
        json.dumps({"Event": "SparkListenerLogStart", "note": "SparkListenerJobStart"}),
    ],
}


def to_line_rows(lines_by_path: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, line_number, text)
        for path, lines in lines_by_path.items()
        for line_number, text in enumerate(lines, 1)
    ]


EDGE_CASE_TABLES = {
    "movie_ratings": MOVIE_RATINGS,
    "movie_tags": MOVIE_TAGS,
    "upload_lines": [
        *to_line_rows(UPLOADS),
        ("uploads/d3/b1/ratings.csv", 2, "6,6,3.0,6"),
    ],
    "tag_model": [
        ("dark", 1.5, -0.7),
        ("comedy", 2.0, 0.9),
        ("dark comedy", 3.0, 4.1),
        ("dark dark", 4.0, -9.0),
        ("sci fi", 2.5, 0.2),
        ("фильм года", 1.0, 1.1),
        ("misérables", 2.0, -0.3),
        ("𝒜𝒷", 2.0, 0.4),
        ("ｆｕｌｌ", 3.0, 0.6),
        ("text long", 1.2, 0.3),
        ("long", 1.1, -0.1),
        ("unseen", 9.0, 5.0),
    ],
    "job_stages": [
        ("a", "count_ratings_tags", 0, 0, 2),
        ("a", "count_ratings_tags", 0, 1, 1),
        ("a", "count_ratings_tags", 1, 1, 4),
        ("a", "count_ratings_tags", 1, 2, None),
        ("a", "Count_Ratings_Tags", 2, 1, 9),
        ("a", None, 3, 3, None),
        ("a", "", 4, 3, None),
        ("b", "count_ratings_tags", 0, 0, 5),
        ("b", "count_ratings_tags", 0, 0, 5),
    ],
    "corpus_lines": to_line_rows(TEXTS),
    "documents": list(enumerate([*TAG_TEXTS, "dark comedy"])),
    "item_images": [
        (1, b"\x00\xff\x80\x01"),
        (2, None),
        (3, b""),
        (4, bytes(range(256)) * 80),
    ],
    "open_items": OPEN_ITEMS,
    "choice_items": CHOICE_ITEMS,
    "eval_samples": EVAL_SAMPLES,
    "result_files": list(RESULT_FILES.items()),
    "event_log_lines": to_line_rows(EVENT_LOGS),
}


def write_tables(spark, data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        df = create_local_df(spark, rows_by_table.get(name, []), schema)
        pq.write_table(df.toArrow(), table_path(str(data_dir), name))
    return str(data_dir)
