import random
import re
from collections import defaultdict
from itertools import groupby

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagscope.llm import decontamination, queries, queries_sql
from tagscope.llm.corpus import SCHEMAS
from tagscope.llm.decontamination import drop_contaminated, find_contamination, winnow
from tagscope.sources.tables import create_local_df, table_path
from tests.llm.support import (
    documents,
    lower_ascii,
    create_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, settings, collect_tuples


def normalize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_ngram_overlap(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    rows = []
    for doc_id, text, *_ in docs:
        words, matched_positions, matched_ids = normalize_words(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda x: x[1] - x[0]
            )
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        rows.append((doc_id, len(words), spans, sorted(matched_ids - {None})))
    return rows


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = collect_tuples(
            pa.table(connection.sql(queries_sql.BENCHMARK_OVERLAP))
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 4, 6), (10, 1, 10), (7, 7, 3), (9, 3, 9)]
)
def test_finds_all_overlaps_with_many_tied_hashes(spark, window, gram, shortest):
    rng = random.Random(window + gram)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 70))) for _ in range(200)]
    items = [
        (item_id, " ".join(rng.choices("ab", k=shortest + item_id % 9)))
        for item_id in range(12)
    ]
    items.append((12, "a " * window))
    result = find_contamination(
        documents(spark, texts),
        create_local_df(spark, items, SCHEMAS["benchmark"]),
        window,
        gram,
    )
    assert_rows(
        result, brute_force_ngram_overlap(list(enumerate(texts)), items, window)
    )


EDGE_CASE_ITEMS = [
    (
        1,
        " ".join(normalize_words(generate_prose(1, 80))[30:41])
        .upper()
        .replace(" ", ",\n"),
    ),
    (1, " ".join(normalize_words(generate_prose(5, 60_000))[-10:])),
    (2, " ".join(normalize_words(generate_prose(2, 60))[:9]) + " different"),
    *(
        (3, "ONE!"),
        (3, "one"),
        (4, "été"),
        (5, "ΟΔΟΣ Α"),
        (6, "k"),
        (7, None),
        (8, " ... "),
    ),
    (None, "echo " * 12),
]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    items = create_local_df(spark, EDGE_CASE_ITEMS, SCHEMAS["benchmark"])
    expected = brute_force_ngram_overlap(odd_rows, EDGE_CASE_ITEMS)
    assert_rows(find_contamination(docs, with_clashing_columns(items)), expected)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select(docs.columns[:5]),
        [row for row, overlap in zip(odd_rows, expected) if not overlap[2]],
    )


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []], ids=["odd", "none"])
def test_finds_contamination_with_broadcast_disabled(spark, monkeypatch, items):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", -1)
    texts = [generate_prose(1, 80), generate_prose(2, 60), "one"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(
            documents(spark, texts), create_local_df(spark, items, SCHEMAS["benchmark"])
        )
        assert_rows(result, brute_force_ngram_overlap(list(enumerate(texts)), items))


def test_passage_shared_by_many_items_avoids_join_explosion(spark):
    """The passage's 31 windows occur 10,000 times each, so a naive join with 5,000 items yields 1.5 billion rows."""
    passage = generate_prose(7, 40)
    items = create_local_df(
        spark,
        [(item_id, f"{passage} q{item_id}") for item_id in range(5_000)],
        SCHEMAS["benchmark"],
    )
    docs = documents(spark, [*[f"{passage} " * 500] * 20, generate_prose(8, 40)])
    full_overlaps = [
        (doc_id, 20_000, [{"start": 0, "end": 20_000}], list(range(5_000)))
        for doc_id in range(20)
    ]
    assert_rows(find_contamination(docs, items), [*full_overlaps, (20, 40, [], [])])
    assert_rows(drop_contaminated(docs, items).select("doc_id"), [(20,)])


def test_winnowing_keeps_a_quarter_of_the_hashes(spark):
    words = documents(spark, [generate_prose(0, 8_000)]).select(
        F.split("text", r"\s").alias("words")
    )
    assert winnow(words, 10, 4).count() == pytest.approx(2_000, rel=0.05)
