from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tagscope.llm.corpus import SCHEMAS, read_corpus_table
from tagscope.sources.tables import create_local_df, table_path
from tagscope.sources.workspace import materialize
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_edge_case_documents,
    generate_prose,
)
from tests.support import collect_tuples

CLEAN, COPY, NEAR_COPY, JUNK, LEAK = range(10**6, 10**6 + 5)


def count_first_segments(packed_df) -> Counter:
    rows = collect_tuples(packed_df.select("doc_ids", "segment_nos"))
    return Counter(
        doc_id
        for ids, segment_nos in rows
        for doc_id, segment_no in zip(ids, segment_nos)
        if segment_no == 0
    )


@pytest.fixture(scope="module")
def planted_dir(spark, data_dir, tmp_path_factory) -> str:
    """Copy the stored tables and add five synthetic documents: a clean one and one for each drop reason."""
    output_dir = str(tmp_path_factory.mktemp("planted"))
    benchmark_text = pq.read_table(table_path(data_dir, "benchmark"))["text"][0].as_py()
    texts = {
        CLEAN: generate_prose(1, 3_000),
        COPY: generate_prose(1, 3_000),
        NEAR_COPY: generate_prose(1, 3_000) + " Added.",
        JUNK: generate_prose(2, 200).replace(" ", "$$$ "),
        LEAK: f"{generate_prose(3, 5_000)} {benchmark_text}",
    }
    rows = [(doc_id, text, "en", "own", len(text)) for doc_id, text in texts.items()]
    synthetic_df = create_local_df(spark, rows, SCHEMAS["documents"])
    read_corpus_table(spark, data_dir, "documents").union(synthetic_df).write.parquet(
        table_path(output_dir, "documents")
    )
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, data_dir, name).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


def test_each_stage_consumes_previous_stage_output(
    spark, planted_dir, stored_quality, monkeypatch
):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, input_dir):
            stage_inputs.append(
                Counter(doc_id for doc_id, in collect_tuples(docs.select("doc_id")))
            )
            return stage(session, docs, input_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, planted_dir)
    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )
    assert [
        sorted(doc_id for doc_id in ids if doc_id >= CLEAN)
        for ids in (filtered, deduplicated, decontaminated)
    ] == [
        [CLEAN, COPY, NEAR_COPY, LEAK],
        [CLEAN, LEAK],
        [CLEAN],
    ]
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in stored_quality.items()
    ) > 0.99 * len(stored_quality)
    assert set(mixed.values()) == {1, 2}
    assert count_first_segments(packed_df) == mixed


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, data_dir, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    input_dtypes = docs.dtypes
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
    rows = collect_tuples(docs)
    assert bool(rows) == bool(odd_rows)
    assert all(
        row[:5] in odd_rows
        and row[5:] == tuple(f"own {name}" for name in CLASHING_COLUMNS)
        for row in rows
    )
    assert count_first_segments(pack_stage(spark, docs, data_dir)) == Counter(
        row[0] for row in rows
    )
