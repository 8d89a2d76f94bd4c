from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagscope.llm import queries
from tagscope.llm.mixing import MixConfig, allocate_copies, mix_documents
from tagscope.sources.tables import create_local_df
from tests.llm.support import create_edge_case_documents, split_words
from tests.support import assert_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(result: list, texts_and_sources: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for text, source in texts_and_sources:
        sizes[source] += len(split_words(text))
    for row in result:
        rows_by_source[row.source].append(row)
    assert len(result) == len(texts_and_sources)
    for source, target in compute_expected_targets(sizes).items():
        assert {row.source_size for row in rows_by_source[source]} == {sizes[source]}
        assert rows_by_source[source][0].target == pytest.approx(target)
        assert {row.copies for row in rows_by_source[source]} <= {0, 1, 2}
        sampled_size = sum(row["size"] * row.copies for row in rows_by_source[source])
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in rows_by_source[source]) / 2
        )


def test_each_source_is_within_half_a_document_of_target(
    spark, data_dir, stored_documents
):
    result = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        result, [(row["text"], row["source"]) for row in stored_documents]
    )
    assert all(row.taken == row["size"] * row.copies for row in result)


def test_allocation_and_mixing_agree_on_edge_cases(spark, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    allocations = allocate_copies(docs, queries.build_default_mix(docs)).collect()
    assert_meets_targets(allocations, [(row[1], row[3]) for row in odd_rows])
    mixed_df = mix_documents(docs.repartition(3), queries.build_default_mix(docs))
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "source"), expected)


def test_sample_has_fixed_size_and_is_weighted_by_preference(spark):
    source_expr = "if(id < 16000, 'hot', 'unlisted') AS source"
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'same' AS text", source_expr)
    config = MixConfig(
        create_local_df(spark, [("hot", 1.0)], WEIGHTS_SCHEMA),
        F.lit(1),
        F.col("doc_id") % 4,
        budget=1.04,
    )
    grouped = allocate_copies(docs, config).groupBy(
        "source", (F.col("doc_id") % 4).alias("preference")
    )
    stats = sorted(
        grouped.agg(F.sum("copies"), F.min("copies"), F.avg("inclusion")).collect()
    )
    assert [row[2] for row in stats[4:]] == [0] * 4
    assert sum(row[2] for row in stats) == 20_800
    for preference, (_, _, total_copies, min_copies, inclusion) in enumerate(stats[:4]):
        assert (min_copies, inclusion) == (1, pytest.approx(0.2 * preference, abs=1e-9))
        assert total_copies / 4_000 - 1 == pytest.approx(inclusion, abs=0.025)


def test_mix_config_rejects_zero_max_copies(spark):
    with pytest.raises(ValueError):
        MixConfig(
            create_local_df(spark, [], WEIGHTS_SCHEMA), F.lit(1), F.lit(1), max_copies=0
        )
