import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagscope.llm import queries
from tagscope.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import create_edge_case_documents
from tests.support import (
    assert_rows,
    get_executed_plan,
    list_part_files,
    settings,
    collect_tuples,
)


def assert_balanced_contiguous_shards(
    assignments: list[tuple], num_shards: int
) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    base_size, remainder = divmod(len(assignments), num_shards)
    assert [sorted(slots_by_shard[shard]) for shard in range(num_shards)] == [
        list(range(base_size + (shard < remainder))) for shard in range(num_shards)
    ]


def test_sharding_preserves_all_documents_without_python_udfs(
    spark, data_dir, stored_documents
):
    result = queries.shuffled_shards(spark, data_dir)
    rows = collect_tuples(result)
    encoded = [(row["doc_id"], row["text"].encode()) for row in stored_documents]
    assert sorted(row[:3] for row in rows) == sorted(
        (id_, len(text) + 16, zlib.crc32(text)) for id_, text in encoded
    )
    assert_balanced_contiguous_shards([row[4:6] for row in rows], 40)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_are_preserved_and_evenly_sharded(spark, odd_rows, shards):
    docs = create_edge_case_documents(spark, odd_rows)
    result = shuffle_into_shards(
        docs.withColumn("Shard", F.lit("replaced")), shards
    ).toArrow()
    assert result.column_names == [*docs.columns, "shard", "slot"]
    assert_rows(result.select(docs.columns), collect_tuples(docs))
    assert_balanced_contiguous_shards(
        collect_tuples(result.select(["shard", "slot"])), shards
    )


def test_shard_and_slot_are_uncorrelated_with_input_order(spark, tmp_path):
    input_df = spark.range(0, 3_000, 1, 1).union(spark.range(3_000, 9_001, 1, 10))
    sharded_df = shuffle_into_shards(input_df, 3)
    assignments = sorted(collect_tuples(sharded_df))
    assert_balanced_contiguous_shards([assignment[1:] for assignment in assignments], 3)
    row_id, shard, slot = np.array(assignments).T
    for x, y in (
        (row_id, shard),
        (row_id, slot),
        (slot[1:], slot[:-1]),
        (shard[1:], shard[:-1]),
    ):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.04
    assert sorted(collect_tuples(shuffle_into_shards(input_df, 3))) == assignments
    assert (
        sorted(collect_tuples(shuffle_into_shards(input_df, 3, seed=1))) != assignments
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in list_part_files(tmp_path / "shards/shard=1")
    ]
    assert (
        all(slots == sorted(slots) for slots in slots_per_file)
        and sum(map(len, slots_per_file)) == 3_000
    )


def test_assignments_are_unchanged_when_matrix_is_too_large_to_broadcast(
    spark, monkeypatch
):
    input_df = spark.range(0, 500, 1, 3)
    expected = collect_tuples(shuffle_into_shards(input_df, 4))
    monkeypatch.setattr("tagscope.llm.sharding.MAX_BROADCAST_CELLS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(shuffle_into_shards(input_df, 4), expected)


def test_samples_follow_hypergeometric_distribution(spark):
    population = 30
    successes = 12
    draws = 21
    trials = 20_000
    params = [F.lit(value).cast("long") for value in (population, successes, draws)]
    observed = Counter(
        value
        for value, in collect_tuples(
            spark.range(trials).select(sample_hypergeometric(*params, F.col("id")))
        )
    )
    assert set(observed) <= set(range(3, 13))
    for k in range(3, 13):
        expected = (
            trials
            * math.comb(successes, k)
            * math.comb(population - successes, draws - k)
            / math.comb(population, draws)
        )
        assert abs(observed[k] - expected) <= 4 * math.sqrt(expected) + 1


def test_communication_matrix_has_exact_marginals_and_expected_variance_at_scale(spark):
    sent = [6 * 10**9, 0, *[10**6] * 8, 7]
    received = [5 * 10**9 + 7, 10**9, *[10**6] * 8]
    matrix = np.zeros((len(sent), len(received)), np.int64)
    for sender, receiver, start, end in collect_tuples(
        sample_communication_matrix(spark, sent, received, seed=3)
    ):
        matrix[sender, receiver] = end - start
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        sent,
        received,
    )
    expected = np.outer(np.array(sent, float), received) / sum(sent)
    is_large = expected > 100
    # Pearson's chi-squared statistic has 8 x 9 degrees of freedom here.
    assert 35 < ((matrix - expected)[is_large] ** 2 / expected[is_large]).sum() < 125
