import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tagscope.llm import queries, simhash
from tagscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_pairs,
)
from tagscope.llm.vantage_tree import (
    ALL_BITS_MASK,
    LOW_BITS_MASK,
    Guests,
    route_to_leaves,
    build_tree,
    split_search,
)
from tagscope.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    lower_ascii,
    create_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_rows, settings


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID and fingerprint, plus the minimum ID and first row index of its connected component."""
    fingerprints = np.array([reference_fingerprint(row[1]) for row in rows], np.uint64)
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 4, np.arange(len(rows))
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency, labels, len(rows)).min(
            axis=1, initial=len(rows)
        ),
    ):
        labels = new_labels
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == group and row[0] is not None
        ]
        for group in labels
    ]
    return [
        (row[0], int(fp), min(ids, default=None), label)
        for row, fp, ids, label in zip(rows, fingerprints, member_ids, labels)
    ]


def assert_groups(result, rows: list[tuple]) -> None:
    expected_signed = [
        (doc_id, fp - (fp >> 63 << 64), min_id)
        for doc_id, fp, min_id, _ in brute_force_groups(rows)
    ]
    assert_rows(result, expected_signed)


def test_stored_document_groups_match_brute_force(spark, data_dir, stored_documents):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in stored_documents]
    )
    expected_hex = [
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id, _ in expected
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected_hex)


def test_edge_cases_are_deduplicated_to_one_row_per_group(spark, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    assert_groups(find_near_duplicate_groups(docs), odd_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        group: row
        for row, (id_, _, min_id, group) in zip(odd_rows, brute_force_groups(odd_rows))
        if id_ == min_id
    }
    assert_rows(deduplicated_df.select(docs.columns[:5]), list(canonical_rows.values()))


def test_groups_dense_cluster_and_transitive_chain(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 64)
    base_words = split_words(generate_prose(0, 250))
    chain_words = split_words(generate_prose(1, 700))
    variants = [
        " ".join([*base_words[: i % 250], f"edit{i}", *base_words[i % 250 :]])
        for i in range(600)
    ]
    texts = [
        *variants,
        *(" ".join(chain_words[start : start + 500]) for start in range(200)),
    ]
    assert_groups(
        find_near_duplicate_groups(documents(spark, texts)), list(enumerate(texts))
    )


def assert_pairs(spark, points: np.ndarray, radius: int, shard_size: int) -> None:
    distinct = np.unique(points.view(np.int64))
    within_radius = np.triu(
        np.bitwise_count((distinct[:, None] ^ distinct).view(np.uint64)) <= radius, 1
    )
    input_df = create_local_df(
        spark, [(None,), *zip(points.view(np.int64).tolist())], "fingerprint long"
    )
    actual = np.sort(
        find_near_pairs(input_df, radius, shard_size).toArrow().to_pandas().to_numpy(),
        axis=1,
    )
    assert np.array_equal(
        actual[np.lexsort(actual.T[::-1])], distinct[np.argwhere(within_radius)]
    )


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(4, 250_000), (4, 50), (0, 500), (1, 500), (9, 500)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, shard_size):
    rng = np.random.default_rng(radius)
    points = np.repeat(rng.integers(0, 2**64, 800, np.uint64), [1_500, *[4] * 799])
    for _ in range(3):
        points ^= rng.integers(0, 2, len(points), np.uint64) << rng.integers(
            0, 64, len(points), np.uint64
        )
    assert_pairs(spark, points, radius, shard_size)


@pytest.mark.parametrize("first_varying_bit", [0, 14, 22, 30, 44])
def test_finds_pairs_when_a_fingerprint_half_has_few_varying_bits(
    spark, first_varying_bit
):
    points = np.random.default_rng(0).integers(
        0, 2**20, 3_000, np.uint64
    ) << np.uint64(first_varying_bit)
    assert_pairs(spark, points, radius=4, shard_size=500)


def test_finds_pairs_across_arrow_batches_and_tree_traversals(spark, monkeypatch):
    monkeypatch.setattr(simhash, "POINTS_PER_WALK", 100)
    points = np.random.default_rng(1).integers(
        0, 2**20, 1_000, np.uint64
    ) << np.uint64(22)
    batches = pa.table({"fingerprint": points.view(np.int64)}).to_batches(
        max_chunksize=70
    )
    blocks = list(simhash._iter_point_blocks(batches))
    assert list(map(len, blocks)) == [140] * 7 + [20]
    assert np.array_equal(np.concatenate(blocks), points)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_pairs(spark, points, radius=4, shard_size=50)


def fraction_of_pairs_compared(points: np.ndarray) -> float:
    leaves = (
        leaf
        for half in split_search(4)
        for leaf in route_to_leaves(build_tree(points, 16, half), points, Guests.none())
    )
    comparisons = sum(
        len(leaf_points) * (len(leaf_points) + len(probes.values))
        for _, leaf_points, probes in leaves
    )
    return comparisons / (len(points) ** 2 / 2)


@pytest.mark.parametrize(
    ("varying", "share"),
    [(ALL_BITS_MASK, 0.02), (LOW_BITS_MASK, 0.15)],
    ids=["all bits", "one half"],
)
def test_distance_bounds_prune_most_comparisons(varying, share):
    points = np.random.default_rng(0).integers(
        0, 2**64, 50_000, np.uint64
    ) & np.uint64(varying)
    assert fraction_of_pairs_compared(points) < share
