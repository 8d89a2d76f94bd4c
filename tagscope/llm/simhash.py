"""Near-duplicate detection with SimHash (Charikar 2002), using an exact search over vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates collapse to one point. Two trees built on a
sample partition the points into shards and replicate points near a boundary to neighbouring shards
as queries (guests). Each shard then builds its own subtree and finds its pairs. The sample only
affects load balancing, not the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.components import connected_components
from tagscope.llm.corpus import filter_by_key, apply_text_udf, row_key
from tagscope.llm.vantage_tree import (
    Guests,
    SearchHalf,
    Leaf,
    Split,
    route_to_leaves,
    build_tree,
    split_search,
)
from tagscope.operators.balance import join_totals, get_shuffle_partitions
from tagscope.sources.tables import ddl_to_arrow_schema
from tagscope.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
POINTS_PER_SHARD = 250_000
MIN_SHARDS = 8
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 4_000_000
LEAF_POINTS = 128
POINTS_PER_WALK = 250_000
PARCELS_PER_BATCH = 256
# Maximum number of shingles, queries, comparisons or edges that a task processes in one step.
BLOCK = 2**20

PARCELS = "tree int, shard string, free_bits binary, values binary, bounds binary"


def fingerprint(shingle: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle`` words is treated as one shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(partial(_compute_fingerprint, shingle=shingle), "long")


def _compute_fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while block := b"".join(islice(digests, BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component) for each row.

    Fingerprints are computed over the full text and are connected if their Hamming distance is at
    most ``max_distance``. Null and empty texts are matched like any others. Matching uses only the
    text, even for rows that share an id, and duplicate rows each produce an output row. A null id is
    chosen only if the group has no other id. Other columns are ignored, and empty input gives empty
    output.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(docs, shingle, max_distance)
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``, choosing the smallest id.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(docs, shingle, max_distance)
    flagged_df = fingerprints_df.join(groups_df, "fingerprint").select(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    )
    duplicate_keys_df = materialize(
        flagged_df.groupBy("key", "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_df = filter_by_key(docs, duplicate_keys_df, "anti")
    tied_keys_df = duplicate_keys_df.filter("leads")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_rows_df = filter_by_key(docs, tied_keys_df, "semi").select(
        row_key(), F.struct("*").alias("row")
    )
    deduplicated_df = tied_rows_df.groupBy("key").agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return each pair (``one``, ``other``) of distinct fingerprints within ``max_distance`` bits exactly once."""
    points_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    return _search_pairs(points_df, max_distance, shard_size, condense=iter)


def _cluster_fingerprints(
    docs: DataFrame, shingle: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's representative key (``leader``)."""
    fingerprints_df = materialize(
        docs.select(row_key(), fingerprint(shingle).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        _search_pairs(
            points_df,
            max_distance,
            POINTS_PER_SHARD,
            condense=_reduce_to_spanning_edges,
        )
    )
    connected_df = materialize(
        points_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives_df = connected_df.groupBy("component").agg(
        F.min("first").alias("oldest")
    )
    assignments_df = join_totals(
        connected_df, representatives_df, ["component"]
    ).select("fingerprint", "oldest")
    representative_key = F.coalesce("oldest", "first").key.alias("leader")
    groups_df = points_df.join(assignments_df, "fingerprint", "left").select(
        "fingerprint", representative_key
    )
    return fingerprints_df, materialize(groups_df)


def _search_pairs(
    points_df: DataFrame, radius: int, shard_size: int, condense
) -> DataFrame:
    """Find pairs within ``radius`` in a materialized table of distinct fingerprints.

    Each task passes its pairs through ``condense`` before emitting them.
    """
    if not 0 <= radius <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    points_df = points_df.select("fingerprint")
    num_points = points_df.count()
    num_shards = max(MIN_SHARDS, math.ceil(num_points / shard_size))
    sample = (
        points_df.orderBy(F.xxhash64("fingerprint"))
        .limit(min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE))
        .toArrow()
    )
    halves = split_search(radius)
    sample_points = sample["fingerprint"].to_numpy().view(np.uint64)
    levels_in_shard = math.ceil(math.log2(1 + num_points / num_shards / LEAF_POINTS))
    trees = [
        build_tree(sample_points, SAMPLE_PER_SHARD, half, levels_in_shard)
        for half in halves
    ]
    payloads_df = points_df.mapInArrow(
        partial(_route_to_shards, trees=trees, schema=ddl_to_arrow_schema(PARCELS)),
        PARCELS,
    )
    partitioned_df = payloads_df.repartition(
        get_shuffle_partitions(points_df), "tree", "shard"
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_shard = groupby(
            (payload for batch in batches for payload in batch.to_pylist()),
            itemgetter("tree", "shard"),
        )
        for pairs in condense(
            pairs
            for (tree_id, _), payloads in by_shard
            for pairs in _find_shard_pairs(payloads, halves[tree_id])
        ):
            yield pa.record_batch(list(pairs.view(np.int64)), ["one", "other"])

    sorted_df = partitioned_df.sortWithinPartitions(
        "tree", "shard", F.isnotnull("bounds")
    )
    return sorted_df.mapInArrow(search_shards, "one long, other long")


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], trees: list[Split | Leaf], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    payloads = (
        payload
        for points in _iter_point_blocks(batches)
        for payload in _build_shard_payloads(points, trees)
    )
    while payload_batch := list(islice(payloads, PARCELS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(payload_batch, schema)


def _iter_point_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Combine batches into one block per tree traversal, so payloads stay large even with very many shards."""
    buffer = bytearray()
    for batch in batches:
        if len(buffer) >= 8 * POINTS_PER_WALK:
            yield np.frombuffer(buffer, np.uint64)
            buffer = bytearray()
        buffer += batch[0].to_numpy().tobytes()
    yield np.frombuffer(buffer, np.uint64)


def _build_shard_payloads(
    points: np.ndarray, trees: list[Split | Leaf]
) -> Iterator[dict]:
    """Yield up to two payloads per shard: one of local points (without bounds) and one of queries."""
    for tree_id, tree in enumerate(trees):
        for leaf, local_points, queries in route_to_leaves(tree, points, Guests.none()):
            shard_metadata = {
                "tree": tree_id,
                "shard": leaf.path,
                "free_bits": leaf.free_bits.to_bytes(8, "big"),
            }
            if len(local_points):
                yield {**shard_metadata, "values": local_points.tobytes()}
            if len(queries.values):
                yield {
                    **shard_metadata,
                    "values": queries.values.tobytes(),
                    "bounds": queries.bounds.tobytes(),
                }


def _find_shard_pairs(
    payloads: Iterable[dict], half: SearchHalf
) -> Iterator[np.ndarray]:
    """Index a shard's local points, which must arrive first, then stream its queries against the index."""
    tree, points_by_leaf = Leaf("", 0), {}
    for is_local, group in groupby(payloads, lambda payload: payload["bounds"] is None):
        if is_local:
            local_payloads = list(group)
            points = np.sort(
                np.frombuffer(
                    b"".join(payload["values"] for payload in local_payloads), np.uint64
                )
            )
            tree = build_tree(
                points,
                LEAF_POINTS,
                half,
                at=Leaf("", int.from_bytes(local_payloads[0]["free_bits"], "big")),
            )
            for leaf, leaf_points, queries in route_to_leaves(
                tree, points, Guests.none()
            ):
                points_by_leaf[leaf] = leaf_points
                yield from (
                    pairs[:, pairs[0] < pairs[1]]
                    for pairs in _find_close_pairs(leaf_points, leaf_points, half)
                )
                yield from _find_close_pairs(queries.values, leaf_points, half)
        elif points_by_leaf:
            for block in _iter_query_blocks(group):
                for leaf, _, queries in route_to_leaves(
                    tree, np.empty(0, np.uint64), block
                ):
                    yield from _find_close_pairs(
                        queries.values, points_by_leaf[leaf], half
                    )


def _iter_query_blocks(payloads: Iterable[dict]) -> Iterator[Guests]:
    values, bounds = bytearray(), bytearray()
    for payload in payloads:
        if len(bounds) >= BLOCK:
            yield Guests(
                np.frombuffer(values, np.uint64), np.frombuffer(bounds, np.int8)
            )
            values, bounds = bytearray(), bytearray()
        values += payload["values"]
        bounds += payload["bounds"]
    yield Guests(np.frombuffer(values, np.uint64), np.frombuffer(bounds, np.int8))


def _find_close_pairs(
    queries: np.ndarray, points: np.ndarray, half: SearchHalf
) -> Iterator[np.ndarray]:
    """Compare queries with a leaf's points by full Hamming distance, yielding this tree's pairs as (2, n) arrays."""
    block_size = 1 + BLOCK // len(points)
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        match_indices = np.flatnonzero(
            np.bitwise_count(points[:, None] ^ block) <= half.radius
        )
        if len(match_indices):
            pairs = np.stack(
                [block[match_indices % len(block)], points[match_indices // len(block)]]
            )
            yield pairs[:, half.reports(pairs[0] ^ pairs[1])]


def _reduce_to_spanning_edges(found: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce pairs to star graphs with the same connectivity, so a dense cluster needs only one edge per point."""
    edge_buffer = [np.empty((2, 0), np.uint64)]
    num_pending = 0
    for pairs in found:
        edge_buffer.append(pairs)
        num_pending += pairs.shape[1]
        if num_pending >= max(BLOCK, edge_buffer[0].shape[1]):
            edge_buffer = [_to_star_edges(np.hstack(edge_buffer))]
            num_pending = 0
    yield _to_star_edges(np.hstack(edge_buffer))


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    points, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(points))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([points, points[root]])[:, root != np.arange(len(points))]
