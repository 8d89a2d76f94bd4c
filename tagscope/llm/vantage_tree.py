"""Vantage-point trees for batched radius search over 64-bit fingerprints.

Each node splits its points at the median Hamming distance to its vantage point. Over all 64 bits,
distances between unrelated fingerprints concentrate around 32, so the triangle inequality prunes
almost nothing. Each node therefore measures distance only on bits that no ancestor has used. This
makes the lower bounds along a path additive, so a search with radius r crosses at most r
boundaries, regardless of tree depth.

A search still visits roughly depth ** radius branches. To reduce this, the work is split between
two trees, one for each half of the bits: a pair within 4 bits is either within 2 on the low half or
within 1 on the high half.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS_MASK = 2**64 - 1
LOW_BITS_MASK = 2**32 - 1
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_SELECTION_SAMPLE_SIZE = 256


class SearchHalf(NamedTuple):
    """One tree's part of a search within ``radius``. ``reach`` is the reduced radius used on the tree's own ``bits``."""

    bits: int
    reach: int
    radius: int

    def reports(self, differences: np.ndarray) -> np.ndarray:
        """Given the XOR of each close pair, return a mask of the pairs that this tree, not the other, must emit."""
        close_on_low_bits = (
            np.bitwise_count(differences & np.uint64(LOW_BITS_MASK)) <= self.radius // 2
        )
        return close_on_low_bits == (self.bits == LOW_BITS_MASK)


def split_search(radius: int) -> list[SearchHalf]:
    """Split a search into halves that together find every pair within ``radius`` exactly once."""
    halves = SearchHalf(LOW_BITS_MASK, radius // 2, radius), SearchHalf(
        ALL_BITS_MASK - LOW_BITS_MASK, (radius - 1) // 2, radius
    )
    return [half for half in halves if half.reach >= 0]


class Leaf(NamedTuple):
    """A leaf node, identified by its ``path`` from the root. ``free_bits`` masks the bits unused along that path."""

    path: str
    free_bits: int


class Split(NamedTuple):
    """An internal node. A query descends only if its summed lower bounds, including this node's, are within ``reach``."""

    vantage: np.uint64
    bits: np.uint64
    boundary: int
    reach: int
    inner: "Split | Leaf"
    outer: "Split | Leaf"


class Guests(NamedTuple):
    """Query fingerprints searching a branch other than their own, with lower bounds on the distance to its points."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def none(cls) -> "Guests":
        return cls(np.empty(0, np.uint64), np.empty(0, np.int8))

    def crossing(self, gap: np.ndarray, reach: int) -> "Guests":
        """Return the queries still within ``reach`` after crossing a boundary at least ``gap`` bits away."""
        bounds = self.bounds + np.maximum(gap, 0)
        in_range_indices = np.flatnonzero(bounds <= reach)
        return Guests(self.values[in_range_indices], bounds[in_range_indices])


def _hamming_distances(
    values: np.ndarray, vantage: np.uint64, bits: np.uint64
) -> np.ndarray:
    return np.bitwise_count((values ^ vantage) & bits).view(np.int8)


def _select_split_bits(
    points: np.ndarray, available_bits: int, levels: int
) -> np.uint64:
    """Select the available bits with the highest variance.

    Takes few enough to leave bits for all ``levels``, and an odd number so that the points split evenly.
    """
    candidates = _BIT_MASKS[(_BIT_MASKS & np.uint64(available_bits)) != 0]
    spare_pairs = max(len(candidates) - levels, 0) // 2
    num_bits = 1 + 2 * math.ceil(spare_pairs / levels)
    sample = points[:: 1 + len(points) // _BIT_SELECTION_SAMPLE_SIZE]
    imbalance = np.abs(
        np.count_nonzero(sample & candidates[:, None], axis=1) - len(sample) / 2
    )
    return np.bitwise_or.reduce(
        candidates[np.argsort(imbalance, kind="stable")[:num_bits]]
    )


def build_tree(
    points: np.ndarray,
    leaf_size: int,
    half: SearchHalf,
    levels_below: int = 0,
    at: Leaf = Leaf("", ALL_BITS_MASK),
) -> Split | Leaf:
    """Build a subtree to replace the leaf ``at``, reserving bits for ``levels_below`` levels to be added later.

    Splits use the bits of ``half``. Only when those no longer distinguish the points are the other
    half's bits used, where a search needs the full radius.
    """
    if len(points) <= leaf_size:
        return at
    varying_bits = int(np.bitwise_or.reduce(points ^ points[0])) & at.free_bits
    if not varying_bits:
        return at
    within_half = at.free_bits | half.bits == ALL_BITS_MASK and varying_bits & half.bits
    available_bits, reach = (
        (varying_bits & half.bits, half.reach)
        if within_half
        else (varying_bits, half.radius)
    )
    bits = _select_split_bits(
        points,
        available_bits,
        levels_below + math.ceil(math.log2(len(points) / leaf_size)),
    )
    vantage = points[len(points) // 2]
    distances = _hamming_distances(points, vantage, bits)
    boundary = int(
        np.abs(np.cumsum(np.bincount(distances))[:-1] - len(points) / 2).argmin()
    )
    inner, outer = (
        build_tree(
            points[mask],
            leaf_size,
            half,
            levels_below,
            Leaf(at.path + branch, at.free_bits & ~int(bits)),
        )
        for branch, mask in (("i", distances <= boundary), ("o", distances > boundary))
    )
    return Split(vantage, bits, boundary, reach, inner, outer)


def route_to_leaves(
    node: Split | Leaf, points: np.ndarray, queries: Guests
) -> Iterator[tuple[Leaf, np.ndarray, Guests]]:
    """Route each point to its own leaf, and each query to every leaf that the triangle inequality cannot prune.

    Inner points near a boundary are also sent to the outer branch as queries. Each pair that this
    tree must emit is therefore compared in exactly one leaf, to which at least one of the two belongs.
    """
    if len(points) == 0 and len(queries.values) == 0:
        return
    if isinstance(node, Leaf):
        yield node, points, queries
        return
    is_inner = _hamming_distances(points, node.vantage, node.bits) <= node.boundary
    inner_points = points[is_inner]
    values = np.concatenate([queries.values, inner_points])
    margins = _hamming_distances(values, node.vantage, node.bits) - node.boundary
    outer_queries = Guests(
        values, np.concatenate([queries.bounds, np.zeros(len(inner_points), np.int8)])
    )
    yield from route_to_leaves(
        node.inner,
        inner_points,
        queries.crossing(margins[: len(queries.values)], node.reach),
    )
    yield from route_to_leaves(
        node.outer, points[~is_inner], outer_queries.crossing(1 - margins, node.reach)
    )
