"""Vectorised byte-level BPE: apply merges to thousands of pre-tokens at once, avoiding a Python call for each."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MAX_MATRIX_WIDTH = 128
MAX_MATRIX_ROWS = 4_096

# Sentinel for a missing token id or merge rank. It is greater than every valid rank.
_NO_MERGE = np.uint32(2**32 - 1)
_PADDING_BYTE = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_EXTRA_BPE_OPTIONS = (
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


class MergeTable:
    """Merge lookup table for a BPE model serialised by ``tokenizers``. ``alphabet`` maps each byte to its character.

    ``fallback_encoder`` handles pre-tokens that are too long for the vectorised path, and all pre-tokens if
    the vocabulary is missing a byte or the model sets extra BPE options. Both paths produce the same ids.
    """

    def __init__(
        self, model: dict, alphabet: str, fallback_encoder: Callable[[str], list[int]]
    ):
        vocab = model["vocab"]
        self._encode_one = fallback_encoder
        self._merges_suffice = vocab.keys() >= set(alphabet) and not any(
            map(model.get, _EXTRA_BPE_OPTIONS)
        )
        if self._merges_suffice:
            pairs = (
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in model["merges"]
            )
            merges = [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in pairs
            ]
            left_ids, right_ids, self._merged_ids = (
                np.array(merges, np.uint32).reshape(-1, 3).T
            )
            self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
            self._byte_ids = np.array(
                [*(vocab[character] for character in alphabet), _NO_MERGE], np.uint32
            )
            self._byte_ranks = np.array(
                [self._ranks(left, self._byte_ids) for left in self._byte_ids]
            )

    def ids(self, pre_tokens: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each pre-token's ids, without special-token handling. Pre-tokens are batched by similar length."""
        lengths = pc.binary_length(pre_tokens).to_numpy()
        order = np.argsort(lengths, kind="stable")
        vectorized_indices, fallback_indices = np.split(
            order,
            [
                (
                    np.count_nonzero(lengths < MAX_MATRIX_WIDTH)
                    if self._merges_suffice
                    else 0
                )
            ],
        )
        batches = (
            vectorized_indices[start : start + MAX_MATRIX_ROWS]
            for start in range(0, len(vectorized_indices), MAX_MATRIX_ROWS)
        )
        encoded_batches = [
            self._merge(pre_tokens.take(batch), lengths[batch]) for batch in batches
        ]
        encoded_batches.append(
            pa.array(
                map(self._encode_one, pre_tokens.take(fallback_indices).to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        )
        return pa.concat_arrays(encoded_batches).take(np.argsort(order, kind="stable"))

    def _merge(
        self, pre_tokens: pa.LargeStringArray, lengths: np.ndarray
    ) -> pa.LargeListArray:
        """Apply the merges to one batch of pre-tokens.

        Each matrix row is a doubly linked list of ids ending in a padding cell. Each iteration merges the
        leftmost lowest-rank pair in every row.
        """
        width = lengths.max() + 1
        cells = np.arange(len(lengths) * width)
        active_rows = np.arange(len(lengths))
        is_text = np.arange(width) < lengths[:, None]
        padded_bytes = np.full(len(cells), _PADDING_BYTE)
        padded_bytes[is_text.ravel()] = np.frombuffer(
            pre_tokens.buffers()[2], np.uint8, lengths.sum()
        )
        ids = self._byte_ids[padded_bytes]
        ranks = self._byte_ranks[padded_bytes, np.roll(padded_bytes, -1)]
        prev_pos = np.roll(cells, 1)
        next_pos = np.roll(cells, -1)
        while len(active_rows):
            left_pos = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[left_pos] != _NO_MERGE
            active_rows = active_rows[can_merge]
            left_pos = left_pos[can_merge]
            right_pos = next_pos[left_pos]
            ids[left_pos] = self._merged_ids[ranks[left_pos]]
            ids[right_pos] = ranks[right_pos] = _NO_MERGE
            next_pos[left_pos], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                left_pos,
            )
            changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
            ranks[changed_pos] = self._ranks(
                ids[changed_pos], ids[next_pos[changed_pos]]
            )
        token_pos = np.flatnonzero(ids != _NO_MERGE)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_pos, np.arange(len(lengths) + 1) * width),
            ids[token_pos],
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs with no merge get -1, which wraps to ``_NO_MERGE`` as uint32."""
        return self._pairs.get_indexer(_pair_keys(left_ids, right_ids)).astype(
            np.uint32
        )


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.uint64) << 32 | right_ids
