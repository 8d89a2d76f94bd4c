"""Pack token ids into fixed-length rows using best-fit decreasing (Ding et al. 2024).

A document is split only if it is longer than a row. Segments are hash-partitioned into pools of
thousands of rows, and Spark sorts each pool by descending segment length. In that order, each segment
is placed in the row with the least remaining capacity that fits it, found with a segment tree.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.merges import MergeTable
from tagscope.llm.tokenizer import BytePairTokenizer, split_text_blocks
from tagscope.operators.balance import get_shuffle_partitions
from tagscope.sources.tables import ddl_to_arrow_schema

ROW_TOKENS = 2_048
POOL_TEXT_BYTES = 16 * 2**20
MAX_POOLS_PER_TASK = 16
END_OF_TEXT = "<|endoftext|>"
ROWS_PER_BATCH = 512
CHARS_PER_BATCH = 2**20
BLOCKS_PER_BATCH = 2**14
BATCHES_PER_DICTIONARY = 8

SEGMENTS = "doc_id long, text_hash long, copy_no long, segment_no int, ids binary"
PACKED = (
    "pool long, row_no long, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, text_hashes array<long>, segment_nos array<int>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    row_tokens: int = ROW_TOKENS,
    pool_text_bytes: int = POOL_TEXT_BYTES,
    end_of_text: str = END_OF_TEXT,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence, keyed by ``pool`` and ``row_no``.

    ``input_ids`` and ``position_ids`` each hold ``row_tokens`` unsigned little-endian integers of
    ``id_bytes`` bytes. Positions restart at 0 for every segment. After the first ``n_tokens``, rows are
    padded with ``end_of_text`` ids at position 0. ``cu_seqlens`` holds cumulative segment lengths from 0.
    ``doc_ids``, ``text_hashes`` and ``segment_nos`` identify the segments, so every text can be restored.

    One ``end_of_text`` token is appended to each document; a null or empty one yields only that token.
    Special token strings within a text are encoded as ordinary text. Duplicate rows are all packed, and
    only their placement can depend on partitioning. Other columns are ignored, and empty input gives
    empty output.
    """
    if row_tokens < 1 or pool_text_bytes < 1:
        raise ValueError("row_tokens and pool_text_bytes must be at least 1")
    dtype = np.dtype("<u2" if max(tokenizer.size, row_tokens) <= 2**16 else "<u4")
    end = np.array([tokenizer.special_ids[end_of_text]], dtype).tobytes()
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    text_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(text_bytes / pool_text_bytes)

    merges = tokenizer.merge_table()
    segment_fn = partial(
        _segment_documents,
        tokenizer=tokenizer,
        merges=merges,
        dtype=dtype,
        end=end,
        row_tokens=row_tokens,
    )
    segments = _map_partitions(
        texts.withColumn("text_hash", F.xxhash64("text")), segment_fn, SEGMENTS
    )
    segment_hash = F.xxhash64("doc_id", "text_hash", "copy_no", "segment_no")
    pooled = segments.withColumn("pool", F.pmod(segment_hash, F.lit(num_pools)))
    num_partitions = min(
        num_pools,
        max(get_shuffle_partitions(docs), math.ceil(num_pools / MAX_POOLS_PER_TASK)),
    )
    sorted_segments = pooled.repartitionById(
        num_partitions, F.col("pool").cast("int")
    ).sortWithinPartitions("pool", F.length("ids").desc(), segment_hash)
    pack_fn = partial(
        _pack_pools,
        dtype=dtype,
        end=end,
        row_tokens=row_tokens,
        max_held=max(pool_text_bytes, 2**24),
    )
    return _map_partitions(sorted_segments, pack_fn, PACKED)


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and read them back."""
    packed.write.parquet(path)
    return packed.sparkSession.read.schema(PACKED).parquet(path)


def to_matrix(rows: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode the ``input_ids`` or ``position_ids`` of packed rows into a 2-D array for a training loop."""
    if rows.num_rows == 0:
        return np.empty((0, 0), np.uint16)
    dtype = f"<u{rows['id_bytes'][0].as_py()}"
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype).reshape(
        rows.num_rows, -1
    )


class CapacitySegmentTree:
    """Segment tree indexing rows by remaining capacity. Each node stores the maximum among the rows in its subtree."""

    def __init__(self, capacity: int):
        self.rows: list[list] = []
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[list]] = {}

    def place(self, item, size: int) -> None:
        """Add an item to the fullest row that fits it, or to a new row if none does."""
        if self._largest[1] < size:
            row, remaining = [], self._capacity
            self.rows.append(row)
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._largest[2 * node] < size)
            remaining = node - self._leaves
            row = self._by_room[remaining].pop()
            self._refresh(remaining)
        row.append(item)
        self._by_room.setdefault(remaining - size, []).append(row)
        self._refresh(remaining - size)

    def _refresh(self, remaining: int) -> None:
        tree = self._largest
        node = self._leaves + remaining
        tree[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _map_partitions(rows: DataFrame, func, schema: str) -> DataFrame:
    """Apply a row generator function to each partition, using Arrow batches with a bounded row count."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)


def _iter_block_batches(docs: Iterable[dict]) -> Iterator[list[tuple[tuple, str]]]:
    """Yield batches of (document key, text block) pairs. Duplicates are numbered to spread them across pools."""
    batch, batch_chars, copy_counts = [], 0, Counter()
    for doc in docs:
        key = doc["doc_id"], doc["text_hash"]
        copy_counts[key] += 1
        text = doc["text"].decode(errors="replace")
        for block in split_text_blocks(text) if text else [""]:
            batch.append(((*key, copy_counts[key]), block))
            batch_chars += len(block) + 1
            if batch_chars >= CHARS_PER_BATCH or len(batch) >= BLOCKS_PER_BATCH:
                yield batch
                batch, batch_chars = [], 0
    if batch:
        yield batch


def _pre_tokenize_batches(
    batches: Iterable[list], tokenizer: BytePairTokenizer
) -> tuple[list[tuple], pa.LargeListArray]:
    """Return each block's document key and pre-tokens. Splitting is memory-intensive, so it runs per batch."""
    doc_keys, pre_tokens = [], []
    for batch in batches:
        doc_keys.extend(doc_key for doc_key, _ in batch)
        pre_tokens.append(tokenizer.split_blocks([block for _, block in batch]))
    return doc_keys, pa.concat_arrays(pre_tokens)


def _encode_blocks(
    docs: Iterable[dict],
    tokenizer: BytePairTokenizer,
    merges: MergeTable,
    dtype: np.dtype,
) -> Iterator[tuple]:
    """Yield each block's document key and token id bytes, deduplicating pre-tokens across several batches."""
    batches = _iter_block_batches(docs)
    for first_batch in batches:
        doc_keys, pre_tokens = _pre_tokenize_batches(
            islice(chain([first_batch], batches), BATCHES_PER_DICTIONARY), tokenizer
        )
        dict_encoded = pre_tokens.values.dictionary_encode()
        ids = _ids_to_bytes(merges.ids(dict_encoded.dictionary), dtype)
        block_ids = pa.LargeListArray.from_arrays(
            pre_tokens.offsets, ids.take(dict_encoded.indices)
        )
        yield from zip(
            doc_keys, pc.binary_join(block_ids, b"").to_pylist(), strict=True
        )
        del pre_tokens, dict_encoded, block_ids


def _ids_to_bytes(ids: pa.LargeListArray, dtype: np.dtype) -> pa.BinaryArray:
    buffers = map(
        pa.py_buffer,
        (ids.offsets.to_numpy() * dtype.itemsize, ids.values.to_numpy().astype(dtype)),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, *buffers]).cast(
        pa.binary()
    )


def _segment_documents(
    docs: Iterable[dict],
    tokenizer: BytePairTokenizer,
    merges: MergeTable,
    dtype: np.dtype,
    end: bytes,
    row_tokens: int,
) -> Iterator[tuple]:
    """Tokenize documents and split them into segments of at most ``row_tokens`` tokens."""
    row_bytes = row_tokens * dtype.itemsize
    for doc_key, blocks in groupby(
        _encode_blocks(docs, tokenizer, merges, dtype), itemgetter(0)
    ):
        ids = b"".join([*(block_ids for _, block_ids in blocks), end])
        for segment_no, start in enumerate(range(0, len(ids), row_bytes)):
            yield *doc_key, segment_no, ids[start : start + row_bytes]


def _pack_best_fit(
    segments: Iterable[dict], id_bytes: int, row_tokens: int, max_held: int
) -> Iterator[list[dict]]:
    """Pack one pool's segments into rows, flushing early if the open rows exceed ``max_held`` tokens."""
    open_rows = CapacitySegmentTree(row_tokens)
    for segment in segments:
        open_rows.place(segment, len(segment["ids"]) // id_bytes)
        if len(open_rows.rows) * row_tokens > max_held:
            yield from open_rows.rows
            open_rows = CapacitySegmentTree(row_tokens)
    yield from open_rows.rows


def _pack_pools(
    segments: Iterable[dict],
    dtype: np.dtype,
    end: bytes,
    row_tokens: int,
    max_held: int,
) -> Iterator[tuple]:
    positions = np.arange(row_tokens, dtype=dtype).tobytes()
    for pool, pool_segments in groupby(segments, itemgetter("pool")):
        for row_no, row in enumerate(
            _pack_best_fit(pool_segments, dtype.itemsize, row_tokens, max_held)
        ):
            ids = [segment["ids"] for segment in row]
            cu_seqlens = [
                0,
                *accumulate(len(segment_ids) // dtype.itemsize for segment_ids in ids),
            ]
            input_ids = b"".join(ids) + end * (row_tokens - cu_seqlens[-1])
            position_ids = b"".join(
                positions[: len(segment_ids)] for segment_ids in ids
            ).ljust(len(positions), b"\0")
            key_columns = (
                [segment[field] for segment in row]
                for field in ("doc_id", "text_hash", "segment_no")
            )
            yield pool, row_no, cu_seqlens[
                -1
            ], dtype.itemsize, input_ids, position_ids, cu_seqlens, *key_columns
