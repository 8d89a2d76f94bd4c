import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagscope.llm import packing, queries
from tagscope.llm.merges import MAX_MATRIX_WIDTH
from tagscope.llm.packing import (
    CapacitySegmentTree,
    to_matrix,
    pack_documents,
    write_packed,
)
from tagscope.llm.tokenizer import BytePairTokenizer
from tests.llm.support import documents, create_edge_case_documents, generate_prose
from tests.support import assert_rows, collect_tuples

END = 50_256


def unpack_documents(packed, row_tokens: int) -> Counter:
    """Validate the layout of each packed row and return the number of copies of each (doc_id, token IDs) pair."""
    segments = defaultdict(lambda: defaultdict(list))
    matrices = to_matrix(packed), to_matrix(packed, "position_ids")
    for row, ids, positions in zip(packed.to_pylist(), *matrices, strict=True):
        offsets = row["cu_seqlens"]
        assert (len(ids), offsets[0], offsets[-1]) == (row_tokens, 0, row["n_tokens"])
        assert (ids[offsets[-1] :] == END).all() and not positions[offsets[-1] :].any()
        metadata = zip(
            row["doc_ids"],
            row["text_hashes"],
            row["segment_nos"],
            offsets[:-1],
            offsets[1:],
            strict=True,
        )
        for doc_id, text_hash, segment_no, start, end in metadata:
            assert np.array_equal(positions[start:end], np.arange(end - start))
            segments[doc_id, text_hash][segment_no].append(ids[start:end].tolist())
    copy_counts = Counter()
    for (doc_id, _), doc_segments in segments.items():
        for copy in zip(
            *(doc_segments[segment_no] for segment_no in range(len(doc_segments))),
            strict=True,
        ):
            assert all(len(segment) == row_tokens for segment in copy[:-1])
            copy_counts[
                doc_id, tuple(token for segment in copy for token in segment)
            ] += 1
    return copy_counts


@pytest.fixture(scope="module")
def encoded(library_tokenizer):
    reference = Tokenizer.from_str(library_tokenizer.to_str())
    reference.encode_special_tokens = True
    return lambda rows: Counter(
        (doc_id, (*reference.encode(text or "").ids, END)) for doc_id, text, *_ in rows
    )


def test_packing_is_lossless_with_minimal_padding(
    spark, data_dir, stored_documents, library_tokenizer
):
    packed = queries.packed_sequences(spark, data_dir).toArrow()
    texts = [
        (doc_id, library_tokenizer.decode(ids[:-1]))
        for doc_id, ids in unpack_documents(packed, 2_048).elements()
    ]
    assert sorted(texts) == sorted(
        (row["doc_id"], row["text"]) for row in stored_documents
    )
    assert sum(packed["n_tokens"].to_pylist()) > 0.99 * 2_048 * packed.num_rows


def test_edge_cases_round_trip_through_parquet(
    spark, odd_rows, tokenizer, encoded, tmp_path
):
    write_packed(
        pack_documents(
            create_edge_case_documents(spark, odd_rows), tokenizer, 128, 50_000
        ),
        f"{tmp_path}/packed",
    )
    assert unpack_documents(pq.read_table(tmp_path / "packed"), 128) == encoded(
        odd_rows
    )


def test_packing_is_independent_of_input_partitioning(spark, tokenizer):
    docs = documents(spark, [generate_prose(seed, seed % 50) for seed in range(300)])
    expected = collect_tuples(pack_documents(docs.coalesce(1), tokenizer, 64, 10_000))
    assert_rows(pack_documents(docs.repartition(5), tokenizer, 64, 10_000), expected)
    assert all(
        list(np.diff(row[6])) == sorted(np.diff(row[6]), reverse=True)
        for row in expected
    )


def test_duplicate_rows_are_distributed_evenly_across_pools(spark, tokenizer):
    docs = spark.range(0, 4_000, 1, 2).selectExpr(
        "7L AS doc_id", "'the same few words' AS text"
    )
    pool_sizes = Counter(
        pool
        for pool, in collect_tuples(
            pack_documents(docs, tokenizer, 64, 10_000).select("pool")
        )
    )
    assert len(pool_sizes) == 8 and max(pool_sizes.values()) < 1.5 * min(
        pool_sizes.values()
    )


@pytest.mark.parametrize("capacity", [1, 8, 100])
def test_segment_tree_finds_best_fit(capacity):
    rng = random.Random(capacity)
    tree = CapacitySegmentTree(capacity)
    free_capacities = []
    for size in (rng.randint(1, capacity) for _ in range(500)):
        tree.place(size, size)
        if candidates := [free for free in free_capacities if free >= size]:
            free_capacities.remove(min(candidates))
        free_capacities.append(min(candidates, default=capacity) - size)
    assert sorted(capacity - sum(row) for row in tree.rows) == sorted(free_capacities)


def test_batch_pre_tokenization_matches_library(tokenizer, library_tokenizer):
    # Random strings built from characters that hit the boundaries between pre-tokenization rules.
    rng = random.Random(0)
    fragments = [*"''  \n\t\xa0stmdrevl1²é!😀𠀀", "'re", "'ll"]
    blocks = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    pre_tokenize = library_tokenizer.pre_tokenizer.pre_tokenize_str
    expected = [
        [block[start:end] for _, (start, end) in pre_tokenize(block)]
        for block in blocks
    ]
    assert tokenizer.split_blocks(blocks).to_pylist() == expected


def test_ordinary_words_are_batch_encoded(spark, encoded):
    call_count = spark.sparkContext.accumulator(0)

    class CountingTokenizer(BytePairTokenizer):
        def ids(self, pre_token: str) -> list[int]:
            call_count.add(1)
            return super().ids(pre_token)

    texts = [*(generate_prose(seed, 200) for seed in range(20)), "long" * 500]
    packed = pack_documents(documents(spark, texts), CountingTokenizer(), 64).toArrow()
    assert unpack_documents(packed, 64) == encoded(enumerate(texts))
    assert call_count.value == 1


def test_long_texts_and_runs_of_empty_texts_can_span_batches(
    spark, tokenizer, encoded, monkeypatch
):
    monkeypatch.setattr(packing, "CHARS_PER_BATCH", 2)
    texts = [
        *[""] * 40,
        "one",
        *[None] * 5,
        generate_prose(1, 40_000),
        "two",
        *[""] * 5,
        "three",
        "",
    ]
    packed = pack_documents(
        documents(spark, texts).coalesce(1), tokenizer, 64
    ).toArrow()
    assert unpack_documents(packed, 64) == encoded(enumerate(texts))


def test_very_long_rows_use_four_byte_ids(spark, tokenizer, encoded):
    texts = [generate_prose(1, 300), "", "é" * 200]
    packed = pack_documents(documents(spark, texts), tokenizer, 70_000).toArrow()
    assert packed["id_bytes"].to_pylist() == [4] and unpack_documents(
        packed, 70_000
    ) == encoded(enumerate(texts))


def test_batch_bpe_merges_match_library(tokenizer):
    # Random strings. Small alphabets produce overlapping identical pairs, where the leftmost must merge first.
    rng = random.Random(0)
    alphabets = ["a", "ab", "-=.", "01", " \n", "etaoinshr", "éß漢字😀\x00"]
    lengths = [*range(MAX_MATRIX_WIDTH + 5)] * 10
    pre_tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    token_ids = tokenizer.merge_table().ids(pa.array(pre_tokens, pa.large_string()))
    assert token_ids.to_pylist() == list(map(tokenizer.ids, pre_tokens))


@pytest.mark.parametrize(
    "change",
    [
        {"merges": []},
        {"merges": ["#version: 0.2", "a b", "b c"]},
        {"merges": [["a", "b"], ["b", "c"], ["a", "b"]]},
        {"merges": [["ab", "a"], ["a", "b"]]},
        {"ignore_merges": True},
        {"end_of_word_suffix": "c"},
        {"continuing_subword_prefix": "a", "merges": []},
        {"vocab": {"a": 0, "b": 1, "ab": 2}},
    ],
)
def test_nonstandard_bpe_configs_match_library(library_tokenizer, tmp_path, change):
    config = json.loads(library_tokenizer.to_str())
    tokens = [
        *sorted(library_tokenizer.pre_tokenizer.alphabet()),
        "ab",
        "bc",
        "abc",
        "aba",
    ]
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": [["a", "b"]],
        **change,
    }
    config_path = tmp_path / "tokenizer.json"
    config_path.write_text(json.dumps(config | {"added_tokens": []}))
    words = ["abc", "abab", "a", "cab", "xbc"]
    reference = Tokenizer.from_file(str(config_path))
    token_ids = (
        BytePairTokenizer(str(config_path))
        .merge_table()
        .ids(pa.array(words, pa.large_string()))
    )
    assert token_ids.to_pylist() == [reference.encode(word).ids for word in words]
