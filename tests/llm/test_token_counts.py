import os
import random

import pytest

from tagscope.llm import queries, token_counts
from tagscope.llm.token_counts import count_tokens, count_pre_tokens
from tagscope.llm.tokenizer import BytePairTokenizer
from tests.llm.support import documents, create_edge_case_documents
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"aé漢7²'.!_ \n\t\r\x00\x1c\x85\xa0",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|",
        "\N{GRINNING FACE}",
        "\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\N{MATHEMATICAL BOLD CAPITAL A}",
        chr(0x10D4A),
        chr(0xA7CB),
    ),
]


def reference_token_counts(library_tokenizer, rows: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(library_tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text, *_ in rows
    ]


def test_stored_document_counts_match_library(
    spark, data_dir, stored_documents, library_tokenizer
):
    expected = reference_token_counts(
        library_tokenizer, [(row["doc_id"], row["text"]) for row in stored_documents]
    )
    assert_rows(
        queries.document_token_counts(spark, data_dir),
        [(*row, row[2] > 1_024) for row in expected],
    )


def test_edge_case_counts_match_library(spark, odd_rows, tokenizer, library_tokenizer):
    counts_df = count_tokens(
        create_edge_case_documents(spark, odd_rows), tokenizer, max_broadcast=100
    )
    assert_rows(counts_df, reference_token_counts(library_tokenizer, odd_rows))


@pytest.mark.parametrize("max_broadcast", [0, 50])
def test_fuzzed_text_counts_match_library_for_any_broadcast_limit(
    spark, tokenizer, library_tokenizer, monkeypatch, max_broadcast
):
    monkeypatch.setattr(token_counts, "MAX_TALLY", 200)
    rng = random.Random(max_broadcast)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in [*range(40)] * 20
    ]
    texts.append("".join(rng.choices(TEXT_FRAGMENTS[:17], k=100_000)))
    expected = reference_token_counts(library_tokenizer, list(enumerate(texts)))
    assert_rows(
        count_tokens(documents(spark, texts), tokenizer, max_broadcast), expected
    )


def test_each_distinct_pre_token_is_encoded_once(spark, tokenizer):
    counts_df = count_pre_tokens(
        documents(spark, ["the the<|endoftext|>", "the the the qzx"]).repartition(2),
        tokenizer,
    )
    assert_rows(
        counts_df,
        [("the", 2, 1), (" the", 3, 1), ("<|endoftext|>", 1, 1), (" qzx", 1, 2)],
    )


def test_character_classes_match_library_for_common_code_points(
    tokenizer, library_tokenizer
):
    for code_point in [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x1F300, 0x1FB00),
    ]:
        text = "a{0}1{0}!{0}".format(chr(code_point))
        expected = [
            text[start:end]
            for _, (start, end) in library_tokenizer.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert list(tokenizer.pre_tokens(text, match_special=False)) == [expected], hex(
            code_point
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
