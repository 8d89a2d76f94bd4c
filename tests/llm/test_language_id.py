import zlib

import numpy as np
import pytest

from tagscope.llm import queries
from tagscope.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tagscope.sources.tables import create_local_df
from tests.llm.support import documents, create_edge_case_documents, generate_prose
from tests.support import assert_rows

# Alphabets of the synthetic languages, keyed by language ID.
ALPHABETS = dict(
    enumerate(
        "aehinorst aeiklmnu bdegorsuz acilopqtv абвгдеик αβγδεικλ 一二三人大小 ehjtwyäö".split()
    )
)


def test_identifies_language_of_held_out_documents(spark, data_dir, stored_documents):
    labels = {row["doc_id"]: row["lang"] for row in stored_documents}
    result = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_learns_rare_languages_and_predicts_from_full_text(spark):
    rows = [
        (generate_prose(100 * lang_id + i, 60, alphabet), str(lang_id))
        for lang_id, alphabet in ALPHABETS.items()
        for i in range(90 if lang_id == 0 else 15)
    ]
    model = fit_language_model(
        create_local_df(spark, rows, "text string, lang string"), max_passages=1_000
    )
    unseen_texts = [generate_prose(-1, 25, alphabet) for alphabet in ALPHABETS.values()]
    minority_prefix_text = (
        generate_prose(1, 15_000, ALPHABETS[1])
        + " "
        + generate_prose(2, 60_000, ALPHABETS[2])
    )
    bilingual_text = (
        generate_prose(3, 400, ALPHABETS[4])
        + " "
        + generate_prose(3, 400, ALPHABETS[5])
    )
    *unambiguous_rows, bilingual_row = identify_languages(
        documents(spark, [*unseen_texts, minority_prefix_text, bilingual_text]), model
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in unambiguous_rows] == [
        (str(lang_id), False) for lang_id in [*ALPHABETS, 2]
    ]
    assert bilingual_row.ambiguous and bilingual_row.lang_pred in "45"


def test_long_mislabelled_text_does_not_dominate_training(spark):
    rows = [
        (generate_prose(100 * lang_id + i, 60, ALPHABETS[lang_id]), str(lang_id))
        for lang_id in (0, 1)
        for i in range(30)
    ]
    rows.append((generate_prose(7, 50_000, ALPHABETS[1]), "0"))
    model = fit_language_model(
        create_local_df(spark, rows, "text string, lang string"), max_passages=1_000
    )
    assert [
        model.predict(generate_prose(-1, 40, ALPHABETS[lang_id]).encode())[0]
        for lang_id in (0, 1)
    ] == ["0", "1"]


def test_handles_edge_case_documents_with_single_language(spark, odd_rows):
    docs = create_edge_case_documents(spark, odd_rows)
    model = fit_language_model(docs)
    expected = [
        (
            (doc_id, "xx", 1.0, False)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0, True)
        )
        for doc_id, text, *_ in odd_rows
    ]
    assert_rows(identify_languages(docs, model), expected)
    assert model.predict(b"words")[0] == ("xx" if odd_rows else "und")


@pytest.mark.parametrize(("languages", "wrong_bits"), [(2, 0), (4, 1), (6, 7), (40, 7)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    model = LanguageModel(
        (), codewords, np.ones(codewords.shape) / codewords.shape[1], np.empty(0)
    )
    for lang_id, codeword in enumerate(codewords):
        margins = 3.0 * codeword
        margins[
            np.random.default_rng(lang_id).choice(
                len(codeword), wrong_bits, replace=False
            )
        ] *= -1
        assert model.decode(margins).argmax() == lang_id


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([2.0, -2.0, -2.0])
    assert (
        LanguageModel((), codewords, np.full((2, 3), 1 / 3), np.empty(0))
        .decode(margins)
        .argmax()
        == 1
    )
    assert (
        LanguageModel((), codewords, np.array([[0.8, 0.1, 0.1]] * 2), np.empty(0))
        .decode(margins)
        .argmax()
        == 0
    )
