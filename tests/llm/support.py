"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tagscope.llm.corpus import SCHEMAS
from tagscope.sources.tables import create_local_df

# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    "row key id count size score rank copies draw bucket target words start length fingerprint component "
    "position sender receiver counts joined best judged pool ids host path rule verdict col a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_prose(seed: int, num_words: int, alphabet: str = "aehinorst") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + "." + rng.choice("  \n"))
        num_words -= length
    return "".join(sentences).rstrip()


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def _make_document_row(doc_id, text, lang="xx", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    _make_document_row(1, generate_prose(1, 80)),
    _make_document_row(1, generate_prose(1, 80)),
    _make_document_row(1, generate_prose(2, 60), source="books"),
    _make_document_row(2, generate_prose(1, 80), source="books"),
    _make_document_row(None, generate_prose(3, 50)),
    _make_document_row(None, generate_prose(4, 50), lang=None, source=None),
    _make_document_row(None, None, None, None),
    _make_document_row(3, None),
    _make_document_row(4, ""),
    _make_document_row(5, " \t\r\n\x0b\x0c\n"),
    _make_document_row(6, "One"),
    _make_document_row(7, "12 34 ?! <|endoftext|> \x00 it's"),
    _make_document_row(
        8, "ÉTÉ Straße\xa0ΟΔΟΣ.Α \N{KELVIN SIGN} \N{GRINNING FACE} 漢字\x1cx\x85y"
    ),
    _make_document_row(9, "echo " * 500, source="é"),
    _make_document_row(-(2**63), "x" * 50_000),
    _make_document_row(2**63 - 1, generate_prose(5, 60_000)),
]


def create_edge_case_documents(spark, rows=EDGE_CASE_DOCUMENTS):
    return with_clashing_columns(create_local_df(spark, rows, SCHEMAS["documents"]))
