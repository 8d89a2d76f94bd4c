import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagscope.llm.tokenizer import DEFAULT_TOKENIZER_FILE, BytePairTokenizer
from tagscope.sources.tables import table_path
from tests.llm.support import EDGE_CASE_DOCUMENTS


@pytest.fixture(params=[EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def odd_rows(request) -> list[tuple]:
    """Parametrize over edge-case rows (nulls, duplicates, non-unique IDs, extreme texts) and empty input."""
    return request.param


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def stored_documents(data_dir) -> list[dict]:
    return pq.read_table(table_path(data_dir, "documents")).to_pylist()


@pytest.fixture(scope="session")
def stored_quality(data_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }
