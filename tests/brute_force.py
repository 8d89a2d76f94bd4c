"""Single-machine reference implementations of the text features and linear model, for use in tests."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd

from tagscope.plans.common_sql import LABELLED_CTE
from tests.support import run_sql, collect_tuples


def load_labelled_pairs(data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {LABELLED_CTE} SELECT * FROM labelled", data_dir).to_pandas()


def load_saved_idf(data_dir: str) -> dict[str, float]:
    return dict(
        collect_tuples(
            run_sql("SELECT term, idf FROM tag_model ORDER BY term", data_dir)
        )
    )


def terms(text: str) -> list[str]:
    words = re.findall(r"\w\w+", text.lower())
    return words + [" ".join(bigram) for bigram in pairwise(words)]


def fit_idf(texts, max_features: int = 2_000) -> dict[str, float]:
    documents = [terms(text) for text in texts]
    term_counts = Counter(term for document in documents for term in document)
    doc_freq = Counter(term for document in documents for term in set(document))
    top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :max_features
    ]
    return {
        term: math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1
        for term in sorted(top_terms)
    }


def build_design_matrix(texts, idf: dict[str, float]) -> np.ndarray:
    """Build one row of L2-normalized TF-IDF features per text, with a trailing intercept column."""
    term_index = {term: index for index, term in enumerate(idf)}
    matrix = np.zeros((len(texts), len(idf) + 1))
    for row, text in zip(matrix, texts):
        for term in terms(text):
            if term in term_index:
                row[term_index[term]] += idf[term]
        row /= np.linalg.norm(row) or 1
    matrix[:, -1] = 1
    return matrix


def ridge(matrix: np.ndarray, ratings, penalty: float = 1e-4) -> np.ndarray:
    penalties = np.append(np.full(matrix.shape[1] - 1, penalty * len(matrix)), 0)
    return np.linalg.solve(
        matrix.T @ matrix + np.diag(penalties), matrix.T @ np.asarray(ratings)
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
