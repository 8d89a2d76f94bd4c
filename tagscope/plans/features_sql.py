"""Reference SQL for the queries in ``features``."""

from tagscope.plans.common_sql import LABELLED_CTE, build_terms_cte, utc_timestamp_sql


def _build_tfidf_cte(
    source_table: str, key_col: str = "tag", text_col: str = "tag"
) -> str:
    """Build the ``terms``, ``vocabulary`` and ``weights`` CTEs, which fit and apply TF-IDF on ``source_table``."""
    return f"""{build_terms_cte(source_table, key_col, text_col)},
vocabulary AS (
    SELECT term, sum(occurrences)::BIGINT AS total, count(*) AS doc_freq,
           ln((1 + (SELECT count({text_col}) FROM {source_table})) / (1 + count(*))) + 1 AS idf
    FROM {source_table} JOIN terms USING ({key_col})
    GROUP BY term ORDER BY total DESC, term LIMIT 2000
),
weights AS (
    SELECT {key_col}, term, occurrences,
           occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY {key_col})) AS weight
    FROM terms JOIN vocabulary USING (term)
)"""


TRAINING_PAIRS = f"""
WITH {LABELLED_CTE}
SELECT *, (row_number() OVER (PARTITION BY user_id, movie_id, tag, tagged_at, rating, rated_at))::INT AS copy_no
FROM labelled
"""

TAG_NGRAMS = f"""
WITH {build_terms_cte("movie_tags")}
SELECT tag, term, if(contains(term, ' '), 2, 1) AS words, occurrences FROM terms
"""

TAG_VOCABULARY_IDF = f"""
WITH {LABELLED_CTE}, {_build_tfidf_cte("labelled")}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total AS occurrences, doc_freq, idf
FROM vocabulary
"""

TAG_TFIDF = (
    f"WITH {_build_tfidf_cte('movie_tags')} SELECT tag, term, weight FROM weights"
)

DOCUMENT_TFIDF = (
    f"WITH {_build_tfidf_cte('documents', 'doc_id', 'text')} SELECT * FROM weights"
)

TAG_FEATURE_VECTORS = f"""
WITH {build_terms_cte("movie_tags")},
vocabulary AS (SELECT term, idf, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index FROM tag_model),
entries AS (
    SELECT tag, term_index,
           occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY tag)) AS weight
    FROM terms JOIN vocabulary USING (term)
)
SELECT tag, coalesce(term_index, -1) AS term_index, coalesce(weight, 0) AS weight
FROM (SELECT DISTINCT tag FROM movie_tags WHERE tag IS NOT NULL) LEFT JOIN entries USING (tag)
"""

MOVIE_TOP_TERMS = f"""
WITH {build_terms_cte("movie_tags")},
counts AS (
    SELECT movie_id, term, sum(occurrences)::BIGINT AS occurrences FROM movie_tags JOIN terms USING (tag) GROUP BY ALL
),
scored AS (
    SELECT *, occurrences * (1 + ln(
               (1 + (SELECT count(DISTINCT movie_id) FROM movie_tags WHERE tag IS NOT NULL))
               / (1 + count(*) OVER (PARTITION BY term)))) AS score
    FROM counts
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, term))::INT AS place,
       term, occurrences, score
FROM scored QUALIFY place <= 5
"""

VOCABULARY_DRIFT = f"""
WITH {build_terms_cte("movie_tags")},
tags AS (SELECT tag, year({utc_timestamp_sql("tagged_at")})::INT AS tag_year FROM movie_tags WHERE tag IS NOT NULL),
coverage AS (
    SELECT tag_year, count(*) AS tag_count,
           count(*) FILTER (tag NOT IN (SELECT tag FROM terms JOIN tag_model USING (term))) AS uncovered_tags
    FROM tags GROUP BY tag_year
),
counts AS (
    SELECT tag_year, term, sum(occurrences) AS uses, term IN (SELECT term FROM tag_model) AS is_known
    FROM tags JOIN terms USING (tag) GROUP BY tag_year, term
)
SELECT tag_year, tag_count, uncovered_tags, coalesce(sum(uses), 0)::BIGINT AS term_count,
       sum(uses * is_known::INT) / sum(uses) AS known_share,
       first(term ORDER BY uses DESC, term) FILTER (NOT is_known) AS top_unknown_term
FROM coverage LEFT JOIN counts USING (tag_year) GROUP BY ALL
"""
