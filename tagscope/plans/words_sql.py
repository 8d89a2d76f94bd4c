"""Reference SQL for the queries in ``words``."""

from tagscope.plans.common_sql import WORDS_CTE

WORD_COUNT = (
    f"WITH {WORDS_CTE} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

WORD_COUNT_JOB = WORD_COUNT

WORD_LOOKUP = f"""
SELECT word, coalesce(occurrences, 0) AS occurrences
FROM (SELECT unnest(['Innsmouth', 'Quellmarrow', 'quellmarrow', 'Quellmarrow,', 'NA', '042']) AS word)
LEFT JOIN ({WORD_COUNT}) USING (word)
"""

SORTED_WORD_COUNTS = (
    f"SELECT row_number() OVER (ORDER BY word) AS word_no, * FROM ({WORD_COUNT})"
)

TOP_WORDS_PER_FILE = f"""
WITH {WORDS_CTE}
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY occurrences DESC, word))::INT AS place,
       word, occurrences, (sum(occurrences) OVER (PARTITION BY file_path))::BIGINT AS file_words,
       count(*) OVER (PARTITION BY file_path) AS file_vocabulary
FROM (SELECT file_path, word, count(*) AS occurrences FROM words GROUP BY ALL)
QUALIFY place <= 10
"""
