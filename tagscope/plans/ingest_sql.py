"""Reference SQL for the queries in ``ingest``."""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'

_LINES_CTE = r"lines AS (SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line FROM upload_lines)"


def _unquote_sql(field: str) -> str:
    return (
        f"""if(starts_with({field}, '"'), replace({field}[2:-2], '""', '"'), {field})"""
    )


_RATING_LINES_CTE = rf"""{_LINES_CTE},
checked AS (
    SELECT file_path, line_no, string_split(line, ',') AS fields,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(fields) <> 4 THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[1], '[0-9]{{1,18}}')
                          AND regexp_full_match(fields[2], '[0-9]{{1,18}}')
                          AND regexp_full_match(fields[4], '[0-9]{{1,18}}')) THEN 'bad_integer'
                WHEN regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?')
                     AND try_cast(fields[3] AS DOUBLE) * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'ok'
                ELSE 'bad_rating' END AS status,
           if(status = 'ok', fields, NULL) AS valid
    FROM lines WHERE line_no > 1 AND ends_with(file_path, '/ratings.csv')
),
delivered AS (
    SELECT file_path, line_no, status, valid[1]::BIGINT AS user_id, valid[2]::BIGINT AS movie_id,
           valid[3]::DOUBLE AS rating, valid[4]::BIGINT AS rated_at
    FROM checked
)"""

_TAG_LINES_CTE = f"""{_LINES_CTE},
checked AS (
    SELECT file_path, line_no,
           unnest(regexp_extract(line, '^([0-9]{{1,18}}),([0-9]{{1,18}}),({_CSV_FIELD_PATTERN}),([0-9]{{1,18}})$',
                                 ['user_text', 'movie_text', 'field', 'time_text']))
    FROM lines WHERE line_no > 1 AND ends_with(file_path, '/tags.csv')
),
delivered AS (
    SELECT file_path, line_no, user_text <> '' AS is_valid, try_cast(user_text AS BIGINT) AS user_id,
           try_cast(movie_text AS BIGINT) AS movie_id, nullif({_unquote_sql("field")}, '') AS tag,
           try_cast(time_text AS BIGINT) AS tagged_at
    FROM checked
)"""

RATINGS_CSV_INGEST = f"WITH {_RATING_LINES_CTE} SELECT * FROM delivered"

TAGS_CSV_INGEST = f"""
WITH {_TAG_LINES_CTE}
SELECT * REPLACE (if(tag IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, tag) AS tag)
FROM delivered
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {_LINES_CTE},
headers AS (
    SELECT file_path, string_split(regexp_replace(line, '^\x{{FEFF}}', ''), ',') AS names FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_path, regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1) AS fields
    FROM lines WHERE line_no > 1 AND regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*')
),
fields AS (
    SELECT file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM records JOIN headers USING (file_path) WHERE len(fields) = len(names)
),
cells AS (
    SELECT file_path, column_no::INT AS column_no, column_name, {_unquote_sql("field")} AS cell
    FROM (SELECT file_path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
    LEFT JOIN fields USING (file_path, column_no)
)
SELECT file_path, column_no, column_name,
       count(*) FILTER (cell <> '') AS filled_values, count(*) FILTER (cell = '') AS empty_values,
       CASE WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(nullif(cell, ''), '-?[0-9]{{1,18}}(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY ALL
"""

TAGS_CSV_ROUND_TRIP = (
    "SELECT user_id, movie_id, nullif(tag, '') AS tag, tagged_at FROM movie_tags"
)

RATINGS_UPSERT = f"""
WITH {_RATING_LINES_CTE},
candidates AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_stored FROM movie_ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, false FROM delivered WHERE status = 'ok'
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored THEN 'unchanged'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, is_stored DESC) = 1
"""

TAGS_MERGE = f"""
WITH {_TAG_LINES_CTE}
SELECT user_id, movie_id, tag, tagged_at, if(bool_or(is_stored), 'stored', 'delivered') AS origin
FROM (
    SELECT user_id, movie_id, tag, tagged_at, true AS is_stored FROM movie_tags
    UNION ALL
    SELECT user_id, movie_id, tag, tagged_at, false FROM delivered
)
WHERE tag <> '' GROUP BY ALL
"""
