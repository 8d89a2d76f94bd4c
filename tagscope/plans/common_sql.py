"""Common table expressions (CTEs) shared by the reference SQL queries.

The reference SQL favors clarity over speed: it computes full joins and explodes every text, so it
can validate the optimizations in the Spark operators.
"""

PAIRS_CTE = """pairs AS (
    SELECT user_id, movie_id, tag, tagged_at, rating, rated_at, tagged_at - rated_at AS lag_seconds
    FROM movie_tags JOIN movie_ratings USING (user_id, movie_id)
)"""

LABELLED_CTE = f"""{PAIRS_CTE},
labelled AS (SELECT * EXCLUDE (lag_seconds) FROM pairs WHERE tag IS NOT NULL AND rating IS NOT NULL)"""

WORDS_CTE = r"""words AS (
    SELECT file_path, unnest(regexp_extract_all(line_text, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
)"""


def utc_timestamp_sql(epoch_seconds: str) -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


def build_terms_cte(
    source_table: str, key_col: str = "tag", text_col: str = "tag"
) -> str:
    """Build the ``terms`` CTE, which counts unigram and bigram ``occurrences`` in each distinct text."""
    return rf"""tokenized AS (
    SELECT {key_col}, regexp_extract_all(lower(any_value({text_col})), '[\p{{L}}\p{{N}}_]{{2,}}') AS tokens
    FROM {source_table} GROUP BY {key_col}
),
positions AS (
    SELECT {key_col}, unnest(tokens) AS word, unnest(tokens[2:]) AS next_word FROM tokenized
),
terms AS (
    SELECT {key_col}, term, count(*) AS occurrences
    FROM (SELECT {key_col}, unnest([word, word || ' ' || next_word]) AS term FROM positions)
    WHERE term IS NOT NULL GROUP BY ALL
)"""


SCORED_TAGS_CTE = f"""{build_terms_cte("movie_tags")},
effects AS (
    SELECT tag, sum(occurrences * idf * coef) / sqrt(sum((occurrences * idf) ** 2)) AS effect
    FROM terms JOIN tag_model USING (term) GROUP BY tag
),
scored_tags AS (
    SELECT user_id, movie_id, tag, tagged_at,
           CASE WHEN tag IS NOT NULL THEN 3.0 + coalesce(effect, 0) END AS prediction
    FROM movie_tags LEFT JOIN effects USING (tag)
),
scored_pairs AS (SELECT * FROM scored_tags JOIN movie_ratings USING (user_id, movie_id))"""

ITEMS_CTE = """items AS (
    SELECT 'open_qa' AS task_name, item_id, image_id, question, answer, NULL::VARCHAR[] AS choices FROM open_items
    UNION ALL
    SELECT 'choice', item_id, image_id, question, answer, choices FROM choice_items
)"""

GRADED_SAMPLES_CTE = """marked AS (
    SELECT *, if(task_name = 'choice', upper(trim(prediction, ' ')), prediction) AS compared,
           coalesce(compared = target_text, false) AS ok
    FROM (SELECT DISTINCT * FROM eval_samples)
),
latest AS (
    SELECT * FROM marked QUALIFY run_stamp = max(run_stamp) OVER (PARTITION BY model_name, task_name)
)"""

RESULT_CELLS_CTE = r"""files AS (
    SELECT file_path, nullif(regexp_extract(file_path, '^\./logs/([^/]+)/', 1), '') AS model_name,
           try_cast(body AS JSON) AS document, json_extract(document, '$.results') AS results,
           CASE WHEN NOT starts_with(file_path, './logs/') THEN 'outside_root'
                WHEN NOT ends_with(file_path, '_results.json') THEN 'other_file'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'broken'
                WHEN coalesce(json_type(results), 'NULL') = 'NULL' THEN 'no_results'
                WHEN json_type(results) <> 'OBJECT' THEN 'broken'
                WHEN len(list_filter(json_type(results, '$.*'), lambda kind: kind <> 'OBJECT')) > 0 THEN 'broken'
                ELSE 'ok' END AS status
    FROM result_files
),
tasks AS (
    SELECT file_path AS source_file, model_name,
           unnest(json_keys(results)) AS task_name, unnest(json_extract(results, '$.*')) AS metrics
    FROM files WHERE status = 'ok'
),
entries AS (
    SELECT source_file, task_name, model_name, unnest(json_keys(metrics)) AS metric_key,
           unnest(json_extract_string(metrics, '$.*')) AS cell, unnest(json_type(metrics, '$.*')) AS kind
    FROM tasks
),
cells AS (
    SELECT source_file, task_name, metric_key, model_name,
           CASE WHEN regexp_full_match(cell, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                THEN try_cast(cell AS DOUBLE) END AS number_value,
           CASE WHEN kind = 'VARCHAR' AND number_value IS NULL THEN nullif(cell, '') END AS text_value
    FROM entries WHERE NOT starts_with(metric_key, 'alias')
),
scores AS (
    SELECT source_file, task_name, model_name, number_value AS score,
           row_number() OVER (
               PARTITION BY model_name, task_name ORDER BY split_part(source_file, '/', -1) DESC, source_file DESC
           ) = 1 AS is_latest
    FROM cells
    WHERE number_value IS NOT NULL
      AND (task_name, metric_key) IN (('open_qa', 'exact_match,none'), ('choice', 'gpt_eval_score,none'))
)"""
