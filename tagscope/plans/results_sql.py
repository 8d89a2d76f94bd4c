"""Reference SQL for the queries in ``results``."""

from tagscope.plans.common_sql import RESULT_CELLS_CTE

RESULT_FILES_AUDIT = f"""
WITH {RESULT_CELLS_CTE}
SELECT file_path, status, if(status = 'ok', len(json_keys(results)), NULL)::INT AS tasks, model_name FROM files
"""

COMPARISON_TABLE_JOB = f"""
WITH {RESULT_CELLS_CTE},
grid AS (SELECT source_file, task_name, unnest((SELECT list(DISTINCT metric_key) FROM cells)) AS metric_key FROM tasks)
SELECT source_file, task_name, metric_key, number_value, text_value
FROM grid LEFT JOIN cells USING (source_file, task_name, metric_key)
"""

RESULT_METRICS_LONG = f"WITH {RESULT_CELLS_CTE} SELECT * FROM cells"

METRICS_WIDE = f"""
WITH {RESULT_CELLS_CTE}
SELECT source_file, task_name,
       max(number_value) FILTER (metric_key = 'exact_match,none') AS exact_match,
       max(number_value) FILTER (metric_key = 'exact_match_stderr,none') AS exact_match_stderr,
       max(number_value) FILTER (metric_key = 'exact_match_stderr_clt,none') AS exact_match_stderr_clt,
       max(number_value) FILTER (metric_key = 'exact_match_stderr_clustered,none') AS exact_match_stderr_clustered,
       max(number_value) FILTER (metric_key = 'gpt_eval_score,none') AS gpt_eval_score
FROM tasks LEFT JOIN cells USING (source_file, task_name) GROUP BY ALL
"""

METRIC_SERIES = f"""
WITH {RESULT_CELLS_CTE}
SELECT source_file, task_name, tasks.model_name, score
FROM tasks LEFT JOIN scores USING (source_file, task_name) WHERE task_name IN ('open_qa', 'choice')
"""

LEADERBOARD = f"""
WITH {RESULT_CELLS_CTE},
errors AS (
    SELECT source_file, task_name, number_value AS stderr FROM cells WHERE metric_key = 'exact_match_stderr,none'
),
placed AS (
    SELECT *, (rank() OVER (PARTITION BY task_name ORDER BY score DESC))::INT AS place
    FROM scores LEFT JOIN errors USING (source_file, task_name) WHERE is_latest AND model_name IS NOT NULL
)
SELECT model_name, 100 * open_qa.score AS open_qa_pct, 100 * open_qa.stderr AS open_qa_stderr_pct,
       open_qa.place AS open_qa_place, choice.score AS choice_pct, choice.place AS choice_place
FROM (SELECT * FROM placed WHERE task_name = 'open_qa') open_qa
FULL JOIN (SELECT * FROM placed WHERE task_name = 'choice') choice USING (model_name)
"""

LEADERBOARD_JOB = f"""
WITH {RESULT_CELLS_CTE},
errors AS (SELECT source_file, task_name, metric_key AS error_key, number_value AS stderr FROM cells),
latest AS (
    SELECT task_name, metric_key, model_name, source_file, number_value AS score,
           count(*) OVER (PARTITION BY task_name, metric_key, model_name) AS runs,
           regexp_replace(metric_key, '(,[^,]*)?$', '_stderr\\1') AS error_key
    FROM cells
    WHERE number_value IS NOT NULL AND model_name IS NOT NULL AND NOT contains(metric_key, '_stderr')
    QUALIFY row_number() OVER (
        PARTITION BY task_name, metric_key, model_name ORDER BY split_part(source_file, '/', -1) DESC, source_file DESC
    ) = 1
)
SELECT task_name, metric_key, model_name, runs, source_file, score, stderr,
       (rank() OVER (PARTITION BY task_name, metric_key ORDER BY score DESC))::INT AS place
FROM latest LEFT JOIN errors USING (source_file, task_name, error_key)
"""
