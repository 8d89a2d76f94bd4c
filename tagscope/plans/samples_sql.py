"""Reference SQL for the queries in ``samples``."""

from tagscope.plans.common_sql import ITEMS_CTE, GRADED_SAMPLES_CTE

EXACT_MATCH_SCORES = f"""
WITH {GRADED_SAMPLES_CTE}
SELECT model_name, run_stamp, count(*) AS samples, count(*) FILTER (ok) AS correct, avg(ok::INT) AS exact_match,
       stddev_samp(ok::INT) / sqrt(count(*)) AS stderr
FROM marked WHERE task_name = 'open_qa' GROUP BY ALL
"""

CHOICE_ACCURACY = f"""
WITH {GRADED_SAMPLES_CTE}
SELECT model_name, run_stamp, count(*) AS samples, count(*) FILTER (ok) AS correct,
       count(*) - count(*) FILTER (compared IN ('A', 'B', 'C', 'D')) AS not_a_letter, 100 * avg(ok::INT) AS accuracy
FROM marked WHERE task_name = 'choice' GROUP BY ALL
"""

CLUSTERED_STDERR = f"""
WITH {ITEMS_CTE}, {GRADED_SAMPLES_CTE},
residuals AS (
    SELECT *, ok::INT - avg(ok::INT) OVER (PARTITION BY model_name, run_stamp, task_name) AS residual
    FROM marked JOIN items USING (task_name, item_id)
),
images AS (
    SELECT model_name, run_stamp, task_name, image_id, count(*) AS n, count(*) FILTER (ok) AS hits,
           sum(residual) AS residual
    FROM residuals GROUP BY ALL
)
SELECT model_name, run_stamp, task_name, sum(n)::BIGINT AS samples, count(*) AS clusters,
       sum(hits) / samples AS accuracy, sqrt(accuracy * (1 - accuracy) / nullif(samples - 1, 0)) AS stderr,
       if(clusters > 1, sqrt(sum(residual ** 2)) / samples, NULL) AS clustered_stderr
FROM images GROUP BY model_name, run_stamp, task_name
"""

LENIENT_MATCH_SCORES = rf"""
WITH {GRADED_SAMPLES_CTE},
folded AS (
    SELECT *, regexp_extract_all(lower(prediction), '[\p{{L}}\p{{N}}]+') AS said,
           regexp_extract_all(lower(target_text), '[\p{{L}}\p{{N}}]+') AS wanted
    FROM marked
)
SELECT model_name, run_stamp, task_name, count(*) AS samples, count(*) FILTER (ok) AS strict_correct,
       count(*) FILTER (ok OR (said = wanted AND len(said) > 0)) AS lenient_correct,
       100 * (lenient_correct - strict_correct) / samples AS format_loss_pct
FROM folded GROUP BY model_name, run_stamp, task_name
"""

ACCURACY_BY_QUESTION_TYPE = f"""
WITH {GRADED_SAMPLES_CTE},
facets AS (
    SELECT model_name, ok, unnest(['structural', 'semantic', 'detailed', 'balanced']) AS facet,
           unnest([question_types.structural, question_types.semantic, question_types.detailed,
                   is_balanced::VARCHAR]) AS class
    FROM latest JOIN open_items USING (item_id) WHERE task_name = 'open_qa'
)
SELECT model_name, facet, coalesce(class, '(none)') AS facet_value, count(*) AS samples,
       count(*) FILTER (ok) AS correct, avg(ok::INT) AS exact_match
FROM facets GROUP BY ALL
"""

CHOICE_CONFUSION = f"""
WITH {GRADED_SAMPLES_CTE},
replies AS (
    SELECT model_name, target_text AS expected, if(compared IN ('A', 'B', 'C', 'D'), compared, 'other') AS reply,
           unnest(['A', 'B', 'C', 'D', 'other']) AS chosen
    FROM latest WHERE task_name = 'choice' AND target_text IN ('A', 'B', 'C', 'D')
)
SELECT model_name, expected, chosen, count(*) FILTER (reply = chosen) AS samples,
       avg((reply = chosen)::INT) AS row_share
FROM replies GROUP BY ALL
"""

EVAL_COVERAGE_AUDIT = f"""
WITH {ITEMS_CTE},
runs AS (
    SELECT model_name, run_stamp, task_name, count(DISTINCT item_id) AS logged_items, count(*) AS logged_rows,
           count(DISTINCT item_id) FILTER (image_id IS NULL) AS unknown_items,
           count(DISTINCT item_id) FILTER (image_id IS NOT NULL AND target_text IS DISTINCT FROM answer)
               AS stale_targets
    FROM eval_samples LEFT JOIN items USING (task_name, item_id) GROUP BY ALL
)
SELECT model_name, run_stamp, task_name, logged_items, logged_rows - logged_items AS repeated_rows,
       coalesce(size, 0) - logged_items + unknown_items AS missing_items, unknown_items, stale_targets,
       missing_items = 0 AS is_complete
FROM runs LEFT JOIN (SELECT task_name, count(*) AS size FROM items GROUP BY ALL) USING (task_name)
"""

MODEL_COMPARISON_JOB = f"""
WITH {GRADED_SAMPLES_CTE},
shared AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY task_name, item_id) = count(DISTINCT model_name) OVER (PARTITION BY task_name)
),
scores AS (
    SELECT model_name, task_name, run_stamp, count(*) AS items, count(*) FILTER (ok) AS correct,
           100 * avg(ok::INT) AS score_pct, 100 * stddev_samp(ok::INT) / sqrt(count(*)) AS stderr_pct
    FROM shared GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY task_name ORDER BY correct DESC))::INT AS place, place = 1 AS is_best
FROM scores
"""

PAIRED_MODEL_DIFFERENCE = f"""
WITH {GRADED_SAMPLES_CTE}
SELECT task_name, a.model_name AS model_a, b.model_name AS model_b, count(*) AS items,
       count(*) FILTER (a.ok AND b.ok) AS both_correct, count(*) FILTER (a.ok AND NOT b.ok) AS only_a,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b, avg(a.ok::INT - b.ok::INT) AS difference,
       stddev_samp(a.ok::INT - b.ok::INT) / sqrt(count(*)) AS stderr
FROM latest a JOIN latest b USING (task_name, item_id) WHERE a.model_name < b.model_name GROUP BY ALL
"""

RUN_REGRESSIONS = f"""
WITH {GRADED_SAMPLES_CTE},
aged AS (SELECT *, dense_rank() OVER (PARTITION BY model_name, task_name ORDER BY run_stamp DESC) AS age FROM marked)
SELECT model_name, task_name, item_id, if(earlier.ok, 'regressed', 'improved') AS outcome,
       earlier.prediction AS old_prediction, later.prediction AS new_prediction
FROM aged earlier JOIN aged later USING (model_name, task_name, item_id)
WHERE earlier.age = 2 AND later.age = 1 AND earlier.ok <> later.ok
"""

ITEM_DIFFICULTY = f"""
WITH {GRADED_SAMPLES_CTE},
solved AS (
    SELECT task_name, item_id, count(*) AS models, count(*) FILTER (ok) AS correct_models,
           avg(ok::INT) AS solved_share
    FROM latest GROUP BY ALL
),
wrong AS (
    SELECT task_name, item_id, compared, count(*) AS votes FROM latest WHERE NOT ok AND compared IS NOT NULL
    GROUP BY task_name, item_id, compared
    QUALIFY row_number() OVER (PARTITION BY task_name, item_id ORDER BY votes DESC, compared) = 1
)
SELECT solved.*, compared AS top_wrong_answer, coalesce(votes, 0) AS top_wrong_models
FROM solved LEFT JOIN wrong USING (task_name, item_id)
"""

SUBSET_VS_FULL_SCORES = f"""
WITH {ITEMS_CTE}, {GRADED_SAMPLES_CTE},
subset AS (
    SELECT task_name, item_id, true AS chosen FROM items
    QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY item_id) <= 300
),
scores AS (
    SELECT model_name, task_name, count(*) AS full_samples, 100 * count(*) FILTER (ok) / count(*) AS full_pct,
           count(chosen) AS subset_samples,
           100 * count(chosen) FILTER (ok) / nullif(count(chosen), 0) AS subset_pct
    FROM latest LEFT JOIN subset USING (task_name, item_id) WHERE task_name IN ('open_qa', 'choice') GROUP BY ALL
)
SELECT model_name, task_name, full_samples, full_pct,
       (rank() OVER (PARTITION BY task_name ORDER BY full_pct DESC))::INT AS full_place, subset_samples, subset_pct,
       if(subset_samples > 0, rank() OVER (PARTITION BY task_name ORDER BY subset_pct DESC NULLS LAST), NULL)::INT
           AS subset_place
FROM scores
"""
