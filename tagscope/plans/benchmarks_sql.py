"""Reference SQL for the queries in ``benchmarks``."""

from tagscope.plans.common_sql import ITEMS_CTE, GRADED_SAMPLES_CTE

_ANSWERS_CTE = f"""{ITEMS_CTE},
images AS (
    SELECT image_id, regexp_extract_all(hex(image_bytes), '..') AS octets,
           coalesce(list_sum(list_transform(octets, lambda octet: ('0x' || octet)::INT)), 0) AS byte_sum
    FROM item_images WHERE image_bytes IS NOT NULL
),
requests AS (
    SELECT *, unnest(['model_a', 'model_b']) AS model_name, unnest([1, 2]) AS divisor
    FROM items LEFT JOIN images USING (image_id)
),
answers AS (
    SELECT model_name, task_name, item_id, answer, byte_sum // divisor + length(question) AS checksum,
           CASE WHEN task_name = 'open_qa' THEN ['да', 'нет'][1 + (checksum % 2)::INT]
                WHEN len(choices) > 0 THEN chr(65 + (checksum % len(choices))::INT) END AS prediction
    FROM requests
)"""

BENCHMARK_ITEMS_VALIDATION = f"""
WITH {ITEMS_CTE},
facts AS (
    SELECT *, task_name = 'choice' AS is_choice, coalesce(len(choices), 0) AS entries,
           coalesce(trim(answer, ' '), '') = '' AS lacks_answer
    FROM items LEFT JOIN item_images USING (image_id)
),
problems AS (
    SELECT task_name, item_id, unnest([
        if(coalesce(trim(question, ' '), '') = '', 'no_question', NULL),
        if(lacks_answer, 'no_answer', NULL),
        if(coalesce(octet_length(image_bytes), 0) = 0, 'no_image', NULL),
        if(is_choice AND entries NOT BETWEEN 2 AND 4, 'option_count', NULL),
        if(list_count(choices) < entries, 'null_option', NULL),
        if(list_unique(choices) < list_count(choices), 'repeated_option', NULL),
        if(is_choice AND NOT lacks_answer
           AND NOT (length(answer) = 1 AND contains(left('ABCDEFGHIJKLMNOPQRSTUVWXYZ', entries), answer)),
           'bad_letter', NULL)
    ]) AS problem
    FROM facts
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

EVAL_SUBSET_FIRST = f"""
WITH {ITEMS_CTE}
SELECT task_name, item_id, (row_number() OVER (PARTITION BY task_name ORDER BY item_id))::INT AS item_no,
       image_id, task_name = 'open_qa' AND item_no <= 8 AS in_smoke_run
FROM items QUALIFY item_no <= 300
"""

BATCH_INFERENCE = f"WITH {_ANSWERS_CTE} SELECT model_name, task_name, item_id, prediction FROM answers"

MODEL_EVAL_JOB = f"""
WITH {_ANSWERS_CTE}
SELECT model_name, task_name, count(*) AS items, sum(hit)::BIGINT AS correct,
       avg(hit) * if(task_name = 'choice', 100, 1) AS score,
       if(task_name = 'choice', NULL, stddev_samp(hit) / sqrt(count(*))) AS stderr
FROM (SELECT *, coalesce(prediction = answer, false)::INT AS hit FROM answers)
GROUP BY model_name, task_name
"""

EVAL_RESUME_JOB = f"""
WITH {_ANSWERS_CTE}, {GRADED_SAMPLES_CTE},
stand_in AS (SELECT task_name, item_id, prediction AS reply FROM answers WHERE model_name = 'model_a')
SELECT model_name, task_name, item_id, run_stamp, if(ok IS NULL, reply, prediction) AS prediction,
       if(ok IS NULL, 'resumed', 'logged') AS origin
FROM (SELECT DISTINCT model_name, task_name, run_stamp FROM latest)
JOIN stand_in USING (task_name)
LEFT JOIN latest USING (model_name, task_name, run_stamp, item_id)
"""

EVAL_LOGS_JOB = f"""
WITH {GRADED_SAMPLES_CTE}
SELECT model_name, run_stamp, task_name, count(*) AS samples, count(*) - count(prediction) AS null_predictions,
       if(task_name = 'choice', 'gpt_eval_score,none', 'exact_match,none') AS metric_key,
       avg(ok::INT) * if(task_name = 'choice', 100, 1) AS score,
       if(task_name = 'choice', NULL, stddev_samp(ok::INT) / sqrt(count(*))) AS stderr
FROM marked GROUP BY model_name, run_stamp, task_name
"""
