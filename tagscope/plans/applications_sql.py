"""Reference SQL for the queries in ``applications``."""

_EVENTS_CTE = r"""trimmed AS (
    SELECT regexp_replace(split_part(file_path, '/', -1), '^events_[0-9]+_|\.inprogress$', '', 'g') AS app_id,
           trim(line_text, ' ' || chr(9) || chr(13)) AS line
    FROM event_log_lines
),
logged AS MATERIALIZED (
    SELECT app_id, if(starts_with(line, '{'), try_cast(line AS JSON), NULL) AS body,
           body ->> 'Event' AS kind, body IS NULL AND line <> '' AS is_damaged
    FROM trimmed
),
starts AS (
    SELECT app_id, coalesce(body ->> '$.Properties."spark.jobGroup.id"', '') AS job_group, body
    FROM logged WHERE kind = 'SparkListenerJobStart'
),
listed AS (SELECT DISTINCT app_id, job_group, unnest((body -> 'Stage IDs')::BIGINT[]) AS stage_id FROM starts)"""

EVENT_LOG_STAGE_COUNTS = f"""
WITH {_EVENTS_CTE},
infos AS (SELECT app_id, job_group, unnest(json_extract(body, '$."Stage Infos"[*]')) AS info FROM starts),
sizes AS (
    SELECT app_id, job_group, (info -> 'Stage ID')::BIGINT AS stage_id, max((info -> 'Number of Tasks')::BIGINT) AS size
    FROM infos GROUP BY ALL
),
stage_counts AS (
    SELECT app_id, job_group, count(*) AS stages, sum(size)::BIGINT AS tasks
    FROM listed LEFT JOIN sizes USING (app_id, job_group, stage_id) GROUP BY ALL
),
job_counts AS (SELECT app_id, job_group, count(DISTINCT body ->> 'Job ID') AS jobs FROM starts GROUP BY ALL)
SELECT app_id, coalesce(job_group, '') AS job_group, coalesce(jobs, 0) AS jobs, coalesce(stages, 0) AS stages,
       coalesce(tasks, 0) AS tasks, damaged_lines
FROM (SELECT app_id, count(*) FILTER (is_damaged) AS damaged_lines FROM logged GROUP BY app_id)
LEFT JOIN job_counts USING (app_id) LEFT JOIN stage_counts USING (app_id, job_group)
"""

EVENT_LOG_PROFILE_JOB = f"""
WITH {_EVENTS_CTE},
ends AS (
    SELECT DISTINCT app_id, (body -> 'Stage ID')::BIGINT AS stage_id, body ->> '$."Task Info"."Task ID"' AS task_id,
           (body -> '$."Task Info"."Launch Time"')::BIGINT AS launched,
           (body -> '$."Task Info"."Finish Time"')::BIGINT - launched AS duration,
           body ->> '$."Task End Reason".Reason' AS reason
    FROM logged WHERE kind = 'SparkListenerTaskEnd'
)
SELECT app_id, stage_id, count(task_id) AS attempts, coalesce(sum(duration), 0)::BIGINT AS total_ms,
       count(*) FILTER (reason <> 'Success') AS failed_attempts,
       coalesce(sum(duration) FILTER (reason <> 'Success'), 0)::BIGINT AS lost_ms,
       median(duration) FILTER (reason = 'Success') AS median_ms,
       max(duration) FILTER (reason = 'Success') AS slowest_ms
FROM ends FULL JOIN (SELECT DISTINCT app_id, stage_id FROM listed) USING (app_id, stage_id) GROUP BY app_id, stage_id
"""
