"""Reference SQL for the queries in ``ratings``."""

from tagscope.plans.common_sql import (
    LABELLED_CTE,
    PAIRS_CTE,
    SCORED_TAGS_CTE,
    utc_timestamp_sql,
)

RATINGS_REPORT = f"""
WITH {SCORED_TAGS_CTE},
counting_stages AS (
    SELECT max(num_tasks) AS num_tasks FROM job_stages
    WHERE job_group = 'count_ratings_tags' GROUP BY app_id, stage_id
)
SELECT count(*) AS ratings_count,
       (SELECT count(*) FROM movie_tags) AS tags_count,
       (SELECT count(*) FROM counting_stages) AS stages,
       (SELECT coalesce(sum(num_tasks), 0)::BIGINT FROM counting_stages) AS tasks,
       count(DISTINCT movie_id) AS films_unique,
       count(DISTINCT user_id) AS users_unique,
       count(*) FILTER (rating >= 4) AS good_rating,
       (SELECT avg(tagged_at - rated_at) FROM scored_pairs) AS time_difference,
       (SELECT avg(mean) FROM (SELECT avg(rating) AS mean FROM movie_ratings GROUP BY user_id)) AS avg_rating,
       (SELECT sqrt(coalesce(sum((prediction - rating) ** 2), 0)) FROM scored_pairs WHERE tag <> '')
           AS root_sum_squared_error
FROM movie_ratings
"""

RATINGS_REPORT_JOB = RATINGS_REPORT

RATINGS_REPORT_LINES = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS line_no,
       unnest([
           'ratingsCount:' || ratings_count || ' tagsCount:' || tags_count,
           'filmsUnique:' || films_unique || ' usersUnique:' || users_unique,
           'goodRating:' || good_rating,
           'timeDifference:' || coalesce(time_difference::DECIMAL(38, 6)::VARCHAR, 'None'),
           'avgRating:' || coalesce(avg_rating::DECIMAL(38, 6)::VARCHAR, 'None')
       ]) AS line_text
FROM ({RATINGS_REPORT})
"""

ROW_COUNTS = f"SELECT ratings_count, tags_count FROM ({RATINGS_REPORT})"

DISTINCT_COUNTS = f"SELECT films_unique, users_unique FROM ({RATINGS_REPORT})"

GOOD_RATING_COUNT = f"SELECT good_rating FROM ({RATINGS_REPORT})"

AVG_TIME_DIFF = f"WITH {PAIRS_CTE} SELECT count(*) AS pairs, avg(lag_seconds) AS time_difference FROM pairs"

AVG_OF_USER_AVGS = f"SELECT avg_rating FROM ({RATINGS_REPORT})"

ROOT_SUM_SQUARED_ERROR = f"SELECT root_sum_squared_error FROM ({RATINGS_REPORT})"

RATINGS_REPORT_BY_MONTH = f"""
WITH monthly AS (SELECT *, strftime({utc_timestamp_sql("rated_at")}, '%Y-%m') AS rating_month FROM movie_ratings),
counts AS (
    SELECT rating_month, count(*) AS ratings_count, count(DISTINCT movie_id) AS films_unique,
           count(DISTINCT user_id) AS users_unique, count(*) FILTER (rating >= 4) AS good_rating
    FROM monthly GROUP BY ALL
),
means AS (
    SELECT rating_month, avg(mean) AS avg_rating
    FROM (SELECT rating_month, user_id, avg(rating) AS mean FROM monthly GROUP BY ALL) GROUP BY ALL
),
lags AS (
    SELECT rating_month, count(tagged_at) AS pairs, avg(tagged_at - rated_at) AS time_difference
    FROM monthly LEFT JOIN movie_tags USING (user_id, movie_id) GROUP BY ALL
)
SELECT * FROM counts JOIN means USING (rating_month) JOIN lags USING (rating_month)
"""

GOOD_RATINGS_EXTRACT = (
    "SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating >= 4"
)

USER_AVG_RATING = """
SELECT user_id, count(*) AS row_count, count(rating) AS ratings, avg(rating) AS avg_rating
FROM movie_ratings GROUP BY user_id
"""

RATING_TAG_LAG = f"""
WITH {PAIRS_CTE}
SELECT user_id, movie_id, tag, rating, rated_at, tagged_at, lag_seconds FROM pairs
"""

MOVIE_RATING_STATS = """
SELECT movie_id, count(rating) AS ratings, count(DISTINCT user_id) FILTER (rating IS NOT NULL) AS raters,
       count(*) FILTER (rating >= 4) AS good_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) / sqrt(count(rating)) AS stderr,
       count(tag) AS tag_count, count(DISTINCT tag) AS distinct_tags
FROM (SELECT * FROM movie_ratings UNION ALL BY NAME SELECT * FROM movie_tags)
GROUP BY movie_id
"""

TOP_MOVIES_BY_YEAR = f"""
SELECT rating_year, (row_number() OVER (PARTITION BY rating_year ORDER BY fans DESC, movie_id))::INT AS place,
       movie_id, fans
FROM (
    SELECT year({utc_timestamp_sql("rated_at")})::INT AS rating_year, movie_id, count(DISTINCT user_id) AS fans
    FROM movie_ratings WHERE rating >= 4 GROUP BY ALL
)
QUALIFY place <= 10
"""

TAG_LAG_DISTRIBUTION = f"""
WITH {PAIRS_CTE}
SELECT CASE sign(lag_seconds) WHEN -1 THEN 'before' WHEN 0 THEN 'same' ELSE 'after' END AS direction,
       CASE WHEN abs(lag_seconds) < 60 THEN 'minute'
            WHEN abs(lag_seconds) < 3600 THEN 'hour'
            WHEN abs(lag_seconds) < 86400 THEN 'day'
            WHEN abs(lag_seconds) < 30 * 86400 THEN 'month'
            WHEN abs(lag_seconds) < 365 * 86400 THEN 'year'
            ELSE 'longer' END AS band,
       count(*) AS pairs, count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM pairs) AS pair_share, avg(lag_seconds) AS avg_lag
FROM pairs GROUP BY direction, band
"""

TAG_RATING_STATS = f"""
WITH {LABELLED_CTE},
texts AS (SELECT *, trim(lower(tag), ' ') AS tag_text FROM labelled WHERE tag_text <> ''),
over_pairs AS (
    SELECT tag_text, count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
           avg((rating >= 4)::INT) AS good_share, avg(rating) AS avg_rating
    FROM texts GROUP BY ALL
),
over_users AS (
    SELECT tag_text, avg(mean) AS avg_user_rating
    FROM (SELECT tag_text, user_id, avg(rating) AS mean FROM texts GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM over_pairs JOIN over_users USING (tag_text)
"""

DATASET_QUALITY_REPORT = """
SELECT 'null_rating' AS check_name, count(*) AS checked, count(*) - count(rating) AS violations FROM movie_ratings
UNION ALL
SELECT 'off_scale_rating', count(*), count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
FROM movie_ratings
UNION ALL
SELECT 'repeated_rating_row', count(*), count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at))
FROM movie_ratings
UNION ALL
SELECT 'conflicting_ratings', count(*), count(*) FILTER (versions > 1)
FROM (SELECT count(DISTINCT (rating, rated_at)) AS versions FROM movie_ratings GROUP BY user_id, movie_id)
UNION ALL
SELECT 'few_movies', count(*), count(*) FILTER (movies < 20)
FROM (SELECT count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS movies FROM movie_ratings GROUP BY user_id)
UNION ALL
SELECT 'null_tag', count(*), count(*) - count(tag) FROM movie_tags
UNION ALL
SELECT 'repeated_tag_row', count(*), count(*) - count(DISTINCT (user_id, movie_id, tag, tagged_at)) FROM movie_tags
UNION ALL
SELECT 'tag_without_rating', (SELECT count(*) FROM movie_tags), count(*)
FROM movie_tags ANTI JOIN movie_ratings USING (user_id, movie_id)
"""

STAGE_TASK_COUNTS = """
WITH records AS (SELECT * REPLACE (coalesce(job_group, '') AS job_group) FROM job_stages),
counts AS (
    SELECT app_id, job_group, count(DISTINCT job_id) AS jobs, count(DISTINCT stage_id) AS stages
    FROM records GROUP BY ALL
),
sums AS (
    SELECT app_id, job_group, coalesce(sum(num_tasks), 0)::BIGINT AS tasks
    FROM (SELECT app_id, job_group, stage_id, max(num_tasks) AS num_tasks FROM records GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM counts JOIN sums USING (app_id, job_group)
"""
