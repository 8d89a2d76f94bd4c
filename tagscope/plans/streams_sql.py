"""Reference SQL for the queries in ``streams``, written as batch equivalents over the full tables."""

from tagscope.plans import scoring_sql, words_sql
from tagscope.plans.common_sql import (
    GRADED_SAMPLES_CTE,
    PAIRS_CTE,
    RESULT_CELLS_CTE,
    utc_timestamp_sql,
)

STREAM_RATINGS_REPORT = """
SELECT count(*) AS ratings_count, count(DISTINCT movie_id) AS films_unique, count(DISTINCT user_id) AS users_unique,
       count(*) FILTER (rating >= 4) AS good_rating,
       (SELECT avg(mean) FROM (SELECT avg(rating) AS mean FROM movie_ratings GROUP BY user_id)) AS avg_rating
FROM movie_ratings
"""

STREAM_DAILY_RATINGS = f"""
SELECT {utc_timestamp_sql("rated_at")}::DATE AS rating_date, count(*) AS ratings_count,
       count(*) FILTER (rating >= 4) AS good_rating, avg(rating) AS mean_rating
FROM movie_ratings GROUP BY ALL
"""

STREAM_CURRENT_RATINGS = """
SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC, rating DESC) AS rating,
       max(rated_at) AS rated_at, min(rated_at) AS first_rated_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""

STREAM_RATING_TAG_LAG = f"""
WITH {PAIRS_CTE}
SELECT user_id, count(*) AS pairs, count(*) FILTER (tagged_at < rated_at) AS tagged_first, avg(lag_seconds) AS avg_lag
FROM pairs GROUP BY user_id
"""

STREAM_TAG_SCORING = scoring_sql.PREDICT_RATING_FUNCTION

STREAM_WORD_COUNT = words_sql.WORD_COUNT

STREAM_EVAL_SCORES = f"""
WITH {GRADED_SAMPLES_CTE}
SELECT model_name, run_stamp, task_name, count(*) AS samples, count(*) FILTER (ok) AS correct,
       avg(ok::INT) AS accuracy, stddev_samp(ok::INT) / sqrt(count(*)) AS stderr
FROM marked GROUP BY ALL
"""

STREAM_LATEST_RESULTS = f"""
WITH {RESULT_CELLS_CTE}
SELECT model_name, task_name, count(*) AS runs, max(score) AS best_score,
       any_value(source_file) FILTER (is_latest) AS source_file, any_value(score) FILTER (is_latest) AS latest_score
FROM scores WHERE model_name IS NOT NULL GROUP BY ALL
"""
