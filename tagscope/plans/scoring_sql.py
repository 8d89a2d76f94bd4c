"""Reference SQL for the queries in ``scoring``."""

from tagscope.plans.common_sql import SCORED_TAGS_CTE, utc_timestamp_sql

PREDICT_TAG_RATINGS = f"WITH {SCORED_TAGS_CTE} SELECT user_id, movie_id, tag, rating, prediction FROM scored_pairs"

PREDICT_RATING_FUNCTION = f"WITH {SCORED_TAGS_CTE} SELECT * FROM scored_tags"

PREDICT_RATING_BY_JOIN = PREDICT_RATING_FUNCTION

SCORED_PREVIEW = f"""
WITH {SCORED_TAGS_CTE}
SELECT (row_number() OVER (ORDER BY user_id, movie_id, tagged_at, rated_at, tag NULLS LAST, rating NULLS LAST))::INT
           AS row_no,
       user_id, movie_id, tagged_at, rated_at, tag, rating, prediction
FROM scored_pairs QUALIFY row_no <= 50
"""

MODEL_ERROR_BY_YEAR = f"""
WITH {SCORED_TAGS_CTE},
errors AS (
    SELECT strftime({utc_timestamp_sql("tagged_at")}, '%Y') AS tag_year, rating, (prediction - rating) ** 2 AS squared
    FROM scored_pairs WHERE squared IS NOT NULL
)
SELECT coalesce(tag_year, 'all') AS year_label, count(*) AS pairs,
       sqrt(coalesce(sum(squared), 0)) AS root_sum_squared_error, sqrt(avg(squared)) AS rmse,
       stddev_pop(rating) AS baseline_rmse
FROM errors GROUP BY ROLLUP (tag_year)
"""

PREDICTION_CALIBRATION = f"""
WITH {SCORED_TAGS_CTE}
SELECT floor(2 * prediction + 0.5)::INT AS half_stars, count(*) AS pairs, avg(prediction) AS avg_prediction,
       avg(rating) AS avg_rating, avg((rating >= 4)::INT) AS good_share
FROM scored_pairs WHERE tag IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""
