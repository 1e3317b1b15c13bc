"""DuckDB reference SQL for the results of the streaming queries once all input has been processed."""

from halfstar.queries import learning_sql, profiling_sql
from halfstar.queries.shared_sql import (
    ERROR,
    HOLDOUT_CTE,
    TRAIN_CTE,
    fitted,
    genre_rows,
    lambda_grid_sql,
    parse_rating_lines_sql,
    score_rows_sql,
)

STREAM_INGEST_RATING_LINES = f"""
SELECT line_id, user_id, movie_id, rating, rated_at FROM {parse_rating_lines_sql("rating_lines")} WHERE reason IS NULL"""

STREAM_LATEST_RATINGS = f"""
WITH {HOLDOUT_CTE}
SELECT user_id, movie_id, rating, rated_at, message_id FROM held
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, message_id DESC) = 1"""

STREAM_WEEKLY_TREND = f"""
WITH {HOLDOUT_CTE}
SELECT rating_week, count(*) AS n, avg(rating) AS mean_rating
FROM {genre_rows("held")} WHERE rated_at IS NOT NULL GROUP BY rating_week"""

STREAM_GENRE_STATS = f"""
WITH {HOLDOUT_CTE}
SELECT genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
FROM {genre_rows("held")} GROUP BY genre"""

STREAM_USER_PROFILE = profiling_sql.USER_PROFILE

STREAM_MOVIE_EFFECTS = f"""
WITH {TRAIN_CTE}, {HOLDOUT_CTE}
SELECT movie_id, count(*) AS n, mu, sum(rating - mu) / (count(*) + 2) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM (SELECT * FROM train UNION ALL BY NAME SELECT * FROM held))
GROUP BY movie_id, mu"""

STREAM_ERROR_MONITOR = f"""
WITH {TRAIN_CTE}, {HOLDOUT_CTE}, {fitted("train", 2, lambda_grid_sql(3, 3))}
SELECT *, rmse < 0.8775 AS meets_target
FROM (SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day, count(*) AS n_rows, {ERROR}
      FROM {score_rows_sql("held", 2)} GROUP BY arrival_day)"""

STREAM_NEXT_MOVIES = f"""
WITH {TRAIN_CTE}, {HOLDOUT_CTE}, neighbours AS ({learning_sql.SIMILAR_MOVIES}),
latest AS (SELECT * FROM (SELECT * FROM train UNION ALL BY NAME SELECT * FROM held)
           WHERE user_id IN (SELECT user_id FROM held)
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                                      ORDER BY rated_at DESC NULLS LAST, message_id DESC NULLS LAST, rating DESC) = 1),
scores AS (SELECT user_id, neighbour_id AS movie_id, sum(similarity) AS score
           FROM latest JOIN neighbours USING (movie_id) WHERE rating >= 4 GROUP BY user_id, neighbour_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
       movie_id, score
FROM scores SEMI JOIN movies USING (movie_id) ANTI JOIN latest USING (user_id, movie_id) QUALIFY place <= 10"""
