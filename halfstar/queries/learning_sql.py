"""DuckDB reference SQL for the collaborative filtering queries that don't depend on an iterative fit."""

from halfstar.queries.shared_sql import (
    TRAIN_CTE,
    fitted,
    lambda_grid_sql,
    score_rows_sql,
)

SIMILAR_MOVIES = f"""
WITH {TRAIN_CTE}, {fitted("train", 2, lambda_grid_sql(3, 3))},
residuals AS (SELECT user_id, movie_id, avg(rating - prediction) AS x FROM {score_rows_sql("train", 2)} GROUP BY ALL),
pairs AS (SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_users,
                 sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) * n_users / (n_users + 100) AS similarity
          FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
          GROUP BY a.movie_id, b.movie_id
          HAVING n_users >= 3 AND least(sum(a.x * a.x), sum(b.x * b.x)) > 1e-9 AND similarity > 1e-9)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS place,
       neighbour_id, n_users, similarity
FROM pairs QUALIFY place <= 20"""
