"""DuckDB reference SQL for the individual analysis steps."""

from halfstar.queries import evaluating_sql, profiling_sql
from halfstar.queries.shared_sql import (
    ERROR,
    HOLDOUT_CTE,
    TRAIN_CTE,
    fitted,
    lambda_grid_sql,
    score_rows_sql,
)

_MODEL = f"WITH {TRAIN_CTE}, {HOLDOUT_CTE}, {fitted('train', 2, lambda_grid_sql(3, 3))}"

FILTER_SENTINEL = """
SELECT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre != '(no genres listed)'"""

REJECTED_ROWS = f"""
WITH {TRAIN_CTE}
SELECT message_id, user_id, movie_id, rating, rated_at FROM new_ratings
WHERE user_id NOT IN (SELECT user_id FROM train) OR movie_id NOT IN (SELECT movie_id FROM train)"""

GLOBAL_MEAN = "SELECT count(rating) AS n, avg(rating) AS mu, round_even(mu * 2, 0) / 2 AS prediction FROM ratings"

COUNT_BY = f"{profiling_sql.PROFILE_CTES} SELECT user_id, n FROM by_user"

ACTIVITY_PROFILE = f"""
{profiling_sql.PROFILE_CTES}
SELECT activity, count(*) AS n_users, avg(mean_rating) AS mean_rating, avg(se) AS se FROM by_user GROUP BY activity"""

FIXED_WIDTH_BINS = f"""
{profiling_sql.PROFILE_CTES}
SELECT *, CAST(ceil((n - 500) / 1000) AS BIGINT) AS bin, bin * 1e3 - 500 AS lo, bin * 1e3 + 500 AS hi FROM by_movie"""

EQUAL_WIDTH_BINS = (
    f"{profiling_sql.PROFILE_CTES} SELECT * FROM {profiling_sql.BINNED_GENRES}"
)

FILTER_RANGE = f"""
WITH weeks AS (SELECT *, CAST(rating_week - DATE '1970-01-01' AS DOUBLE) AS x FROM ({profiling_sql.WEEKLY_TREND})),
     years AS (SELECT *, release_year AS x FROM ({profiling_sql.RELEASE_TREND}) WHERE release_year IS NOT NULL)
SELECT 'week' AS axis, 'count' AS series, x, CAST(n AS DOUBLE) AS y FROM weeks WHERE n <= 150000
UNION ALL SELECT 'week', 'mean', x, mean_rating FROM weeks WHERE mean_rating BETWEEN 3 AND 4.25
UNION ALL SELECT 'release', 'log_count', x, log10(n) FROM years
UNION ALL SELECT 'release', 'mean', x, mean_rating FROM years WHERE mean_rating BETWEEN 3 AND 4.25"""

LOOKUP_EFFECTS = f"{_MODEL} SELECT message_id, b_movie, b_user FROM {score_rows_sql('new_ratings', 2)}"

DROP_UNSCORED = f"""
{_MODEL} SELECT message_id, rating, prediction FROM {score_rows_sql("new_ratings", 2)} WHERE prediction IS NOT NULL"""

RMSE = f"""
{_MODEL}
SELECT *, IF(n_scored = n_rows, rmse, NULL) AS strict_rmse
FROM (SELECT count(*) AS n_rows, {ERROR} FROM {score_rows_sql("held", 2)})"""

BEST_LAMBDA = f"""
SELECT max(lam) FILTER (is_best) AS lam, max(n_scored) AS n_scored, max(rmse) FILTER (is_best) AS rmse
FROM ({evaluating_sql.LAMBDA_SWEEP_MOVIE})"""
