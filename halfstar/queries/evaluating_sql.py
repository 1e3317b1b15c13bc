"""DuckDB reference SQL for the tuning and evaluation queries."""

from halfstar.queries.shared_sql import (
    ACTIVITY,
    ERROR,
    HOLDOUT_CTE,
    TRAIN_CTE,
    tuning_curve_sql,
    fitted,
    genre_rows,
    lambda_grid_sql,
    score_rows_sql,
)

_INPUT_CTES = (
    f"WITH {TRAIN_CTE}, {HOLDOUT_CTE}, genre_rows AS MATERIALIZED {genre_rows('train')}"
)
_KNOWN_USER_HOLDOUT = (
    "(SELECT * FROM held WHERE user_id IN (SELECT user_id FROM train))"
)


def _sweep(train_rows: str, holdout_rows: str, n_terms: int, lams: str) -> str:
    return f"{_INPUT_CTES}, {fitted(train_rows, n_terms, lams)} {tuning_curve_sql(score_rows_sql(holdout_rows, n_terms), lams)}"


def _trial_predictions_sql(fold_expr: str, train_condition: str, lams: str) -> str:
    """Build the `predictions` CTE, scoring each fold with a model trained on the folds matching `train_condition`."""
    return f"""
        WITH parts AS (SELECT *, {fold_expr} AS part FROM ratings WHERE rating IS NOT NULL AND part IS NOT NULL),
             train AS (SELECT *, avg(rating) OVER (PARTITION BY trial) AS mu
                       FROM parts JOIN (SELECT DISTINCT part AS trial FROM parts) ON {train_condition}),
             m AS (SELECT trial, lam, movie_id, any_value(mu) + sum(rating - mu) / (count(*) + lam) AS expected
                   FROM train, {lams} GROUP BY trial, lam, movie_id),
             u AS (SELECT trial, lam, user_id, sum(rating - expected) / (count(*) + lam) AS effect
                   FROM train JOIN m USING (trial, movie_id) GROUP BY trial, lam, user_id),
             predictions AS (SELECT trial, lam, rating, expected + effect AS prediction
                             FROM (SELECT *, part AS trial FROM parts)
                             JOIN m USING (trial, movie_id) JOIN u USING (trial, lam, user_id))"""


BASELINE_ERROR = f"""
{_INPUT_CTES}
SELECT mu, prediction, (SELECT count(*) FROM held) AS n_scored,
       (SELECT sqrt(avg(pow(rating - prediction, 2))) FROM held) AS rmse
FROM (SELECT avg(rating) AS mu, round_even(mu * 2, 0) / 2 AS prediction FROM train)"""

LAMBDA_SWEEP_MOVIE = _sweep("train", _KNOWN_USER_HOLDOUT, 1, lambda_grid_sql(0, 10))

LAMBDA_SWEEP_MOVIE_USER = _sweep("train", "held", 2, lambda_grid_sql(0, 10))

LAMBDA_SWEEP_GENRE = _sweep(
    "genre_rows", genre_rows("held"), 3, lambda_grid_sql(13, 16)
)

LAMBDA_SWEEP_FULL = _sweep(
    "genre_rows", genre_rows("held"), 4, lambda_grid_sql(11.5, 13.5)
)

TUNE_SEPARATE_LAMBDAS = f"""
{_INPUT_CTES}, {fitted("train", 1, lambda_grid_sql(0, 10, 1))},
user_grid AS (SELECT lam AS lam_user FROM {lambda_grid_sql(0, 10, 1)}),
u AS (SELECT lam, lam_user, user_id, sum(rating - prediction) / (count(*) + lam_user) AS effect
      FROM {score_rows_sql("train", 1)}, user_grid GROUP BY lam, lam_user, user_id),
predictions AS (SELECT lam, lam_user, rating, prediction + effect AS prediction
                FROM {score_rows_sql("held", 1)} JOIN u USING (lam, user_id))
SELECT *, row_number() OVER (ORDER BY round(rmse, 13), lam_movie, lam_user) = 1 AND rmse IS NOT NULL AS is_best
FROM (SELECT lam AS lam_movie, lam_user, {ERROR}
      FROM (SELECT * FROM {lambda_grid_sql(0, 10, 1)}, user_grid) LEFT JOIN predictions USING (lam, lam_user) GROUP BY ALL)"""

_FOLD = "CAST('0x' || left(md5(user_id || ':' || movie_id), 8) AS BIGINT) % 5"

CROSS_VALIDATE_LAMBDA = f"{_trial_predictions_sql(_FOLD, 'part != trial', lambda_grid_sql(0, 10))} {tuning_curve_sql('predictions', lambda_grid_sql(0, 10))}"

YEARLY_BACKTEST = f"""
{_trial_predictions_sql("CAST(year(make_timestamp(rated_at * 1000000)) AS INT)", "part < trial", lambda_grid_sql(3, 3))}
SELECT trial AS rating_year, n_train, n_rows, {ERROR}
FROM (SELECT trial, count(*) AS n_train FROM train GROUP BY trial)
JOIN (SELECT part AS trial, count(*) AS n_rows FROM parts GROUP BY part) USING (trial)
LEFT JOIN predictions USING (trial) GROUP BY ALL"""

ERROR_BY_SUPPORT = f"""
{_INPUT_CTES}, {fitted("train", 2, lambda_grid_sql(0, 3, 3))}
SELECT side, CAST(rpad('1', CAST(length(CAST(n AS VARCHAR)) AS INT), '0') AS BIGINT) AS support,
       count(*) FILTER (lam = 0) AS n_scored,
       sqrt(avg(pow(rating - prediction, 2)) FILTER (lam = 0)) AS plain_rmse,
       sqrt(avg(pow(rating - prediction, 2)) FILTER (lam = 3)) AS shrunk_rmse
FROM (SELECT *, unnest(['movie', 'user']) AS side, unnest([movie_n, user_n]) AS n
      FROM {score_rows_sql("held", 2)} WHERE prediction IS NOT NULL)
GROUP BY ALL"""

ERROR_BY_GENRE = f"""
{_INPUT_CTES}, {fitted("genre_rows", 4, lambda_grid_sql(13, 13))}
SELECT genre, count(*) AS n_rows, {ERROR} FROM {score_rows_sql(genre_rows("held"), 4)} GROUP BY genre"""

ACTIVITY_EFFECTS = f"""
{_INPUT_CTES}, {fitted("train", 2, lambda_grid_sql(3, 3))},
levels AS (SELECT user_id, {ACTIVITY} AS activity FROM model_user),
effects AS (SELECT activity, count(*) AS n, sum(rating - prediction) / (count(*) + 3) AS effect
            FROM {score_rows_sql("train", 2)} JOIN levels USING (user_id) GROUP BY activity)
SELECT activity, n, effect, count(prediction) AS n_scored, sqrt(avg(pow(rating - prediction, 2))) AS rmse_before,
       sqrt(avg(pow(rating - prediction - effect, 2))) AS rmse_after
FROM effects LEFT JOIN (SELECT * FROM {score_rows_sql("held", 2)} JOIN levels USING (user_id)) USING (activity)
GROUP BY activity, n, effect"""
