"""DuckDB reference SQL for the end-to-end analyses."""

from halfstar.queries.shared_sql import (
    ERROR,
    tuning_curve_sql,
    explode_genres_sql,
    fitted,
    lambda_grid_sql,
    score_rows_sql,
    split,
)

_RATINGS_WITH_MOVIES = "(SELECT * FROM ratings LEFT JOIN movies USING (movie_id))"


def _split_ctes_sql(ratings: str, tiebreakers: str = "rating") -> str:
    """Build a WITH clause with two CTEs per split: `<name>`, and `<name>_genres` exploded by genre."""
    split_ctes = [
        f"{name} AS (SELECT * FROM labelled WHERE split_name = '{name}'), {name}_genres AS {explode_genres_sql(name)}"
        for name in ("train", "test", "validation")
    ]
    return f"WITH {split(ratings, tiebreakers)}, {', '.join(split_ctes)}"


def _tuned_model_sql(model: str, n_terms: int, lams: str) -> str:
    """Build a model's CTEs plus `<model>_best`, a single row with the best `lam, n_scored, rmse` on the test set."""
    cte_suffix = "_genres" if n_terms > 2 else ""
    return f"""
        {fitted(f"train{cte_suffix}", n_terms, lams, model)},
        {model}_best AS (
            SELECT max(lam) FILTER (is_best) AS lam, max(n_scored) AS n_scored, max(rmse) FILTER (is_best) AS rmse
            FROM ({tuning_curve_sql(score_rows_sql(f"test{cte_suffix}", n_terms, model), lams)}))"""


_VALIDATION_ERROR = f"SELECT {ERROR} FROM {score_rows_sql('validation_genres', 4, 'final')} WHERE lam = (SELECT lam FROM final_best)"


def leaderboard_sql(
    ratings: str, tiebreakers: str, baseline_split: str, final_lams: str
) -> str:
    """Build the query for the seven-row RMSE leaderboard. `ratings` must include `title` and `genres`."""
    return f"""
        {_split_ctes_sql(ratings, tiebreakers)}, {_tuned_model_sql("one", 1, lambda_grid_sql(0, 10))}, {_tuned_model_sql("two", 2, lambda_grid_sql(0, 10))},
        {_tuned_model_sql("three", 3, lambda_grid_sql(13, 16))}, {_tuned_model_sql("final", 4, final_lams)}
        SELECT 1 AS step, 'constant' AS method, CAST(NULL AS DOUBLE) AS lam, {ERROR}
        FROM (SELECT rating, (SELECT round_even(avg(rating) * 2, 0) / 2 FROM train) AS prediction FROM {baseline_split})
        UNION ALL SELECT 2, 'movie', 0, {ERROR} FROM {score_rows_sql("test", 1, "one")} WHERE lam = 0
        UNION ALL SELECT 3, 'shrunk movie', * FROM one_best
        UNION ALL SELECT 4, 'shrunk movie and user', * FROM two_best
        UNION ALL SELECT 5, 'shrunk movie, user and genre', * FROM three_best
        UNION ALL SELECT 6, 'shrunk movie, user and genre, with release year', * FROM final_best
        UNION ALL SELECT 7, 'final model on validation', (SELECT lam FROM final_best), * FROM ({_VALIDATION_ERROR})"""


PREDICTION_ERROR = f"""
{_split_ctes_sql(_RATINGS_WITH_MOVIES)}, {fitted("train", 2, lambda_grid_sql(3, 3))}
SELECT *, IF(n_scored = n_rows, rmse, NULL) AS strict_rmse
FROM (SELECT split_name, count(rating) AS n_rows, {ERROR}
      FROM (VALUES ('test'), ('validation')) t(split_name) LEFT JOIN {score_rows_sql("labelled", 2)} USING (split_name)
      GROUP BY split_name)"""

MODEL_LEADERBOARD = leaderboard_sql(
    _RATINGS_WITH_MOVIES, "rating", "test", lambda_grid_sql(11.5, 13.5)
)

TUNE_AND_VALIDATE_FINAL_MODEL = f"""
{_split_ctes_sql(_RATINGS_WITH_MOVIES)}, {_tuned_model_sql("final", 4, lambda_grid_sql(11.5, 13.5))}
SELECT lam, final_best.rmse AS test_rmse, (SELECT count(*) FROM validation_genres) AS n_rows,
       judged.n_scored, judged.rmse AS validation_rmse, judged.rmse < 0.8775 AS meets_target
FROM final_best, ({_VALIDATION_ERROR}) judged"""
