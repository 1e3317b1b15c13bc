"""DuckDB reference SQL for the modelling queries."""

from halfstar.queries.shared_sql import (
    HOLDOUT_CTE,
    TRAIN_CTE,
    TERM_KEY_COLUMNS,
    fitted,
    genre_rows,
    lambda_grid_sql,
    score_rows_sql,
)

_MOVIE_USER_MODEL = f"WITH {TRAIN_CTE}, {fitted('train', 2, lambda_grid_sql(3, 3))}"
_FULL_MODEL = f"WITH {TRAIN_CTE}, genre_rows AS {genre_rows('train')}, {fitted('genre_rows', 4, lambda_grid_sql(13, 13))}"


def _effect_rows_sql(n_terms: int) -> str:
    return " UNION ALL ".join(
        f"SELECT '{term}' AS term, coalesce(CAST({key} AS VARCHAR), 'none') AS term_key, n, effect FROM model_{term}"
        for term, key in list(TERM_KEY_COLUMNS.items())[:n_terms]
    )


MOVIE_EFFECTS = f"""
WITH {TRAIN_CTE}
SELECT movie_id, count(*) AS n, mu, avg(rating - mu) AS plain_effect, sum(rating - mu) / (count(*) + 2) AS shrunk_effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM train) GROUP BY movie_id, mu"""

MOVIE_USER_EFFECTS = f"""
{_MOVIE_USER_MODEL}
SELECT 'movie' AS term, movie_id AS term_id, n, mu, effect FROM model_movie JOIN model_base USING (lam)
UNION ALL SELECT 'user', user_id, n, mu, effect FROM model_user JOIN model_base USING (lam)"""

MOVIE_USER_GENRE_EFFECTS = f"{_FULL_MODEL} {_effect_rows_sql(3)}"

FIT_FULL_MODEL = f"{_FULL_MODEL} {_effect_rows_sql(4)} UNION ALL SELECT 'mean', 'all', count(*), avg(rating) FROM train"

PREDICT_RATINGS = f"""
{_FULL_MODEL}
SELECT message_id, genre, b_movie, b_user, b_genre, b_year, prediction FROM {score_rows_sql(genre_rows("new_ratings"), 4)}"""

REFRESH_MODEL = f"""
WITH {HOLDOUT_CTE},
     train AS (SELECT * FROM ratings WHERE rating IS NOT NULL UNION ALL BY NAME SELECT * FROM held),
     {fitted("train", 2, lambda_grid_sql(3, 3))}
SELECT 'movie' AS term, movie_id AS term_id, n, (SELECT count(*) FROM held WHERE movie_id = m.movie_id) AS n_new, effect
FROM model_movie m
UNION ALL SELECT 'user', user_id, n, (SELECT count(*) FROM held WHERE user_id = u.user_id), effect FROM model_user u"""

BEST_MOVIES_PER_GENRE = f"""
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INT) AS place,
       movie_id, title, n, score
FROM (SELECT *, mu + shrunk_effect AS score, unnest(list_distinct(string_split(genres, '|'))) AS genre
      FROM ({MOVIE_EFFECTS}) JOIN movies USING (movie_id))
WHERE genre != '(no genres listed)' QUALIFY place <= 10"""

RECOMMEND_UNSEEN_MOVIES = f"""
{_MOVIE_USER_MODEL},
ranked AS (SELECT movie_id, effect, row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS overall
           FROM model_movie SEMI JOIN movies USING (movie_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY overall) AS INT) AS place, movie_id,
       mu + ranked.effect + u.effect AS prediction
FROM model_user u JOIN model_base USING (lam) JOIN ranked ON overall <= u.n + 10
     ANTI JOIN train USING (user_id, movie_id)
QUALIFY place <= 10"""
