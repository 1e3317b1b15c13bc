"""DuckDB reference SQL for the data preparation queries."""

from halfstar.queries.shared_sql import (
    HOLDOUT_CTE,
    TRAIN_CTE,
    RATING_WEEK,
    RELEASE_YEAR,
    genre_rows,
    split,
)

_RATING_COLUMNS = "user_id, movie_id, rating, rated_at"
_KNOWN_KEYS_CONDITION = "user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"

ENRICH_RATINGS = f"""
SELECT {_RATING_COLUMNS}, title, genres, {RELEASE_YEAR} AS release_year,
       make_timestamp(rated_at * 1000000) AS rated_time, {RATING_WEEK} AS rating_week
FROM ratings LEFT JOIN movies USING (movie_id)"""

MOVIE_RELEASE_YEARS = (
    f"SELECT movie_id, title, {RELEASE_YEAR} AS release_year FROM movies"
)

EXPLODE_GENRES = f"SELECT {_RATING_COLUMNS}, genre FROM {genre_rows('ratings')}"

PREVIEW_GENRE_ROWS = f"""
WITH {TRAIN_CTE}
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS LAST, rating, genre) AS INT) AS place,
       {_RATING_COLUMNS}, title, genre, release_year, rating_week
FROM {genre_rows("train")} QUALIFY place <= 5"""

KEEP_KNOWN_KEYS = f"WITH {TRAIN_CTE} SELECT message_id, {_RATING_COLUMNS} FROM new_ratings WHERE {_KNOWN_KEYS_CONDITION}"

RETURN_COLD_ROWS_TO_POOL = f"""
WITH {TRAIN_CTE}, {HOLDOUT_CTE}
SELECT {_RATING_COLUMNS}, 'pool' AS origin FROM train
UNION ALL SELECT {_RATING_COLUMNS}, 'returned' FROM held WHERE NOT ({_KNOWN_KEYS_CONDITION})"""

STRATIFIED_HOLDOUT = f"WITH {split()} SELECT {_RATING_COLUMNS}, CAST(stratum AS INT) AS stratum, held FROM first_draw"

SPLIT_TRAIN_TEST_VALIDATION = (
    f"WITH {split()} SELECT {_RATING_COLUMNS}, split_name FROM labelled"
)

BUILD_GENRE_TABLES = f"""
WITH {split()}
SELECT split_name, {_RATING_COLUMNS}, genre, release_year, rating_week
FROM {genre_rows("labelled")} WHERE split_name != 'discarded'"""

SPLIT_BALANCE = f"""
WITH {split()}, train AS (SELECT * FROM labelled WHERE split_name = 'train')
SELECT split_name, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, count(*) FILTER (NOT ({_KNOWN_KEYS_CONDITION})) AS n_unseen
FROM labelled GROUP BY split_name"""
