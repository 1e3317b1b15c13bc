"""DuckDB reference SQL for the loading queries."""

from halfstar.queries.shared_sql import (
    RELEASE_YEAR,
    parse_movie_lines_sql,
    parse_rating_lines_sql,
)

_RATING_LINES = parse_rating_lines_sql("rating_lines")
_MOVIE_LINES = parse_movie_lines_sql("movie_lines")
_LATEST_ENTRIES = f"""(
    SELECT movie_id, title, genres FROM {_MOVIE_LINES} WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))"""

LOAD_RATING_LINES = f"SELECT user_id, movie_id, rating, rated_at FROM {_RATING_LINES} WHERE reason IS NULL"

QUARANTINE_RATING_LINES = f"""
SELECT line_id, file_name, line_text, reason FROM {_RATING_LINES} WHERE reason IS NOT NULL"""

LOAD_MOVIE_LINES = f"SELECT line_id, movie_id, title, genres FROM {_MOVIE_LINES}"

INGEST_TEXT_FILES = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, {RELEASE_YEAR} AS release_year
FROM ({LOAD_RATING_LINES}) LEFT JOIN {_LATEST_ENTRIES} USING (movie_id)"""

AUDIT_RATINGS = f"""
WITH known AS (SELECT * FROM ratings JOIN movies USING (movie_id)), everything AS (SELECT count(*) AS n FROM ratings)
SELECT fault, n_faulty, n AS n_rows FROM everything, LATERAL (VALUES
    ('null_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)),
    ('null_time', (SELECT count(*) FROM ratings WHERE rated_at IS NULL)),
    ('off_scale', (SELECT count(*) FROM ratings WHERE rating NOT IN (0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))),
    ('repeated_row', n - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))),
    ('repeated_pair', n - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings))),
    ('unknown_movie', n - (SELECT count(*) FROM known)),
    ('no_genre', (SELECT count(*) FROM known
                  WHERE genres IS NULL OR list_distinct(string_split(genres, '|')) = ['(no genres listed)'])),
    ('no_year', (SELECT count(*) FROM known WHERE {RELEASE_YEAR} IS NULL))) t(fault, n_faulty)"""

UPSERT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_new FROM ratings UNION ALL BY NAME SELECT *, true AS is_new FROM new_ratings)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, is_new DESC, message_id DESC, rating DESC) = 1"""

UPSERT_CATALOGUE = f"""
SELECT coalesce(m.movie_id, e.movie_id) AS movie_id,
       coalesce(e.title, m.title) AS title, coalesce(e.genres, m.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN e.movie_id IS NULL OR (m.title = e.title AND m.genres = e.genres) THEN 'kept'
            ELSE 'updated' END AS outcome
FROM movies m FULL JOIN {_LATEST_ENTRIES} e ON m.movie_id = e.movie_id"""

EXPORT_MOVIE_RESULTS = """
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, *
FROM (SELECT movie_id, title, genres, count(rating) AS n, avg(rating) AS mean_rating
      FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY ALL)"""
