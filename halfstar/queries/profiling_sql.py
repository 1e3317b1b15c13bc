"""DuckDB reference SQL for the profiling queries."""

from halfstar.queries.shared_sql import ACTIVITY, TRAIN_CTE, genre_rows

PROFILE_CTES = f"""
WITH {TRAIN_CTE},
     genre_rows AS {genre_rows("train")},
     by_movie AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY movie_id),
     by_user AS (
         SELECT user_id, n, {ACTIVITY} AS activity, mean_rating, sd / sqrt(nullif(activity, 0)) AS se
         FROM (SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
               FROM train GROUP BY user_id)),
     by_genre AS (
         SELECT genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
         FROM genre_rows GROUP BY genre),
     deviations AS (SELECT *, mean_rating - (SELECT avg(rating) FROM train) AS difference FROM by_genre)"""


def _histogram_sql(entity: str) -> str:
    bin_sql = "IF(w = 0, 0, CAST(ceil(log10({}) / w - 0.5 - 1e-9) AS INT))".format
    return f"""
        {PROFILE_CTES},
        extent AS (SELECT min(n) AS fewest, max(n) AS most, log10(max(n) / min(n)) / 29 AS w FROM by_{entity})
        SELECT CAST(bin AS INT) AS bin,
               IF(w = 0, fewest, pow(10, (bin - 0.5) * w)) AS lo, IF(w = 0, fewest, pow(10, (bin + 0.5) * w)) AS hi,
               (SELECT count(*) FROM by_{entity} WHERE {bin_sql("n")} = bin) AS n_{entity}s
        FROM (SELECT *, unnest(generate_series({bin_sql("fewest")}, {bin_sql("most")})) AS bin FROM extent)"""


def _mark_outliers_sql(relation: str, value_col: str) -> str:
    quartile_sql = f"quantile_cont({value_col}, {{}}) OVER (PARTITION BY bin)".format
    return f"""(
        SELECT *, CASE WHEN {value_col} < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                       WHEN {value_col} > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
        FROM (SELECT *, {quartile_sql(0.25)} AS q1, {quartile_sql(0.5)} AS median, {quartile_sql(0.75)} AS q3 FROM {relation}))"""


def _boxplot_stats_sql(value_col: str) -> str:
    return f"""
        min({value_col}) FILTER (side IS NULL) AS whisker_lo, q1, median, q3,
        max({value_col}) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers"""


_MOVIES_WITH_OUTLIER_FLAGS = _mark_outliers_sql(
    "(SELECT *, CAST(ceil((n - 500) / 1000) AS BIGINT) AS bin FROM by_movie)",
    "mean_rating",
)
BINNED_GENRES = """(
    SELECT genre, n, abs(difference) AS deviation,
           CAST(IF(span = 0, 1, greatest(1, ceil((n - fewest) * 6 / span))) AS INT) AS bin,
           fewest + (bin - 1) * span / 6 AS lo, fewest + bin * span / 6 AS hi
    FROM (SELECT *, min(n) OVER () AS fewest, max(n) OVER () - min(n) OVER () AS span FROM deviations))"""

RATINGS_SUMMARY = f"""
WITH {TRAIN_CTE}
SELECT count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mu, stddev_samp(rating) AS sd_rating
FROM train"""

MOVIE_PROFILE = f"{PROFILE_CTES} SELECT * FROM by_movie"

MOVIE_COUNT_HISTOGRAM = _histogram_sql("movie")

MOVIE_MEAN_BOXPLOT = f"""
{PROFILE_CTES} SELECT bin, count(*) AS n_movies, {_boxplot_stats_sql("mean_rating")} FROM {_MOVIES_WITH_OUTLIER_FLAGS} GROUP BY ALL"""

MOVIE_MEAN_OUTLIERS = f"""
{PROFILE_CTES}
SELECT movie_id, title, bin, n, mean_rating, side
FROM {_MOVIES_WITH_OUTLIER_FLAGS} LEFT JOIN movies USING (movie_id) WHERE side IS NOT NULL"""

USER_PROFILE = f"{PROFILE_CTES} SELECT * FROM by_user"

USER_ACTIVITY_QUANTILES = f"""
{PROFILE_CTES}
SELECT CAST(unnest([0, 0.25, 0.5, 0.75, 1]) AS DOUBLE) AS prob,
       unnest(quantile_cont(CAST(n AS DOUBLE), [0, 0.25, 0.5, 0.75, 1])) AS n_ratings
FROM by_user"""

USER_COUNT_HISTOGRAM = _histogram_sql("user")

USER_ACTIVITY_BANDS = f"""
{PROFILE_CTES}
SELECT *, mean_rating - 2 * se AS lo, mean_rating + 2 * se AS hi
FROM (SELECT activity, count(*) AS n_users, avg(mean_rating) AS mean_rating, avg(se) AS se
      FROM by_user WHERE activity <= 1000 GROUP BY activity)"""

POPULARITY_CORRELATIONS = PROFILE_CTES + " UNION ALL ".join(f"""
    SELECT '{entity}' AS side, count(*) AS n_points,
           IF(count(DISTINCT n) > 1 AND count(DISTINCT mean_rating) > 1, corr(mean_rating, log10(n)), NULL)
               AS correlation,
           IF(count(DISTINCT n) > 1, regr_slope(mean_rating, log10(n)), NULL) AS slope,
           IF(count(DISTINCT n) > 1, regr_intercept(mean_rating, log10(n)), NULL) AS intercept
    FROM by_{entity}""" for entity in ("movie", "user"))

VARIANCE_BY_FACTOR = PROFILE_CTES + " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, count(*) AS n_rows, count(DISTINCT [{key}]) AS n_groups,
           IF(count(DISTINCT rating) > 1, var_pop(group_mean) / var_pop(rating), NULL) AS explained
    FROM (SELECT {key}, rating, avg(rating) OVER (PARTITION BY {key}) AS group_mean FROM {relation})"""
    for factor, key, relation in [
        ("movie", "movie_id", "train"),
        ("user", "user_id", "train"),
        ("genre", "genre", "genre_rows"),
        ("year", "release_year", "genre_rows"),
        ("week", "rating_week", "genre_rows"),
    ]
)

GENRE_STATS = f"{PROFILE_CTES} SELECT *, CAST(row_number() OVER (ORDER BY n DESC, genre) AS INT) AS place FROM by_genre"

GENRE_TOP_AND_BOTTOM = f"""
WITH ranked AS ({GENRE_STATS})
(SELECT 'most' AS side, place, genre, n, mean_rating, se FROM ranked ORDER BY place LIMIT 5)
UNION ALL (SELECT 'least', place, genre, n, mean_rating, se FROM ranked ORDER BY place DESC LIMIT 5)"""

GENRE_DEVIATION_BANDS = f"""
{PROFILE_CTES}
SELECT genre, n, mean_rating, se, mean_rating - 2 * se AS lo, mean_rating + 2 * se AS hi,
       abs(difference) AS deviation, round_even(difference, 3) AS label,
       CAST(row_number() OVER (ORDER BY abs(difference), genre) AS INT) AS place
FROM deviations"""

GENRE_DEVIATION_BOXPLOT = f"""
{PROFILE_CTES}
SELECT bin, lo, hi, count(*) AS n_genres, {_boxplot_stats_sql("deviation")} FROM {_mark_outliers_sql(BINNED_GENRES, "deviation")} GROUP BY ALL"""

GENRE_CORRELATIONS = f"""
{PROFILE_CTES}, scores AS (SELECT user_id, genre, avg(rating) AS score FROM genre_rows GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_users,
       IF(count(*) >= 3 AND count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1, corr(a.score, b.score), NULL)
           AS correlation
FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY ALL"""

WEEKLY_TREND = f"""
{PROFILE_CTES}
SELECT rating_week, count(*) AS n, avg(rating) AS mean_rating FROM genre_rows WHERE rated_at IS NOT NULL GROUP BY ALL"""

RELEASE_TREND = f"""
{PROFILE_CTES} SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM genre_rows GROUP BY ALL"""
