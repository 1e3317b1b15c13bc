"""CTEs and expressions shared by the DuckDB reference queries."""

RELEASE_YEAR = """
    CASE WHEN regexp_full_match(trim(right(left(title, -1), 4), ' '), '[0-9]+')
         THEN CAST(trim(right(left(title, -1), 4), ' ') AS INT) END"""
RATING_WEEK = "DATE '1970-01-04' + CAST(7 * floor((rated_at - 3 * 86400) / (7 * 86400) + 0.5) AS INT)"
ACTIVITY = "CAST(round_even(n / 10, 0) * 10 AS BIGINT)"

# The fitting and scoring subqueries expect their inputs to be named `train` and `held`.
TRAIN_CTE = "train AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"
HOLDOUT_CTE = "held AS (SELECT * FROM new_ratings WHERE rating IS NOT NULL)"


def parse_integer_sql(field_expr: str) -> str:
    """Build an expression that parses a text field as a BIGINT, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field_expr}, ' *-?[0-9]+ *') THEN TRY_CAST(trim({field_expr}) AS BIGINT) END"


def parse_rating_lines_sql(lines: str) -> str:
    """Build a subquery that parses rating lines into four numeric fields, with a `reason` for invalid lines."""
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank' WHEN len(f) != 4 THEN 'field_count'
                       WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
                       WHEN rating IS NULL THEN 'rating' WHEN rated_at IS NULL THEN 'rated_at' END AS reason
        FROM (SELECT *, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS movie_id, {parse_integer_sql("f[4]")} AS rated_at,
                     CASE WHEN regexp_full_match(f[3], ' *-?[0-9]+([.][0-9]+)? *')
                          THEN CAST(trim(f[3]) AS DOUBLE) END AS rating
              FROM (SELECT *, string_split(line_text, '::') AS f FROM {lines})))"""


def parse_movie_lines_sql(lines: str) -> str:
    """Build a subquery that parses movie lines into `movie_id`, `title` and `genres`."""
    return f"""(
        SELECT *, {parse_integer_sql("f[1]")} AS movie_id, coalesce(f[2], '') AS title,
               coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM (SELECT *, string_split(line_text, '::') AS f FROM {lines}))"""


def explode_genres_sql(enriched_ratings: str) -> str:
    """Build a subquery with one row per rating and genre. The input must include `title` and `genres`."""
    return f"""(
        SELECT *, {RELEASE_YEAR} AS release_year, {RATING_WEEK} AS rating_week
        FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM {enriched_ratings})
        WHERE genre != '(no genres listed)')"""


def genre_rows(ratings: str) -> str:
    """Build a subquery that joins ratings to `movies` and explodes them by genre."""
    return explode_genres_sql(f"{ratings} JOIN movies USING (movie_id)")


def lambda_grid_sql(start: float, stop: float, step: float = 0.25) -> str:
    """Build a subquery of lambda values from `start` to `stop`, inclusive."""
    return f"(SELECT CAST({start} + i * {step} AS DOUBLE) AS lam FROM range({round((stop - start) / step) + 1}) t(i))"


def _stratified_sample_sql(
    relation: str, seed: int, holdout_divisor: int, tiebreakers: str
) -> str:
    return f"""(
        SELECT * EXCLUDE (cuts, lowest),
               row_number() OVER (PARTITION BY stratum
                                  ORDER BY md5(concat_ws(':', {seed}, user_id, movie_id, rated_at)), {tiebreakers})
                   <= ceil(count(*) OVER (PARTITION BY stratum) / {holdout_divisor}) AS held
        FROM (SELECT *, len(list_filter(list_distinct(cuts), lambda q: q > lowest AND q < rating)) AS stratum
              FROM {relation},
                   (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS cuts, min(rating) AS lowest FROM {relation})))"""


def split(ratings: str = "ratings", tiebreakers: str = "rating") -> str:
    """Build the data split CTEs, including `first_draw` and `labelled` (the ratings with their `split_name`)."""

    def known_keys_sql(sample_cte: str) -> str:
        return " AND ".join(
            f"{key} IN (SELECT {key} FROM {sample_cte} WHERE NOT held)"
            for key in ("user_id", "movie_id")
        )

    return f"""
        rated AS (SELECT * FROM {ratings} WHERE rating IS NOT NULL),
        first_draw AS MATERIALIZED {_stratified_sample_sql("rated", 1, 10, tiebreakers)},
        pool AS MATERIALIZED (
            SELECT * EXCLUDE (stratum, held) FROM first_draw WHERE NOT (held AND {known_keys_sql("first_draw")})),
        second_draw AS MATERIALIZED {_stratified_sample_sql("pool", 2, 5, tiebreakers)},
        labelled AS MATERIALIZED (
            SELECT * EXCLUDE (stratum, held), 'validation' AS split_name
            FROM first_draw WHERE held AND {known_keys_sql("first_draw")}
            UNION ALL
            SELECT * EXCLUDE (stratum, held),
                   CASE WHEN NOT held THEN 'train' WHEN {known_keys_sql("second_draw")} THEN 'test' ELSE 'discarded' END
            FROM second_draw)"""


TERM_KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genre": "genre",
    "year": "release_year",
}


def fitted(
    relation: str, n_terms: int, lams: str, model: str = "model", train: str = "train"
) -> str:
    """Build CTEs that fit the first `n_terms` terms. Each `<model>_<term>` has `lam`, the key, `n` and `effect`."""
    ctes = [
        f"{model}_base AS (SELECT lam, (SELECT avg(rating) FROM {train}) AS mu FROM {lams})"
    ]
    for n_prior_terms, (term, key) in enumerate(
        list(TERM_KEY_COLUMNS.items())[:n_terms]
    ):
        shrinkage = "0" if term == "year" else "lam"
        ctes.append(
            f"""
            {model}_{term} AS MATERIALIZED (
                SELECT lam, {key}, count(*) AS n, sum(rating - prediction) / (count(*) + {shrinkage}) AS effect
                FROM {score_rows_sql(relation, n_prior_terms, model)} GROUP BY lam, {key})"""
        )
    return ", ".join(ctes)


def score_rows_sql(relation: str, n_terms: int, model: str = "model") -> str:
    """Build a subquery that scores rows per lambda, adding effects `b_<term>`, counts `<term>_n` and `prediction`."""
    terms = list(TERM_KEY_COLUMNS.items())[:n_terms]
    columns = "".join(
        f", t_{term}.effect AS b_{term}, t_{term}.n AS {term}_n" for term, _ in terms
    )
    effects = "".join(f" + t_{term}.effect" for term, _ in terms)
    joins = "".join(
        f" LEFT JOIN {model}_{term} t_{term} ON t_{term}.lam = base.lam AND t_{term}.{key} IS NOT DISTINCT FROM r.{key}"
        for term, key in terms
    )
    return f"""(
        SELECT r.*, base.lam, mu{columns}, mu{effects} AS prediction
        FROM {relation} r JOIN {model}_base base ON true{joins})"""


ERROR = "count(prediction) AS n_scored, sqrt(avg(pow(rating - prediction, 2))) AS rmse"


def tuning_curve_sql(scored_rows: str, lams: str) -> str:
    """Build a query that computes the RMSE for each lambda and flags the lowest as `is_best`."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY round(rmse, 13), lam) = 1 AND rmse IS NOT NULL AS is_best
        FROM (SELECT lam, {ERROR} FROM {lams} LEFT JOIN {scored_rows} USING (lam) GROUP BY lam)"""
