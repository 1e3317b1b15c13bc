"""Sequential fitting of movie effects and then user effects, without iteration.

An effect is the sum of the residuals from earlier terms, divided by (count + lambda). The
aggregations return the raw sums and counts so that one pass can serve any number of lambdas.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import round_to_multiple
from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.operators.catalogue import get_catalogue_join_keys, rated
from halfstar.operators.joins import HotKeys, lookup, lookup_wide_totals
from halfstar.operators.totals import merge_totals, aggregate_by_movie, with_global_mean

# Default regularisation strength for each model.
MOVIE_LAMBDA = 2.0
MOVIE_USER_LAMBDA = 3.0

STAR_STEP = 0.5

# With more lambdas than this, a user's partial aggregates are larger than the input ratings.
MAX_NARROW_LAMBDAS = 4


def shrunk(term: str, lam: float | str) -> str:
    """Build SQL for the regularised effect from columns `<term>_sum` and `<term>_n`. `lam` may be a column name."""
    return f"{term}_sum / ({term}_n + {lam if isinstance(lam, str) else double(lam)})"


@dataclass(frozen=True)
class MovieSums:
    """The global mean and a `table` of `movie_id, mu, movie_n, movie_sum` that aggregates rating - mu.

    The `weight` column is the number of times each rating is counted, or the maximum across the movie's editions.
    """

    mu: float | None
    n_ratings: int
    table: DataFrame

    def effects(self, lam: float) -> DataFrame:
        """Return `movie_id, n, effect` for the given lambda."""
        return self.table.selectExpr(
            "movie_id", "movie_n AS n", f"{shrunk('movie', lam)} AS effect"
        )


def movie_sums(
    train: DataFrame, weights: DataFrame | None = None, totals: DataFrame | None = None
) -> MovieSums:
    """Sum the mean-centred ratings per movie in one scan, which is skipped if `totals` is provided.

    If `weights` (a genre catalogue) is provided, the sums are over genre rows. The mean is always unweighted.
    """
    totals = aggregate_by_movie(train) if totals is None else totals
    if weights is None:
        totals = merge_totals(totals, ["movie_id"]).selectExpr(
            "movie_id", "n", "total", "n AS movie_n", "total AS movie_total"
        )
    else:
        joined = totals.join(weights, get_catalogue_join_keys(weights), "left")
        unweighted_aggs = aliased_exprs(n="sum(n)", total="sum(total)")
        weighted_aggs = aliased_exprs(
            weight="max(weight)",
            movie_n="sum(weight * n)",
            movie_total="sum(weight * total)",
        )
        totals = joined.groupBy("movie_id").agg(*unweighted_aggs, *weighted_aggs)
    materialised, n_ratings, mu = with_global_mean(totals)
    table = materialised.filter("movie_n > 0").selectExpr(
        "movie_id",
        f"{double(mu)} AS mu",
        "movie_n",
        f"movie_total - movie_n * {double(mu)} AS movie_sum",
        "1 AS weight" if weights is None else "weight",
    )
    return MovieSums(mu, n_ratings, table)


def with_movie_sums(
    ratings: DataFrame, movie_table: DataFrame, hot_movies: HotKeys | None = None
) -> DataFrame:
    """Inner-join ratings to their movie's sums. `weight` defaults to 1 if `movie_table` has no such column."""
    joined = lookup(
        rated(ratings),
        movie_table,
        get_catalogue_join_keys(movie_table),
        "inner",
        hot_movies,
    )
    return (
        joined
        if "weight" in movie_table.columns
        else joined.selectExpr("*", "1 AS weight")
    )


def user_effects(train_rows: DataFrame, lam: float) -> DataFrame:
    """Compute `user_id, n, effect` for one lambda from training ratings enriched by `with_movie_sums`."""
    effect = f"sum(weight * (rating - mu - {shrunk('movie', lam)})) / (sum(weight) + {double(lam)})"
    return train_rows.groupBy("user_id").agg(
        *aliased_exprs(n="sum(weight)", effect=effect)
    )


def user_terms(train_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select `keys` and the inputs to `user_sums` from training ratings enriched by `with_movie_sums`."""
    return train_rows.selectExpr(
        *keys,
        "weight",
        "weight * (rating - mu) AS centred",
        "weight * movie_sum AS movie_sum",
        "double(movie_n) AS movie_n",
    )


def user_sums(
    terms: DataFrame, keys: Sequence[str], lams: Sequence[float]
) -> DataFrame:
    """Aggregate by `keys` into `user_n` and `user_sums`, the residual sum after movie effects for each lambda."""
    residual_sums = array(f"sum(centred) - sum({shrunk('movie', lam)})" for lam in lams)
    return terms.groupBy(*keys).agg(
        *aliased_exprs(user_n="sum(weight)", user_sums=residual_sums)
    )


def with_user_sums(
    df: DataFrame,
    train_rows: DataFrame,
    lams: Sequence[float],
    how: str,
    hot_users: HotKeys,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row of `df` to its user's `user_sums`.

    `train_rows` comes from `with_movie_sums`. The `by` columns must be in both inputs and identify separate fits.
    """
    keys = [*by, "user_id"]
    terms = user_terms(train_rows, keys)
    aggregate_fn = partial(user_sums, keys=keys, lams=lams)
    if len(lams) > MAX_NARROW_LAMBDAS:
        return lookup_wide_totals(df, terms, aggregate_fn, keys, how, hot_users)
    return lookup(df, aggregate_fn(terms), keys, how, hot_users)


def global_mean(train: DataFrame) -> DataFrame:
    """Return one row with the rating count `n`, the mean `mu`, and `prediction` (`mu` to the nearest half star)."""
    global_stats = rated(train).selectExpr("count(*) AS n", "avg(rating) AS mu")
    return global_stats.withColumn(
        "prediction", round_to_multiple(F.col("mu"), STAR_STEP)
    )


def fit_movie_model(train: DataFrame, lam: float = MOVIE_LAMBDA) -> AdditiveModel:
    """Fit the global mean and movie effects. When `lam` is 0, each effect is the movie's mean deviation."""
    movie_stats = movie_sums(train)
    return AdditiveModel(
        movie_stats.mu, movie_stats.n_ratings, lam, {"movie": movie_stats.effects(lam)}
    )


def fit_movie_user_model(
    train: DataFrame, lam: float = MOVIE_USER_LAMBDA
) -> AdditiveModel:
    """Fit the global mean and movie effects, then fit user effects on the residuals."""
    movie_stats = movie_sums(train)
    users = user_effects(with_movie_sums(train, movie_stats.table), lam)
    return AdditiveModel(
        movie_stats.mu,
        movie_stats.n_ratings,
        lam,
        {"movie": movie_stats.effects(lam), "user": users},
    )
