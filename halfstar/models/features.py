"""Ridge regression on movie and user features, with support for cold-start movies and users.

The regression fits the residuals of the movie and user model. The fewer ratings a movie has, the
more weight its genre and release-year priors get. Training uses leave-one-out features to avoid
target leakage: each rating is excluded from its own features, as it would be at prediction time,
so a user or movie with a single rating serves as a cold-start example.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.catalogue import genre_list, release_year
from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.fitting import (
    MOVIE_USER_LAMBDA,
    MovieSums,
    movie_sums,
    shrunk,
    with_movie_sums,
)
from halfstar.models.ridge import normal_equations, solve
from halfstar.models.storage import read_summary, write_model
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import HotKeys, lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialise, measured

PRIOR_LAMBDA = 5.0
SUMMARY_SCHEMA = "mu DOUBLE, weights ARRAY<DOUBLE>"

_B_MOVIE = shrunk("movie", MOVIE_USER_LAMBDA)
_B_USER = shrunk("user", MOVIE_USER_LAMBDA)
_MOVIE_SHRINKAGE = (
    f"{double(MOVIE_USER_LAMBDA)} / (movie_n + {double(MOVIE_USER_LAMBDA)})"
)

FEATURES = {
    "constant": "1D",
    "movie_effect": _B_MOVIE,
    "user_effect": _B_USER,
    "popularity": "log1p(movie_n)",
    "activity": "log1p(user_n)",
    "novelty": _MOVIE_SHRINKAGE,
    "genres": f"{_MOVIE_SHRINKAGE} * genre_prior",
    "release_year": f"{_MOVIE_SHRINKAGE} * year_prior",
}


def _join_histories(df: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Join the movie and user rating histories, filling missing values with zero."""
    joined = lookup(
        lookup(df, movies, "movie_id"), users, "user_id", hot=HotKeys(df, "user_id")
    )
    history_cols = [*movies.columns[1:], *users.columns[1:]]
    return joined.selectExpr(
        *df.columns, *[f"coalesce({name}, 0) AS {name}" for name in history_cols]
    )


@dataclass(frozen=True)
class FeatureModel:
    """One weight per entry of `FEATURES`, plus the movie and user histories used to compute the features."""

    mu: float
    weights: Sequence[float]
    movies: DataFrame
    users: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null `prediction` and an `is_cold` flag for unseen users or movies."""
        terms = [double(self.mu), _B_MOVIE, _B_USER]
        terms += [
            f"{double(weight)} * ({sql})"
            for weight, sql in zip(self.weights, FEATURES.values(), strict=True)
        ]
        return _join_histories(df, self.movies, self.users).selectExpr(
            *df.columns,
            "movie_n = 0 OR user_n = 0 AS is_cold",
            f"{' + '.join(terms)} AS prediction",
        )

    def save(self, path: str) -> "FeatureModel":
        """Write the model to `path` and return a copy backed by the saved tables."""
        tables = {"movies": self.movies, "users": self.users}
        saved_tables = write_model(
            path, tables, (self.mu, list(self.weights)), SUMMARY_SCHEMA
        )
        return FeatureModel(self.mu, self.weights, **saved_tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a model written by `save`."""
        mu, weights = read_summary(spark, path, SUMMARY_SCHEMA)
        return cls(
            mu,
            weights,
            spark.read.parquet(f"{path}/movies"),
            spark.read.parquet(f"{path}/users"),
        )


def _movie_histories(movie_stats: MovieSums, catalogue: DataFrame) -> DataFrame:
    """Return each movie's sums and priors: the mean effect of other movies in its genres and release year."""
    entries = catalogue.select(
        "movie_id",
        genre_list("genres").alias("names"),
        release_year("title").alias("year"),
    )
    peer_groups_expr = """
        concat(
            transform(array_distinct(coalesce(names, array())), name -> concat('genre:', name)),
            array(concat('year:', coalesce(string(year), ''))))"""
    memberships = entries.join(
        movie_stats.effects(MOVIE_USER_LAMBDA), "movie_id", "left"
    ).selectExpr("movie_id", "effect", f"explode({peer_groups_expr}) AS peers")
    peer_stats = memberships.groupBy("peers").agg(
        *aliased_exprs(peer_sum="coalesce(sum(effect), 0)", peer_n="count(effect)")
    )
    prior = f"(peer_sum - coalesce(effect, 0)) / (peer_n - int(effect IS NOT NULL) + {double(PRIOR_LAMBDA)})"
    prior_aggs = aliased_exprs(
        **{
            f"{kind}_prior": f"avg(IF(peers LIKE '{kind}:%', {prior}, NULL))"
            for kind in ("genre", "year")
        }
    )
    priors = (
        lookup(memberships, measured(peer_stats, "peer-effects"), "peers")
        .groupBy("movie_id")
        .agg(*prior_aggs)
    )
    return movie_stats.table.drop("mu", "weight").join(priors, "movie_id", "full")


def fit_feature_model(
    ratings: DataFrame, catalogue: DataFrame, penalty: float = 50.0
) -> FeatureModel:
    """Fit the weights by ridge regression. With no ratings, the model predicts the midpoint of the scale."""
    movie_stats = movie_sums(ratings)
    user_aggs = aliased_exprs(
        user_n="count(*)", user_sum=f"sum(rating - mu - {_B_MOVIE})"
    )
    user_stats = (
        with_movie_sums(ratings, movie_stats.table).groupBy("user_id").agg(*user_aggs)
    )
    movies, users = run_concurrently(
        ratings.sparkSession,
        lambda: materialise(
            _movie_histories(movie_stats, catalogue), "movie-histories"
        ),
        lambda: materialise(user_stats, "user-histories"),
    )
    if movie_stats.mu is None:
        return FeatureModel(2.5, [0.0] * len(FEATURES), movies, users)
    centred = rated(ratings).selectExpr(
        "user_id", "movie_id", f"rating - {double(movie_stats.mu)} AS centred"
    )
    leave_one_out = _join_histories(centred, movies, users).selectExpr(
        "centred",
        "genre_prior",
        "year_prior",
        "movie_n - 1 AS movie_n",
        "movie_sum - centred AS movie_sum",
        "user_n - 1 AS user_n",
        f"user_sum - (centred - {_B_MOVIE}) AS user_sum",
    )
    penalties = dict.fromkeys(FEATURES.values(), double(penalty))
    equations = normal_equations(
        leave_one_out, [], penalties, f"centred - {_B_MOVIE} - {_B_USER}"
    )
    weights = solve(np.array([equations.collect()[0].moments]), len(FEATURES))[0]
    return FeatureModel(movie_stats.mu, weights.tolist(), movies, users)
