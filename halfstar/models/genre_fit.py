"""Fitting and scoring the models that add genre and release-year effects.

These models are defined on genre rows (one per rating and genre), which are never materialised.
Movie and user effects use weighted ratings instead. Training and holdout residuals are summed per
movie in the same pass, and only those sums are exploded into one cell per genre and year. The
genre and year effects and the holdout squared error are then computed from the cells.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from halfstar.functions.numeric import sum_squared_deviations
from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import (
    MAX_NARROW_LAMBDAS,
    MovieSums,
    movie_sums,
    shrunk,
    user_effects,
    with_movie_sums,
    with_user_sums,
)
from halfstar.models.user_buckets import UserBuckets
from halfstar.operators.catalogue import (
    get_catalogue_join_keys,
    build_genre_catalogue,
    rated,
)
from halfstar.operators.joins import HotKeys, HotRatings, RepeatedLookups, lookup
from halfstar.sources.scratch import is_small, materialise

# Default regularisation strength. It is larger than for unweighted ratings because counts are of genre rows.
FULL_LAMBDA = 13.0

# With more movies than this, keys rarely repeat within a task, so partial aggregation is ineffective.
MANY_MOVIES = 2_000_000


@dataclass(frozen=True)
class GenreFit:
    """The movie, user, genre and year model fitted for one or more lambdas."""

    movie: MovieSums
    user_effects: Callable[[float], DataFrame]
    cells: DataFrame

    def stored(self) -> "GenreFit":
        """Return a copy with `cells` materialised, to avoid recomputing them for each result."""
        return replace(self, cells=materialise(self.cells, "genre-cells"))

    def errors(
        self,
        split_name: str | None,
        by: Sequence[str] = ("lam",),
        with_year: bool = True,
    ) -> DataFrame:
        """Return `n_rows, n_scored, squared_error` over the genre rows of `train`, a holdout split, or all if None."""
        effect = "b_genre + b_year" if with_year else "b_genre"
        error_aggs = aliased_exprs(
            n_rows="coalesce(sum(n_rows), 0)",
            n_scored=f"coalesce(sum(IF({effect} IS NULL, 0, n)), 0)",
            squared_error=f"sum({sum_squared_deviations(effect)})",
        )
        cells = (
            self.cells.filter(self.cells["part"] == split_name)
            if split_name
            else self.cells
        )
        return cells.groupBy(*by).agg(*error_aggs)

    def model(self, lam: float, with_year: bool = True) -> AdditiveModel:
        """Return the model for one of the fitted lambdas."""
        cells = self.cells.filter(f"part = 'train' AND lam = {double(lam)}")
        effects = {
            "movie": self.movie.effects(lam),
            "user": self.user_effects(lam),
            "genre": cells.groupBy("genre").agg(
                *aliased_exprs(n="sum(n)", effect="max(b_genre)")
            ),
        }
        if with_year:
            effects["year"] = cells.groupBy("release_year").agg(
                *aliased_exprs(n="sum(n)", effect="max(b_year)")
            )
        return AdditiveModel(self.movie.mu, self.movie.n_ratings, lam, effects)


def _union_labelled_splits(
    splits: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    labelled = [
        rated(df).selectExpr(f"'{name}' AS part", "user_id", *keys, "rating")
        for name, df in splits.items()
    ]
    return reduce(DataFrame.union, labelled)


def _aggregate_residuals(
    df: DataFrame, by: Sequence[str], predictions: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, the scorable count `n`, and `per_lambda` residual sums and sums of squares by `part` and `by`."""
    residuals = [
        f"rating - ({prediction}) AS e{i}" for i, prediction in enumerate(predictions)
    ]
    per_lambda = array(
        f"struct({i} AS candidate, sum(e{i}) AS residual, sum(e{i} * e{i}) AS squares)"
        for i in range(len(residuals))
    )
    residual_aggs = aliased_exprs(
        n_rows="count(*)", n="count(e0)", per_lambda=per_lambda
    )
    return (
        df.selectExpr("part", *by, *residuals).groupBy("part", *by).agg(*residual_aggs)
    )


def _fit_genre_year_effects(
    residual_sums: DataFrame,
    lams: Sequence[float],
    b_movie: str = shrunk("movie", "lam"),
) -> DataFrame:
    """Subtract `b_movie` from the residual sums, regroup by genre and year, and fit both effects on `train`."""
    lam = f"get({array(map(double, lams))}, candidate)"
    exploded = (
        residual_sums.selectExpr("*", "explode(genre_list) AS genre")
        .selectExpr("*", "inline(per_lambda)")
        .selectExpr("*", f"{lam} AS lam")
    )
    cells = exploded.groupBy("candidate", "part", "genre", "release_year").agg(
        *aliased_exprs(
            n_rows="sum(n_rows)",
            n=f"sum(IF({b_movie} IS NULL, 0, n))",
            residual=f"sum(residual - n * {b_movie})",
            squares=f"sum({sum_squared_deviations(b_movie)})",
        )
    )

    def build_train_sum(expr: str, partition_key: str) -> str:
        return f"sum(IF(part = 'train', {expr}, NULL)) OVER (PARTITION BY candidate, {partition_key})"

    b_genre = f"{build_train_sum('residual', 'genre')} / ({build_train_sum('n', 'genre')} + {lam})"
    b_year = f"{build_train_sum('residual - n * b_genre', 'release_year')} / {build_train_sum('n', 'release_year')}"
    return (
        cells.repartition("candidate")
        .selectExpr("*", f"{b_genre} AS b_genre")
        .selectExpr("*", f"{b_year} AS b_year", f"{lam} AS lam")
    )


def _compute_catalogue_sums(
    train: DataFrame, movies: DataFrame, totals: DataFrame | None = None
) -> tuple[MovieSums, DataFrame]:
    """Return the movie sums over genre rows, and the catalogue joined to those sums."""
    catalogue = build_genre_catalogue(movies)
    movie_stats = movie_sums(train, catalogue, totals)
    return movie_stats, lookup(catalogue, movie_stats.table.drop("weight"), "movie_id")


def _join_movie_sums(
    train: DataFrame,
    movies: DataFrame,
    totals: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> tuple[MovieSums, DataFrame, DataFrame]:
    """Return the movie sums over genre rows, plus the catalogue and the training ratings each joined to them."""
    movie_stats, entries = _compute_catalogue_sums(train, movies, totals)
    # Editions of a movie may have different weights, so join their ratings to the catalogue entries.
    return (
        movie_stats,
        entries,
        with_movie_sums(
            train, entries if "edition" in entries.columns else movie_stats.table, hot
        ),
    )


def fit_genre_grid(
    train: DataFrame,
    movies: DataFrame,
    lams: Sequence[float],
    holdouts: Mapping[str, DataFrame],
    totals: DataFrame | None = None,
    hot: HotRatings | None = None,
    by_user: UserBuckets | None = None,
) -> GenreFit:
    """Fit every lambda and score the named `holdouts` in three passes, regardless of the number of lambdas.

    Providing per-movie training `totals` or the `hot` keys skips the passes that compute them.
    Providing `by_user`, the same splits bucketed by user with this catalogue, avoids all shuffles of the ratings.
    """
    hot = hot or HotRatings.among(train, *holdouts.values())
    movie_stats, entries, train_rows = _join_movie_sums(
        train, movies, totals, hot.movies
    )
    join_keys = get_catalogue_join_keys(movies)
    if by_user and by_user.describes(movies):
        # These rows already include genres, and every bucket would emit partial sums for most of the catalogue.
        group_by_movie = False
        rows = by_user.with_user_sums(
            ["train", *holdouts], lams, by_genre_rows=True
        ).selectExpr("*", "split_name AS part")
    else:
        group_by_movie = (
            len(lams) <= MAX_NARROW_LAMBDAS
            or is_small(movie_stats.table)
            or movie_stats.table.count() <= MANY_MOVIES
        )
        rows = _union_labelled_splits({"train": train, **holdouts}, join_keys)
        rows = rows if group_by_movie else lookup(rows, entries, join_keys, "inner")
        rows = with_user_sums(rows, train_rows, lams, "left", hot.users)
    user_baselines = [
        f"{double(movie_stats.mu)} + user_sums[{i}] / (user_n + {double(lam)})"
        for i, lam in enumerate(lams)
    ]
    if group_by_movie:
        cells = _fit_genre_year_effects(
            _aggregate_residuals(rows, join_keys, user_baselines).join(
                entries, join_keys
            ),
            lams,
        )
    else:
        # Wide per-movie sums gain little from map-side aggregation; genre and year have far lower cardinality.
        predictions = [
            f"{baseline} + {shrunk('movie', lam)}"
            for baseline, lam in zip(user_baselines, lams, strict=True)
        ]
        genre_rows = rows.selectExpr("*", "explode(genre_list) AS genre")
        residual_sums = _aggregate_residuals(
            genre_rows, ["genre", "release_year"], predictions
        )
        cells = _fit_genre_year_effects(
            residual_sums.selectExpr("* EXCEPT (genre)", "array(genre) AS genre_list"),
            lams,
            b_movie="0D",
        )
    return GenreFit(movie_stats, partial(user_effects, train_rows), cells)


def fit_genre_model(
    train: DataFrame,
    movies: DataFrame,
    lam: float = FULL_LAMBDA,
    lookups: RepeatedLookups | None = None,
) -> GenreFit:
    """Fit one lambda, materialising intermediate results so that reading the model does not recompute them.

    Providing `lookups` over the rated rows of `train`, partitioned by user, avoids both shuffles of the ratings.
    """
    join_keys = get_catalogue_join_keys(movies)
    if lookups:
        movie_stats, entries = _compute_catalogue_sums(train, movies)
        train_rows = lookups.join(
            entries if "edition" in join_keys else movie_stats.table, join_keys
        )
    else:
        movie_stats, entries, train_rows = _join_movie_sums(train, movies)
    users = materialise(user_effects(train_rows, lam), "user-effects")
    if lookups:
        rows = lookups.join(users.drop("n"), "user_id", "left").selectExpr(
            "*", "'train' AS part"
        )
    else:
        rows = lookup(
            _union_labelled_splits({"train": train}, join_keys), users, "user_id"
        )
    cells = _fit_genre_year_effects(
        _aggregate_residuals(
            rows, join_keys, [f"{double(movie_stats.mu)} + effect"]
        ).join(entries, join_keys),
        [lam],
    )
    return GenreFit(movie_stats, lambda _: users, cells).stored()


def fit_full_model(
    train: DataFrame,
    movies: DataFrame,
    lam: float = FULL_LAMBDA,
    with_year: bool = True,
) -> AdditiveModel:
    """Fit movie, user and genre effects regularised by `lam`, then an unregularised release-year effect."""
    return fit_genre_model(train, movies, lam).model(lam, with_year)
