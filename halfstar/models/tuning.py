"""Tuning of the regularisation parameter lambda. A sweep scans the ratings as many times as a single fit.

A *tuning curve* has one row per lambda: `lam, n_scored, rmse, is_best`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.numeric import root_mean_square, sum_squared_deviations
from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.models.fitting import (
    MovieSums,
    movie_sums,
    shrunk,
    with_movie_sums,
    with_user_sums,
)
from halfstar.models.genre_fit import fit_genre_grid
from halfstar.operators.joins import HotRatings
from halfstar.operators.totals import aggregate_ratings
from halfstar.sources.tables import create_small_df

SEARCH_NODES = 17
SEARCH_PRECISION = 1e-10

# Squared error of an `explode_lambda_candidates` row when the movie and user effects share its lambda.
_ERROR_SQL = f"(residual - {shrunk('user', 'lam')})"
SHARED_LAMBDA_SQUARED_ERROR = f"{_ERROR_SQL} * {_ERROR_SQL}"


def param_grid(start: float, stop: float, step: float = 0.25) -> tuple[float, ...]:
    """Return evenly spaced values from `start` to `stop`, inclusive."""
    return tuple(
        float(start + i * step)
        for i in range(math.floor((stop - start) / step + 1e-9) + 1)
    )


@dataclass(frozen=True)
class LambdaGrids:
    """Candidate lambdas for each model."""

    movie: Sequence[float] = param_grid(0, 10)
    movie_user: Sequence[float] = param_grid(0, 10)
    genre: Sequence[float] = param_grid(13, 16)
    full: Sequence[float] = param_grid(11.5, 13.5)


DEFAULT_GRIDS = LambdaGrids()


def tuning_curve(errors: DataFrame, **grid: Sequence[float]) -> DataFrame:
    """Aggregate `n_scored` and `squared_error` into an RMSE per `grid` point, keeping unscored points.

    The first point with the lowest RMSE is marked best, ignoring floating-point rounding differences.
    """
    if any(len(set(lams)) < len(lams) or min(lams) < 0 for lams in grid.values()):
        raise ValueError("Lambdas must be different from each other, and not negative.")
    param_names = list(grid)
    schema = ", ".join([*[f"{name} DOUBLE" for name in param_names], "on_grid BOOLEAN"])
    grid_df = create_small_df(
        errors.sparkSession,
        [(*point, True) for point in product(*grid.values())],
        schema,
    )
    agg_exprs = aliased_exprs(
        n_scored="coalesce(sum(n_scored), 0)",
        rmse=root_mean_square("sum(squared_error)", "sum(n_scored)"),
        on_grid="bool_or(on_grid)",
    )
    curve = (
        errors.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*param_names)
        .agg(*agg_exprs)
        .filter("on_grid")
    )
    point_sql = f"struct({', '.join(param_names)})"
    best_point_sql = f"min_by({point_sql}, struct(round(rmse, 13), {point_sql})) FILTER (WHERE rmse IS NOT NULL)"
    return (
        curve.selectExpr(
            "collect_list(struct(*)) AS points", f"{best_point_sql} AS best"
        )
        .selectExpr("inline(array_sort(points))", "best")
        .selectExpr(
            *param_names, "n_scored", "rmse", f"{point_sql} <=> best AS is_best"
        )
    )


def select_best_lambda(curve: DataFrame) -> DataFrame:
    """Return the curve's best `lam, n_scored, rmse` as one row, with nulls if nothing was scored."""
    return curve.selectExpr(
        "max(IF(is_best, lam, NULL)) AS lam",
        "max(n_scored) AS n_scored",
        "max(IF(is_best, rmse, NULL)) AS rmse",
    )


def explode_lambda_candidates(
    holdout_with_sums: DataFrame, lams: Sequence[float]
) -> DataFrame:
    """Explode ratings with movie and user sums into one row per `candidate`, the index of a `lam`.

    Adds that lambda's `user_sum` and the `residual` after its movie effect. The explode follows the
    last join, so the expanded rows are aggregated in the same stage and never shuffled.
    """
    return (
        holdout_with_sums.selectExpr(
            "*", "posexplode(user_sums) AS (candidate, user_sum)"
        )
        .selectExpr("*", f"get({array(map(double, lams))}, candidate) AS lam")
        .selectExpr("*", f"rating - mu - {shrunk('movie', 'lam')} AS residual")
    )


def compute_candidate_residuals(
    movie_stats: MovieSums,
    train: DataFrame,
    holdout: DataFrame,
    lams: Sequence[float],
    hot: HotRatings | None = None,
) -> DataFrame:
    """Apply `explode_lambda_candidates` to the holdout ratings whose movie and user occur in `train`."""
    hot = hot or HotRatings.among(train, holdout)
    train_rows, holdout_rows = (
        with_movie_sums(df, movie_stats.table, hot.movies) for df in (train, holdout)
    )
    return explode_lambda_candidates(
        with_user_sums(holdout_rows, train_rows, lams, "inner", hot.users), lams
    )


def compute_shared_lambda_errors(
    residuals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `lam, n_scored, squared_error` per candidate."""
    agg_exprs = aliased_exprs(
        lam="max(lam)",
        n_scored="count(*)",
        squared_error=f"sum({SHARED_LAMBDA_SQUARED_ERROR})",
    )
    return residuals.groupBy(*by, "candidate").agg(*agg_exprs)


def movie_errors(
    movie_stats: MovieSums, holdout: DataFrame, lams: Sequence[float]
) -> DataFrame:
    """Compute the movie model's `lam, n_scored, squared_error`, aggregating per movie before exploding lambdas."""
    candidates = (
        aggregate_ratings(holdout, ["movie_id"])
        .join(movie_stats.table, "movie_id")
        .selectExpr("*", f"explode({array(map(double, lams))}) AS lam")
        .selectExpr("*", f"mu + {shrunk('movie', 'lam')} AS prediction")
    )
    squared_error = sum_squared_deviations("prediction", total="total")
    return candidates.groupBy("lam").agg(
        *aliased_exprs(n_scored="sum(n)", squared_error=f"sum({squared_error})")
    )


def sweep_movie(
    movie_stats: MovieSums,
    holdout: DataFrame,
    lams: Sequence[float] = DEFAULT_GRIDS.movie,
) -> DataFrame:
    """Compute the tuning curve of the movie model."""
    return tuning_curve(movie_errors(movie_stats, holdout, lams), lam=lams)


def sweep_movie_user(
    movie_stats: MovieSums,
    train: DataFrame,
    holdout: DataFrame,
    lams: Sequence[float] = DEFAULT_GRIDS.movie_user,
    hot: HotRatings | None = None,
) -> DataFrame:
    """Compute the tuning curve of the movie and user model, given the `movie_sums` of `train`."""
    return tuning_curve(
        compute_shared_lambda_errors(
            compute_candidate_residuals(movie_stats, train, holdout, lams, hot)
        ),
        lam=lams,
    )


def sweep_separate_lambdas(
    train: DataFrame,
    holdout: DataFrame,
    movie_lams: Sequence[float],
    user_lams: Sequence[float],
) -> DataFrame:
    """Compute the tuning curve over every combination of `lam_movie` and `lam_user`.

    Users with the same rating count share a shrinkage factor, so rows are aggregated by count before
    exploding the user lambdas. The cost scales with one grid rather than the product of both.
    """
    residuals = compute_candidate_residuals(
        movie_sums(train), train, holdout, movie_lams
    )
    moments = residuals.groupBy("candidate", "user_n").agg(
        *aliased_exprs(
            lam="max(lam)",
            n_scored="count(*)",
            own="sum(residual * residual)",
            mixed="sum(residual * user_sum)",
            pull="sum(user_sum * user_sum)",
        )
    )
    errors = moments.selectExpr(
        "*", f"explode({array(map(double, user_lams))}) AS lam_user"
    ).selectExpr(
        "lam AS lam_movie",
        "lam_user",
        "n_scored",
        "own - 2 * mixed / (user_n + lam_user) + pull / pow(user_n + lam_user, 2) AS squared_error",
    )
    return tuning_curve(errors, lam_movie=movie_lams, lam_user=user_lams)


def sweep_genre_model(
    train: DataFrame,
    movies: DataFrame,
    holdout: DataFrame,
    lams: Sequence[float],
    with_year: bool = True,
) -> DataFrame:
    """Compute the tuning curve of the movie, user and genre model, with or without the release-year effect."""
    fit = fit_genre_grid(train, movies, lams, {"held": holdout})
    return tuning_curve(fit.errors("held", with_year=with_year), lam=lams)


def search_best_lambda(
    train: DataFrame,
    movies: DataFrame,
    holdout: DataFrame,
    low: float = 0.0,
    high: float = 30.0,
) -> DataFrame:
    """Return `lam, n_scored, rmse` for the four-effect model's best lambda in the interval `[low, high]`.

    The MSE is a rational function of lambda with all poles at or below -1, so it is very smooth in
    log(1 + lambda). One sweep over Chebyshev nodes is enough to interpolate it across the interval,
    including local minima. The trailing coefficients estimate the interpolation error; a second pass
    evaluates the RMSE at the minimum only if that error could affect the tenth decimal place.
    """
    log_low = math.log1p(low)
    log_high = math.log1p(high)
    nodes = np.expm1(
        log_low
        + (log_high - log_low)
        * (np.polynomial.chebyshev.chebpts2(SEARCH_NODES) + 1)
        / 2
    )
    curve = sweep_genre_model(train, movies, holdout, nodes.tolist()).collect()
    best_lam = low
    n_scored = curve[0].n_scored
    rmse = None
    if n_scored:
        log_lams, mse_values = zip(
            *[(math.log1p(row.lam), row.rmse**2) for row in curve], strict=True
        )
        interpolant = np.polynomial.Chebyshev.fit(
            log_lams, mse_values, SEARCH_NODES - 1
        )
        turning_points = np.clip(
            np.expm1(np.clip(interpolant.deriv().roots().real, log_low, log_high)),
            low,
            high,
        )
        best_lam = min(
            [low, high, *turning_points.tolist()],
            key=lambda lam: interpolant(math.log1p(lam)),
        )
        rmse = math.sqrt(max(interpolant(math.log1p(best_lam)), 0))
        if np.abs(interpolant.coef[-2:]).sum() > 2 * rmse * SEARCH_PRECISION:
            return sweep_genre_model(train, movies, holdout, [best_lam]).drop("is_best")
    return create_small_df(
        train.sparkSession,
        [(best_lam, n_scored, rmse)],
        "lam DOUBLE, n_scored BIGINT, rmse DOUBLE",
    )
