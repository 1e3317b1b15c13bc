"""Joint fitting of movie and user effects, iterating to the minimum of the penalised loss.

Given the movie effects, each user's effect has a closed form. Substituting it leaves a linear
system in the movie effects alone, solved here by preconditioned conjugate gradients. The solver is
matrix-free: each product joins per-movie values to the ratings, then aggregates by user and by movie.
"""

import logging
import math

from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import MOVIE_USER_LAMBDA
from halfstar.operators.joins import RepeatedLookups
from halfstar.operators.totals import aggregate_ratings, with_global_mean
from halfstar.sources.scratch import materialise_with_metrics, measured, release

_EQUATION_COLUMNS = ["movie_id", "movie_n", "diagonal", "row_sum"]
_CONVERGENCE_METRICS = {
    "size": "sum(residual * residual / diagonal)",
    "error_bound": "coalesce(max(abs(residual) / row_sum), 0)",
}

_log = logging.getLogger(__name__)


def _aggregate_by_user(
    pairs: RepeatedLookups, movie_values: DataFrame, **aggregates: str
) -> DataFrame:
    return (
        pairs.join(movie_values, "movie_id")
        .groupBy("user_id")
        .agg(*aliased_exprs(**aggregates))
    )


def _aggregate_by_movie(
    pairs: RepeatedLookups, user_values: DataFrame, **aggregates: str
) -> DataFrame:
    return (
        pairs.join(user_values, "user_id")
        .groupBy("movie_id")
        .agg(*aliased_exprs(**aggregates))
    )


def _solve_movie_effects(
    pairs: RepeatedLookups,
    equations: DataFrame,
    lam: str,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the `effect` that drives the `residual` of each movie's equation to zero."""
    initial_state = equations.selectExpr("*", "0D AS effect", "0D AS direction")
    state, convergence = materialise_with_metrics(
        initial_state, "joint", **_CONVERGENCE_METRICS
    )
    prev_state = state
    prev_norm_sq = math.inf
    steps = 0
    while convergence["error_bound"] > tolerance:
        if steps == max_steps:
            raise RuntimeError(
                f"The joint fit is only within {convergence['error_bound']:.2g} after {steps} steps."
            )
        norm_sq = convergence["size"]
        direction = (
            f"residual / diagonal + {double(norm_sq / prev_norm_sq)} * direction"
        )
        state = state.selectExpr(
            *_EQUATION_COLUMNS, "effect", "residual", f"{direction} AS direction"
        )
        pairs_with_sums = pairs.join_and_sum(
            state.select("movie_id", "direction"),
            "movie_id",
            taken="n * direction",
            user_n="n",
        )
        corrections = pairs_with_sums.groupBy("movie_id").agg(
            *aliased_exprs(returned=f"sum(n * (taken / (user_n + {lam})))")
        )
        with_product = state.join(corrections, "movie_id").selectExpr(
            *state.columns, f"(movie_n + {lam}) * direction - returned AS image"
        )
        with_product, metrics = materialise_with_metrics(
            with_product, "joint", curvature="sum(direction * image)"
        )
        release(prev_state)
        prev_state = with_product
        step_size = double(norm_sq / metrics["curvature"])
        state = with_product.selectExpr(
            *_EQUATION_COLUMNS,
            "direction",
            f"effect + {step_size} * direction AS effect",
            f"residual - {step_size} * image AS residual",
        )
        convergence = state.agg(*aliased_exprs(**_CONVERGENCE_METRICS)).collect()[0]
        prev_norm_sq = norm_sq
        steps = steps + 1
        _log.info(
            "Step %d: every effect is within %.2g", steps, convergence["error_bound"]
        )
    return state


def fit_joint_model(
    ratings: DataFrame,
    lam: float = MOVIE_USER_LAMBDA,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> AdditiveModel:
    """Fit the movie and user model until every effect is provably within `tolerance` of the optimum.

    The matrix has no positive off-diagonal entries, so the error is bounded by the largest ratio of an
    equation's `residual` to its `row_sum`. Raises RuntimeError if not converged after `max_steps`.
    """
    if lam <= 0:
        raise ValueError(
            "Without shrinkage the joint effects are not unique; lam must be positive."
        )
    totals = aggregate_ratings(ratings, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "n", "total"
    )
    totals, n_ratings, mu = with_global_mean(totals)
    penalty = double(lam)
    centred = f"(total - n * {double(mu)})"
    with RepeatedLookups(totals) as pairs:
        equations = _aggregate_by_movie(
            pairs,
            totals.groupBy("user_id").agg(
                *aliased_exprs(mass=f"sum(n) + {penalty}", pull=f"sum({centred})")
            ),
            movie_n="sum(n)",
            diagonal=f"{penalty} + sum(n * (1 - n / mass))",
            row_sum=f"{penalty} * (1 + sum(n / mass))",
            residual=f"sum({centred} - n * pull / mass)",
        )
        solution = _solve_movie_effects(pairs, equations, penalty, tolerance, max_steps)
        movies = solution.selectExpr("movie_id", "movie_n AS n", "effect")
        user_effect = f"sum({centred} - n * effect) / (sum(n) + {penalty})"
        users = measured(
            _aggregate_by_user(pairs, movies.drop("n"), n="sum(n)", effect=user_effect),
            "user-effects",
        )
    return AdditiveModel(mu, n_ratings, lam, {"movie": movies, "user": users})
