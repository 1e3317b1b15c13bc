"""Joint fitting of the four-effect model, iterating to the minimum of the penalised loss.

The loss is the squared error over genre rows plus lambda times the squared movie, user and genre
effects. With user effects fixed, the movie, genre and year effects are solved exactly and jointly,
because they are too collinear to fit sequentially: eliminating the movie effects leaves a sparse
system with one unknown per genre and per year. The user effects are then updated by conjugate
gradients, which also handles a user and movie tightly coupled by many duplicate ratings.
"""

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.models.genre_fit import FULL_LAMBDA, GenreFit
from halfstar.models.linear import solve_symmetric
from halfstar.operators.catalogue import (
    get_catalogue_join_keys,
    build_genre_catalogue,
    rated,
)
from halfstar.operators.joins import RepeatedLookups, lookup
from halfstar.sources.scratch import materialise_with_metrics, release

_log = logging.getLogger(__name__)

# A movie's genre and year terms, each with the number of the movie's genre rows it appears in.
_SHARED_TERMS = """
    concat(
        transform(array_distinct(genre_list), genre -> struct(
            concat('genre:', genre) AS name, array_size(filter(genre_list, other -> other = genre)) AS uses)),
        array(struct(concat('year:', coalesce(string(release_year), '')) AS name, weight AS uses)))
"""


@dataclass(frozen=True)
class PenalisedFit:
    """A model with its penalised `loss` and the `squared_error` component, over `n_rows` genre rows."""

    model: AdditiveModel
    n_rows: int
    squared_error: float
    loss: float


def compute_single_pass_loss(fit: GenreFit, lam: float = FULL_LAMBDA) -> PenalisedFit:
    """Compute the penalised loss of the single-pass fit."""
    model = fit.model(lam)
    penalised_effects = model.effect_rows().filter("term != 'year'").select("effect")
    n_rows, squared_error, squared_effects = (
        fit.errors("train")
        .filter(f"lam = {double(lam)}")
        .unionByName(penalised_effects, allowMissingColumns=True)
        .selectExpr(
            *[
                f"coalesce(sum({expr}), 0)"
                for expr in ("n_rows", "squared_error", "effect * effect")
            ]
        )
        .collect()[0]
    )
    return PenalisedFit(
        model, n_rows, squared_error, squared_error + lam * squared_effects
    )


class _CatalogueEffects(NamedTuple):
    """Movie, genre and year effect tables. `offsets` holds their sum averaged over each movie's genre rows."""

    movies: DataFrame
    genres: DataFrame
    years: DataFrame
    offsets: DataFrame
    squared_error: float
    penalty: float
    stored: tuple[DataFrame, ...]


def _solve_shared_effects(movie_sums: DataFrame, lam: float) -> DataFrame:
    """Solve for genre and year effects with movie effects eliminated, returning `name, n, target, effect`."""
    regularised_count = f"(weight * n + {double(lam)})"
    cooccurrences = """
        CASE WHEN a.name = b.name OR startswith(b.name, 'year:') THEN a.uses
             WHEN startswith(a.name, 'year:') THEN b.uses ELSE 0 END"""
    penalty = f"IF(name = other AND startswith(name, 'genre:'), {double(lam)}, 0)"
    # The outer product covers only each movie's short term list, and is aggregated before any shuffle.
    equations = (
        movie_sums.selectExpr("*", "explode(shared) AS a")
        .selectExpr("*", "explode(shared) AS b")
        .groupBy(*aliased_exprs(name="a.name", other="b.name"))
        .agg(
            *aliased_exprs(
                coefficient=f"sum(n * ({cooccurrences} - n * a.uses * b.uses / {regularised_count}))",
                n="sum(n * a.uses)",
                target=f"sum(a.uses * residual * {double(lam)} / {regularised_count})",
            )
        )
        .selectExpr(
            "name", "other", f"coefficient + {penalty} AS coefficient", "n", "target"
        )
    )
    return solve_symmetric(equations).selectExpr(
        "name", "n", "target", "solution AS effect"
    )


def _fit_catalogue_effects(
    residuals: DataFrame, entries: DataFrame, lam: float
) -> _CatalogueEffects:
    """Fit optimal movie, genre and year effects to `e`, the residual after the global mean and user effects."""
    movie_sums = residuals.groupBy("movie_id").agg(
        *aliased_exprs(n="count(*)", residual="sum(e)", squares="sum(e * e)")
    )
    regularised_count = f"(weight * n + {double(lam)})"
    movie_sums, baseline_metrics = materialise_with_metrics(
        movie_sums.join(entries, "movie_id"),
        "movie-sums",
        loss=f"sum(weight * squares - pow(weight * residual, 2) / {regularised_count})",
    )
    shared_effects, shared_metrics = materialise_with_metrics(
        _solve_shared_effects(movie_sums, lam),
        "shared-effects",
        loss_removed="sum(effect * target)",
        genre_squares="sum(IF(startswith(name, 'genre:'), effect * effect, 0))",
    )
    movie_terms = movie_sums.selectExpr(
        "movie_id", "weight", "n", "residual", "inline(shared)"
    )
    movies = (
        lookup(movie_terms, shared_effects.select("name", "effect"), "name")
        .groupBy("movie_id", "weight", "n", "residual")
        .agg(*aliased_exprs(shared_sum="sum(uses * effect)"))
        .selectExpr(
            "*", f"(weight * residual - n * shared_sum) / {regularised_count} AS effect"
        )
        .selectExpr(
            "movie_id",
            "weight * n AS n",
            "effect",
            "weight",
            "effect + shared_sum / weight AS offset",
        )
    )
    movies, movie_metrics = materialise_with_metrics(
        movies, "movie-effects", squares="sum(effect * effect)"
    )
    release(movie_sums)
    penalty = lam * (movie_metrics["squares"] + shared_metrics["genre_squares"])
    return _CatalogueEffects(
        movies=movies.select("movie_id", "n", "effect"),
        genres=shared_effects.filter("name LIKE 'genre:%'").selectExpr(
            "substring(name, 7) AS genre", "n", "effect"
        ),
        years=shared_effects.filter("name LIKE 'year:%'").selectExpr(
            "try_cast(substring(name, 6) AS INT) AS release_year", "n", "effect"
        ),
        offsets=movies.select("movie_id", "weight", "offset"),
        squared_error=baseline_metrics["loss"]
        - shared_metrics["loss_removed"]
        - penalty,
        penalty=penalty,
        stored=(movies, shared_effects),
    )


def _compute_user_gradients(
    df: DataFrame, trial: DataFrame, lam: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return the `trial` user effects with their negative `gradient`, plus metrics. `df` needs each movie's `offset`."""
    users = (
        df.groupBy("user_id")
        .agg(*aliased_exprs(unexplained="sum(weight * (e - offset))"))
        .join(trial.selectExpr("*", f"n + {double(lam)} AS mass"), "user_id")
        .selectExpr("*", "unexplained - mass * effect AS gradient")
        .selectExpr("*", "start_gradient - gradient AS change")
    )
    return materialise_with_metrics(
        users,
        "user-gradients",
        gap=f"sum(gradient * gradient) / {double(lam)}",
        penalty=f"{double(lam)} * sum(effect * effect)",
        level="sum(unexplained / mass) / sum(n / mass)",
        curvature="sum(direction * change)",
        start_size="sum(start_gradient * start_gradient / mass)",
        mixed_size="sum(start_gradient * change / mass)",
        change_size="sum(change * change / mass)",
    )


def _init_conjugate_gradient(users: DataFrame, effect: str) -> DataFrame:
    return users.selectExpr(
        "user_id", "n", f"{effect} AS effect", "0D AS direction", "0D AS start_gradient"
    )


def _step_conjugate_gradient(users: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Take one conjugate-gradient step. Each trial is a unit step along `direction` from the `start_gradient` point."""
    step_size, beta = 1.0, 0.0
    if metrics["curvature"] > 0:
        step_size = metrics["start_size"] / metrics["curvature"]
        beta = (
            1
            + (
                step_size**2 * metrics["change_size"]
                - 2 * step_size * metrics["mixed_size"]
            )
            / metrics["start_size"]
        )
    gradient = f"(gradient - {double(step_size - 1)} * change)"
    direction = f"({gradient} / mass + {double(beta)} * direction)"
    effect = f"effect + {double(step_size - 1)} * direction + {direction}"
    return users.select(
        "user_id",
        "n",
        *aliased_exprs(effect=effect, direction=direction, start_gradient=gradient),
    )


def build_rating_lookups(ratings: DataFrame) -> RepeatedLookups:
    """Build lookups over the rated rows so that the single-pass and joint fits share one shuffle by user."""
    return RepeatedLookups(
        rated(ratings).select("user_id", *get_catalogue_join_keys(ratings), "rating")
    )


def minimise_loss(
    ratings: DataFrame,
    movies: DataFrame,
    initial_fit: PenalisedFit,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    lookups: RepeatedLookups | None = None,
) -> PenalisedFit:
    """Refine `initial_fit` until the loss is provably within a relative `tolerance` of its minimum.

    After the catalogue effects are fitted, only user effects have a nonzero gradient. Its squared norm over lambda,
    the duality gap, bounds the remaining improvement. Raises RuntimeError if not converged after `max_passes`.
    Providing `lookups` from `build_rating_lookups` avoids a shuffle of the ratings.
    """
    if not initial_fit.n_rows:
        return initial_fit
    mu = initial_fit.model.mu
    lam = initial_fit.model.lam
    centred = f"rating - {double(mu)}"
    entries = build_genre_catalogue(movies).selectExpr(
        "movie_id", "weight", f"{_SHARED_TERMS} AS shared"
    )
    trial = _init_conjugate_gradient(initial_fit.model.effects["user"], "effect")
    prev_gradients = ()

    with (
        nullcontext(lookups) if lookups else build_rating_lookups(ratings)
    ) as rating_lookups:
        for iteration in range(max_passes):
            users = trial.select("user_id", "n", "effect")
            residuals = rating_lookups.join(users.drop("n"), "user_id").selectExpr(
                "movie_id", f"{centred} - effect AS e"
            )
            catalogue_fit = _fit_catalogue_effects(residuals, entries, lam)
            with_offsets = rating_lookups.join(
                catalogue_fit.offsets, "movie_id"
            ).selectExpr("*", f"{centred} AS e")
            gradients, metrics = _compute_user_gradients(with_offsets, trial, lam)
            loss, gap = (
                catalogue_fit.squared_error
                + catalogue_fit.penalty
                + metrics["penalty"],
                metrics["gap"],
            )
            _log.info("Loss %.8g is at most %.2g above its minimum", loss, gap)
            if gap <= tolerance * (loss - gap) + 1e-12:
                effects = {
                    "movie": catalogue_fit.movies,
                    "user": users,
                    "genre": catalogue_fit.genres,
                    "year": catalogue_fit.years,
                }
                joint_fit = PenalisedFit(
                    replace(initial_fit.model, effects=effects),
                    initial_fit.n_rows,
                    catalogue_fit.squared_error,
                    loss,
                )
                return min(joint_fit, initial_fit, key=lambda fit: fit.loss)
            release(*catalogue_fit.stored, *prev_gradients)
            prev_gradients = (gradients,)
            if iteration:
                trial = _step_conjugate_gradient(gradients, metrics)
            else:
                # Unpenalised year effects can absorb a constant offset, so recentring the user effects often suffices.
                trial = _init_conjugate_gradient(
                    gradients, f"(unexplained - n * {double(metrics['level'])}) / mass"
                )
    raise RuntimeError(f"The joint fit has not converged after {max_passes} passes.")
