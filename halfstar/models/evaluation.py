"""Evaluation metrics and error analysis for rating models."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.functions.numeric import root_mean_square, sum_squared_deviations
from halfstar.functions.sql import array, double, aliased_exprs, uniform
from halfstar.models.fitting import (
    MOVIE_USER_LAMBDA,
    global_mean,
    movie_sums,
    shrunk,
    user_effects,
    with_movie_sums,
)
from halfstar.models.genre_fit import FULL_LAMBDA, fit_genre_grid
from halfstar.models.tuning import (
    SHARED_LAMBDA_SQUARED_ERROR,
    compute_candidate_residuals,
)
from halfstar.operators.catalogue import rated
from halfstar.operators.profiles import compute_activity_level
from halfstar.sources.scratch import repartition_small_input

# A model's RMSE, in stars, must be below this threshold.
TARGET_RMSE = 0.8775

# A Poisson(1) count beyond this has a probability under 1e-14.
MAX_POISSON_COUNT = 16


def rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `n_scored`, `rmse` and `strict_rmse` from the `prediction` column of the rated rows.

    `rmse` ignores rows with a null prediction; `strict_rmse` is null if there are any such rows.
    """
    rmse_expr = "sqrt(avg(pow(rating - prediction, 2)))"
    metrics = aliased_exprs(
        n_rows="count(*)",
        n_scored="count(prediction)",
        rmse=rmse_expr,
        strict_rmse=f"IF(count(prediction) = count(*), {rmse_expr}, NULL)",
    )
    return rated(scored).groupBy(*by).agg(*metrics)


def with_rmse(errors: DataFrame) -> DataFrame:
    """Replace the `squared_error` column, a sum over `n_scored` rows, with `rmse`."""
    return errors.selectExpr(
        "* EXCEPT (squared_error)",
        f"{root_mean_square('squared_error', 'n_scored')} AS rmse",
    )


def baseline_error(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Evaluate a baseline that always predicts the training mean, rounded to the nearest half star.

    Returns `mu`, `prediction`, `n_scored` and `rmse`.
    """
    _, mu, prediction = global_mean(train).collect()[0]
    metrics = rmse(holdout.selectExpr("rating", f"{double(prediction)} AS prediction"))
    return metrics.selectExpr(
        f"{double(mu)} AS mu",
        f"{double(prediction)} AS prediction",
        "n_rows AS n_scored",
        "rmse",
    )


def error_by_support(
    train: DataFrame, holdout: DataFrame, lam: float = MOVIE_USER_LAMBDA
) -> DataFrame:
    """Compute the movie and user model's RMSE with and without shrinkage, grouped by training support.

    A row's `support` is its movie's or its user's training count, rounded down to a power of ten.
    """
    residuals = compute_candidate_residuals(
        movie_sums(train), train, holdout, sorted({0.0, lam})
    )
    support_buckets = array(
        f"struct('{side}' AS side, CAST(pow(10, floor(log10({side}_n))) AS BIGINT) AS support)"
        for side in ("movie", "user")
    )
    errors = residuals.selectExpr(
        "lam", f"{SHARED_LAMBDA_SQUARED_ERROR} AS squared", f"inline({support_buckets})"
    )
    return errors.groupBy("side", "support").agg(
        *aliased_exprs(
            n_scored="count_if(lam = 0)",
            plain_rmse="sqrt(avg(IF(lam = 0, squared, NULL)))",
            shrunk_rmse=f"sqrt(avg(IF(lam = {double(lam)}, squared, NULL)))",
        )
    )


def error_by_genre(
    train: DataFrame, movies: DataFrame, holdout: DataFrame, lam: float = FULL_LAMBDA
) -> DataFrame:
    """Compute `n_rows`, `n_scored` and `rmse` per `genre` for the four-effect model on the holdout set."""
    return with_rmse(
        fit_genre_grid(train, movies, [lam], {"held": holdout}).errors(
            "held", ["genre"]
        )
    )


def activity_effects(
    train: DataFrame, holdout: DataFrame, lam: float = MOVIE_USER_LAMBDA
) -> DataFrame:
    """Fit an extra effect per user `activity` level and report the holdout RMSE before and after adding it."""
    movie_stats = movie_sums(train)
    users = user_effects(with_movie_sums(train, movie_stats.table), lam).select(
        "*", compute_activity_level("n")
    )
    holdout_sums = (
        with_movie_sums(holdout, movie_stats.table)
        .selectExpr("user_id", f"rating - mu - {shrunk('movie', lam)} AS e")
        .groupBy("user_id")
        .agg(*aliased_exprs(m="count(*)", residual="sum(e)", squares="sum(e * e)"))
    )
    # After shrinkage, a user's remaining training residuals sum to exactly lam * effect.
    by_activity = (
        users.join(holdout_sums, "user_id", "left")
        .groupBy("activity")
        .agg(
            *aliased_exprs(
                n="sum(n)",
                effect=f"{double(lam)} * sum(effect) / (sum(n) + {double(lam)})",
                n_scored="coalesce(sum(m), 0)",
                residual="sum(residual - m * effect)",
                squares=f"sum({sum_squared_deviations('effect', n='m')})",
            )
        )
    )
    squared_error_after = sum_squared_deviations("effect", n="n_scored")
    return by_activity.selectExpr(
        "* EXCEPT (residual, squares)",
        f"{root_mean_square('squares', 'n_scored')} AS rmse_before",
        f"{root_mean_square(squared_error_after, 'n_scored')} AS rmse_after",
    )


def bootstrap_interval(
    scored: DataFrame, row_id: str, resamples: int = 400, seed: int = 1
) -> DataFrame:
    """Compute `n_scored`, `rmse` and its 95% bootstrap confidence interval (`lo`, `hi`).

    Uses the Poisson bootstrap (Chamandy et al., 2012): each row gets a Poisson(1) weight in each resample.
    The input is scanned once and partially aggregated per resample before the shuffle. Draws are derived
    from hashes of the unique `row_id`, so they are deterministic across runs and retries.
    """
    rows = (
        rated(scored)
        .filter("prediction IS NOT NULL")
        .selectExpr(row_id, "pow(rating - prediction, 2) AS square")
    )
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_COUNT)
    )
    when_clauses = " ".join(
        f"WHEN draw < {double(threshold)} THEN {count}"
        for count, threshold in enumerate(poisson_cdf)
    )
    # Resample 0 gives every row a weight of 1, which yields the point estimate.
    weighted = (
        repartition_small_input(rows, row_id)
        .selectExpr("*", f"explode(sequence(0, {resamples})) AS resample")
        .selectExpr("*", f"{uniform(seed, row_id, 'resample')} AS draw")
        .selectExpr(
            "*",
            f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE {MAX_POISSON_COUNT} END AS times",
        )
    )
    errors = weighted.groupBy("resample").agg(
        *aliased_exprs(
            n="sum(times)", rmse=root_mean_square("sum(times * square)", "sum(times)")
        )
    )
    return errors.selectExpr(
        "coalesce(max(IF(resample = 0, n, NULL)), 0) AS n_scored",
        "round(max(IF(resample = 0, rmse, NULL)), 10) AS rmse",
        "round(percentile(IF(resample > 0, rmse, NULL), 0.025), 10) AS lo",
        "round(percentile(IF(resample > 0, rmse, NULL), 0.975), 10) AS hi",
    )
