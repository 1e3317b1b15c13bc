"""Tune the models on the test split and evaluate the final model on the validation split."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from halfstar.functions.numeric import sum_squared_deviations
from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.evaluation import TARGET_RMSE, rmse, with_rmse
from halfstar.models.fitting import (
    STAR_STEP,
    MovieSums,
    fit_movie_user_model,
    movie_sums,
    shrunk,
)
from halfstar.models.genre_fit import GenreFit, fit_genre_grid
from halfstar.models.tuning import (
    DEFAULT_GRIDS,
    LambdaGrids,
    select_best_lambda,
    compute_candidate_residuals,
    movie_errors,
    explode_lambda_candidates,
    compute_shared_lambda_errors,
    tuning_curve,
)
from halfstar.operators.joins import HotRatings
from halfstar.operators.totals import aggregate_ratings, aggregate_by_movie
from halfstar.plans.datasets import USED_SETS, Splits
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import create_small_df

LEADERBOARD_SCHEMA = "step INT, method STRING, lam DOUBLE, n_scored BIGINT, rmse DOUBLE"
CURVE_SCHEMA = "lam DOUBLE, n_scored BIGINT, rmse DOUBLE, is_best BOOLEAN"
METHODS = (
    "constant",
    "movie",
    "shrunk movie",
    "shrunk movie and user",
    "shrunk movie, user and genre",
    "shrunk movie, user and genre, with release year",
    "final model on validation",
)


def _write_tuning_curve(curve: DataFrame, path: str) -> Row:
    """Write a tuning curve and return its best `lam, n_scored, rmse`."""
    return select_best_lambda(write_results(curve, path)).collect()[0]


def _get_holdout_splits(splits: Splits) -> dict[str, DataFrame]:
    return {name: splits[name] for name in ("test", "validation")}


def compute_split_residuals(
    splits: Splits,
    split_names: Sequence[str],
    lams: Sequence[float],
    movie_stats: MovieSums,
    hot: HotRatings | None = None,
) -> DataFrame:
    """Compute candidate residuals for the named splits, given the `movie_sums` of the training split."""
    if splits.by_user:
        return explode_lambda_candidates(
            splits.by_user.with_user_sums(split_names, lams).filter("movie_n > 0"), lams
        )
    return compute_candidate_residuals(
        movie_stats, splits["train"], splits.labelled(*split_names), lams, hot
    )


def compute_validation_error(fit: GenreFit, lam: float | None) -> DataFrame:
    """Return one row of `n_rows, n_scored, rmse` for the four-effect model at `lam` on the validation genre rows."""
    errors = fit.errors("validation").selectExpr(
        "coalesce(max(n_rows), 0) AS n_rows",
        f"coalesce(max(IF(lam = {double(lam)}, n_scored, NULL)), 0) AS n_scored",
        f"max(IF(lam = {double(lam)}, squared_error, NULL)) AS squared_error",
    )
    return with_rmse(errors)


class _TuningResult(NamedTuple):
    """Fitted components and the `best` test `lam, n_scored, rmse` of each model except the constant baseline."""

    movie: MovieSums
    genre_fit: GenreFit
    hot: HotRatings
    best: list[Row]

    @property
    def constant(self) -> str:
        """SQL literal for the global mean rounded to the nearest half star."""
        return double(self.movie.mu and round(self.movie.mu / STAR_STEP) * STAR_STEP)


def _tune_models(
    splits: Splits, movies: DataFrame, output: str, grids: LambdaGrids
) -> _TuningResult:
    """Tune the models and write the four tuning curves, sharing one movie totals table and one hot key estimate.

    Both genre models come from one fit, whose validation errors are only read after lambda is chosen.
    """
    train, test = splits["train"], splits["test"]
    spark = train.sparkSession
    hot = HotRatings.among(splits.labelled(*USED_SETS))
    totals = materialise(aggregate_by_movie(train), "movie-totals")

    def tune_movie_model(movie_stats: MovieSums) -> list[Row]:
        errors = materialise(
            movie_errors(movie_stats, test, sorted({0.0, *grids.movie})), "movie-errors"
        )
        best = _write_tuning_curve(
            tuning_curve(errors, lam=grids.movie), f"{output}/lambda_sweep_movie"
        )
        return [tuning_curve(errors, lam=[0.0]).drop("is_best").first(), best]

    def tune_base_models() -> tuple[MovieSums, list[Row]]:
        movie_stats = movie_sums(train, totals=totals)
        errors = compute_shared_lambda_errors(
            compute_split_residuals(
                splits, ["test"], grids.movie_user, movie_stats, hot
            )
        )
        curve = tuning_curve(errors, lam=grids.movie_user)
        movie_results, movie_user_result = run_concurrently(
            spark,
            lambda: tune_movie_model(movie_stats),
            lambda: _write_tuning_curve(curve, f"{output}/lambda_sweep_movie_user"),
        )
        return movie_stats, [*movie_results, movie_user_result]

    def tune_genre_models() -> tuple[GenreFit, list[Row]]:
        lams = sorted({*grids.genre, *grids.full})
        fit = fit_genre_grid(
            train,
            movies,
            lams,
            _get_holdout_splits(splits),
            totals,
            hot,
            splits.by_user,
        ).stored()
        genre_curve = tuning_curve(fit.errors("test", with_year=False), lam=grids.genre)
        return fit, run_concurrently(
            spark,
            lambda: _write_tuning_curve(genre_curve, f"{output}/lambda_sweep_genre"),
            lambda: _write_tuning_curve(
                tuning_curve(fit.errors("test"), lam=grids.full),
                f"{output}/lambda_sweep_full",
            ),
        )

    (movie_stats, base_results), (genre_fit, genre_results) = run_concurrently(
        spark, tune_base_models, tune_genre_models
    )
    return _TuningResult(movie_stats, genre_fit, hot, [*base_results, *genre_results])


@scratch_scope()
def compare_models(
    splits: Splits,
    movies: DataFrame,
    output: str,
    grids: LambdaGrids = DEFAULT_GRIDS,
    baseline_on: str = "test",
) -> DataFrame:
    """Write the four tuning curves and `output/model_leaderboard`, which lists each model's RMSE."""
    spark = movies.sparkSession
    tuned = _tune_models(splits, movies, output, grids)
    lam = tuned.best[-1].lam
    baseline = rmse(
        splits[baseline_on].selectExpr("rating", f"{tuned.constant} AS prediction")
    )
    baseline_row, validation_row = run_concurrently(
        spark, baseline.first, compute_validation_error(tuned.genre_fit, lam).first
    )
    results = [
        (None, baseline_row.n_scored, baseline_row.rmse),
        *tuned.best,
        (lam, validation_row.n_scored, validation_row.rmse),
    ]
    rows = [
        (step, method, *result)
        for step, (method, result) in enumerate(zip(METHODS, results, strict=True), 1)
    ]
    return write_results(
        create_small_df(spark, rows, LEADERBOARD_SCHEMA).coalesce(1),
        f"{output}/model_leaderboard",
    )


@scratch_scope()
def errors_by_set(
    splits: Splits, movies: DataFrame, output: str, grids: LambdaGrids = DEFAULT_GRIDS
) -> DataFrame:
    """Tune as in `compare_models` and write the six models' errors on every split to `output/errors_by_set`."""
    tuned = _tune_models(splits, movies, output, grids)
    ratings = splits.labelled(*USED_SETS)
    lams = {step: best.lam for step, best in enumerate(tuned.best, 2)}
    movie_totals = aggregate_ratings(ratings, ["split_name", "movie_id"]).join(
        tuned.movie.table, "movie_id", "left"
    )
    movie_totals = materialise(movie_totals, "set-totals")
    # Step 4 predictions vary by user, so only its row counts can be derived from movie totals.
    predictions = {1: tuned.constant, 4: double(None)} | {
        s: f"mu + {shrunk('movie', lams[s])}" for s in (2, 3)
    }
    error_dfs = [
        movie_totals.selectExpr(
            f"{step} AS step",
            "split_name",
            "n AS n_rows",
            f"IF({prediction} IS NULL, 0, n) AS n_scored",
            f"{sum_squared_deviations(prediction, total='total')} AS squared_error",
        )
        for step, prediction in predictions.items()
    ]
    if lams[4] is not None:
        residuals = compute_split_residuals(
            splits, USED_SETS, [lams[4]], tuned.movie, tuned.hot
        )
        errors = compute_shared_lambda_errors(residuals, ["split_name"])
        error_dfs.append(
            errors.selectExpr("4 AS step", "split_name", "n_scored", "squared_error")
        )
    for step in (5, 6):
        errors = tuned.genre_fit.errors(None, ["part", "lam"], with_year=step == 6)
        metric_cols = [] if lams[step] is None else ["n_scored", "squared_error"]
        best_errors = errors.filter(
            f"lam = {double(lams[step] if metric_cols else grids.full[0])}"
        )
        error_dfs.append(
            best_errors.selectExpr(
                f"{step} AS step", "part AS split_name", "n_rows", *metric_cols
            )
        )
    default_rows = [
        (step, name, lams.get(step), 0, 0) for step in range(1, 7) for name in USED_SETS
    ]
    schema = "step INT, split_name STRING, lam DOUBLE, n_rows BIGINT, n_scored BIGINT"
    all_errors = reduce(
        lambda acc, df: acc.unionByName(df, True),
        error_dfs,
        create_small_df(movies.sparkSession, default_rows, schema),
    )
    agg_exprs = aliased_exprs(
        lam="max(lam)",
        n_rows="sum(n_rows)",
        n_scored="sum(n_scored)",
        squared_error="sum(squared_error)",
    )
    return write_results(
        with_rmse(all_errors.groupBy("step", "split_name").agg(*agg_exprs)),
        f"{output}/errors_by_set",
    )


def tune_and_validate(
    splits: Splits,
    movies: DataFrame,
    output: str,
    lams: Sequence[float] = DEFAULT_GRIDS.full,
) -> DataFrame:
    """Write `output/tuning_curve`, save the best four-effect model to `output/model` and return one row of metrics.

    If the test split has no scorable rows, no lambda is selected and no model is saved.
    """
    fit = fit_genre_grid(
        splits["train"],
        movies,
        lams,
        _get_holdout_splits(splits),
        by_user=splits.by_user,
    ).stored()
    best = _write_tuning_curve(
        tuning_curve(fit.errors("test"), lam=lams), f"{output}/tuning_curve"
    )
    if best.lam is not None:
        fit.model(best.lam).save(f"{output}/model")
    return compute_validation_error(fit, best.lam).selectExpr(
        f"{double(best.lam)} AS lam",
        f"{double(best.rmse)} AS test_rmse",
        "n_rows",
        "n_scored",
        "rmse AS validation_rmse",
        f"rmse < {double(TARGET_RMSE)} AS meets_target",
    )


def compute_holdout_error(splits: Splits) -> DataFrame:
    """Compute the RMSE of the movie and user model on the test and validation splits."""
    holdout = splits.labelled("test", "validation")
    scored = fit_movie_user_model(splits["train"]).predict(holdout)
    split_names = create_small_df(
        holdout.sparkSession, [("test",), ("validation",)], "split_name STRING"
    )
    return split_names.join(rmse(scored, ["split_name"]), "split_name", "left").fillna(
        0, ["n_rows", "n_scored"]
    )
