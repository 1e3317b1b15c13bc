"""Queries for tuning and evaluating models on new ratings or on splits of the historical ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import evaluation, refits, tuning
from halfstar.models.fitting import fit_movie_user_model, movie_sums
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import keep_known_keys
from halfstar.sources.tables import read_table, read_tables


def baseline_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of a constant rating prediction, the baseline for all other models."""
    return evaluation.baseline_error(
        *read_tables(spark, sf_dir, "ratings", "new_ratings")
    )


def lambda_sweep_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the movie model's RMSE for 41 lambda values, on the rows that the movie and user model can score."""
    train, holdout = read_tables(spark, sf_dir, "ratings", "new_ratings")
    return tuning.sweep_movie(
        movie_sums(train), keep_known_keys(holdout, rated(train), ["user_id"])
    )


def lambda_sweep_movie_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the movie and user model's RMSE for 41 lambda values."""
    train, holdout = read_tables(spark, sf_dir, "ratings", "new_ratings")
    return tuning.sweep_movie_user(movie_sums(train), train, holdout)


def lambda_sweep_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the movie, user and genre model's RMSE for 13 lambda values."""
    train, movies, holdout = read_tables(
        spark, sf_dir, "ratings", "movies", "new_ratings"
    )
    return tuning.sweep_genre_model(
        train, movies, holdout, tuning.DEFAULT_GRIDS.genre, with_year=False
    )


def lambda_sweep_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four-effect model's RMSE for nine lambda values."""
    train, movies, holdout = read_tables(
        spark, sf_dir, "ratings", "movies", "new_ratings"
    )
    return tuning.sweep_genre_model(train, movies, holdout, tuning.DEFAULT_GRIDS.full)


def tune_separate_lambdas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an 11 by 11 grid search over separate movie and user lambdas."""
    train, holdout = read_tables(spark, sf_dir, "ratings", "new_ratings")
    grid = tuning.param_grid(0, 10, step=1)
    return tuning.sweep_separate_lambdas(train, holdout, grid, grid)


def search_best_lambda(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the four-effect model's best lambda between 0 and 30."""
    return tuning.search_best_lambda(
        *read_tables(spark, sf_dir, "ratings", "movies", "new_ratings")
    )


def cross_validate_lambda(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the movie and user model's RMSE for 41 lambda values using five-fold cross-validation."""
    return refits.cross_validate(read_table(spark, sf_dir, "ratings"))


def yearly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each calendar year's RMSE using a model trained on all earlier years."""
    return refits.run_yearly_backtest(read_table(spark, sf_dir, "ratings"))


def error_by_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare RMSE with and without regularisation, by the number of training ratings per movie or user."""
    return evaluation.error_by_support(
        *read_tables(spark, sf_dir, "ratings", "new_ratings")
    )


def error_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the four-effect model's RMSE and prediction coverage per genre."""
    return evaluation.error_by_genre(
        *read_tables(spark, sf_dir, "ratings", "movies", "new_ratings")
    )


def activity_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the movie and user model's RMSE before and after adding a user activity effect."""
    return evaluation.activity_effects(
        *read_tables(spark, sf_dir, "ratings", "new_ratings")
    )


def bootstrap_error_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the movie and user model's RMSE, to distinguish real gains from noise."""
    train, holdout = read_tables(spark, sf_dir, "ratings", "new_ratings")
    return evaluation.bootstrap_interval(
        fit_movie_user_model(train).predict(holdout), "message_id"
    )
