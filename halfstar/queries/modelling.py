"""Queries for fitting, saving and applying the additive models."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double
from halfstar.models import fitting, genre_fit, recommend
from halfstar.models.additive import AdditiveModel
from halfstar.models.joint import fit_joint_model
from halfstar.plans import scoring
from halfstar.plans.refresh import RefreshableModel
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import read_table, read_tables, create_small_df


def movie_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each movie's effect on ratings, with and without regularisation."""
    return fitting.movie_sums(read_table(spark, sf_dir, "ratings")).table.selectExpr(
        "movie_id",
        "movie_n AS n",
        "mu",
        f"{fitting.shrunk('movie', 0)} AS plain_effect",
        f"{fitting.shrunk('movie', fitting.MOVIE_LAMBDA)} AS shrunk_effect",
    )


def movie_user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit regularised movie effects, then user effects on the residuals."""
    model = fitting.fit_movie_user_model(read_table(spark, sf_dir, "ratings"))
    effects = model.effect_rows("term_id", "BIGINT")
    return effects.selectExpr(
        "term", "term_id", "n", f"{double(model.mu)} AS mu", "effect"
    )


def movie_user_genre_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit regularised movie, user and genre effects on ratings exploded by genre."""
    return genre_fit.fit_full_model(
        *read_tables(spark, sf_dir, "ratings", "movies"), with_year=False
    ).effect_rows()


def fit_full_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the four-effect model on all ratings, save it, and return the saved effects and global mean."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    model = AdditiveModel.load(
        spark,
        scoring.write_full_model(
            ratings, movies, output or new_scratch_path(spark, "model")
        ),
    )
    schema = "term STRING, term_key STRING, n BIGINT, effect DOUBLE"
    return model.effect_rows().union(
        create_small_df(spark, [("mean", "all", model.n_ratings, model.mu)], schema)
    )


def predict_ratings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save the four-effect model, then score the new ratings per genre, including each effect in the output."""
    output = output or new_scratch_path(spark, "predictions")
    ratings, movies, messages = read_tables(
        spark, sf_dir, "ratings", "movies", "new_ratings"
    )
    return scoring.write_predictions(
        scoring.write_full_model(ratings, movies, output), messages, movies, output
    )


def refresh_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save the movie and user model fitted on historical ratings, then update it with the new ratings."""
    model = RefreshableModel(
        spark, output or new_scratch_path(spark, "refreshed-model")
    )
    model.start_from(read_table(spark, sf_dir, "ratings"))
    model.refresh(read_table(spark, sf_dir, "new_ratings"))
    return model.effect_rows()


def joint_movie_user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Jointly fit the movie and user effects that minimise the regularised loss."""
    model = fit_joint_model(read_table(spark, sf_dir, "ratings"))
    return model.effect_rows("term_id", "BIGINT").selectExpr(
        "*", f"{double(model.mu)} + effect AS expected_rating"
    )


def joint_full_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save the four-effect model that minimises the regularised loss, and compare it with the single-pass fit."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    return scoring.write_joint_model(
        ratings, movies, output or new_scratch_path(spark, "joint-model")
    )


def best_movies_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten movies per genre, regularising scores so that movies with few ratings don't dominate."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    return recommend.get_top_movies_per_genre(fitting.fit_movie_model(ratings), movies)


def recommend_unseen_movies(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's top ten unrated movies by predicted rating."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    recommendations = recommend.recommend_unseen(
        fitting.fit_movie_user_model(ratings), ratings, movies
    )
    return write_results(
        recommendations,
        f"{output or new_scratch_path(spark, 'unseen')}/recommendations",
    )
