"""Individual analysis steps, for inspecting the intermediate results of the larger queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import evaluation, fitting, tuning
from halfstar.operators import genres, joins, profiles, trends
from halfstar.operators.catalogue import build_genre_catalogue, rated
from halfstar.operators.totals import aggregate_by_movie, aggregate_by_user
from halfstar.queries import evaluating, profiling
from halfstar.sources.tables import read_table, read_tables


def _score_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    history, new_ratings = read_tables(spark, sf_dir, "ratings", "new_ratings")
    return fitting.fit_movie_user_model(history).predict(new_ratings)


def filter_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per movie and genre, excluding the `(no genres listed)` sentinel."""
    return build_genre_catalogue(read_table(spark, sf_dir, "movies")).selectExpr(
        "movie_id", "explode(genre_list) AS genre"
    )


def rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new ratings whose user or movie has no historical rating."""
    history, new_ratings = read_tables(spark, sf_dir, "ratings", "new_ratings")
    return joins.get_unmatched_rows(new_ratings.drop("arrived_at"), rated(history))


def global_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the global mean rating, both unrounded and rounded to the nearest half star."""
    return fitting.global_mean(read_table(spark, sf_dir, "ratings"))


def count_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ratings per user."""
    return aggregate_by_user(read_table(spark, sf_dir, "ratings")).select(
        "user_id", "n"
    )


def activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users' mean rating and standard error per activity level, including the most active users."""
    return profiles.build_activity_profile(
        aggregate_by_user(read_table(spark, sf_dir, "ratings"))
    )


def fixed_width_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin movies by rating count, using a bin width of 1000."""
    return profiles.bin_movies_by_popularity(
        aggregate_by_movie(read_table(spark, sf_dir, "ratings"))
    )


def equal_width_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin genres by rating count, using six equal-width bins over the observed range."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    return genres.bin_genres_by_popularity(aggregate_by_movie(ratings), movies)


def filter_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points within the axis limits of the four trend charts. Only these are used for smoothing."""
    weekly = trends.build_weekly_series(profiling.weekly_trend(spark, sf_dir))
    return weekly.union(
        trends.build_release_series(profiling.release_trend(spark, sf_dir))
    )


def lookup_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the movie and user effects for each new rating. Missing effects are null."""
    return _score_messages(spark, sf_dir).select("message_id", "b_movie", "b_user")


def drop_unscored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the new ratings with the movie and user model, dropping rows with a null prediction."""
    return (
        _score_messages(spark, sf_dir)
        .filter("prediction IS NOT NULL")
        .select("message_id", "rating", "prediction")
    )


def rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE and coverage of the movie and user model on the new ratings."""
    return evaluation.rmse(_score_messages(spark, sf_dir))


def best_lambda(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the regularisation strength that minimises the movie model's RMSE on the new ratings."""
    return tuning.select_best_lambda(evaluating.lambda_sweep_movie(spark, sf_dir))
