"""Queries for profiling ratings by movie, user, genre and time."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import affinity, genres, profiles, trends
from halfstar.operators.totals import aggregate_by_movie, aggregate_by_user
from halfstar.sources.tables import read_table, read_tables


def _load_movie_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return aggregate_by_movie(read_table(spark, sf_dir, "ratings"))


def _load_user_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return aggregate_by_user(read_table(spark, sf_dir, "ratings"))


def ratings_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the size, global mean and spread of the ratings data."""
    return profiles.ratings_summary(
        _load_movie_totals(spark, sf_dir), _load_user_totals(spark, sf_dir)
    )


def movie_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's rating count and mean rating."""
    return profiles.movie_profile(_load_movie_totals(spark, sf_dir))


def movie_count_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of rating counts per movie, with 30 logarithmic bins."""
    return profiles.movie_count_histogram(_load_movie_totals(spark, sf_dir))


def movie_mean_boxplot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of mean movie ratings, grouped by rating count in bins of 1000."""
    return profiles.movie_mean_boxplot(_load_movie_totals(spark, sf_dir))


def approx_movie_boxplot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of mean movie ratings with approximate quartiles, for bins with millions of movies."""
    return profiles.compute_approx_movie_boxplot(_load_movie_totals(spark, sf_dir))


def movie_mean_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movies whose mean rating is an outlier for their popularity."""
    return profiles.movie_mean_outliers(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def user_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's activity, mean rating and standard error."""
    return profiles.build_user_profile(_load_user_totals(spark, sf_dir))


def user_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of rating counts per user."""
    return profiles.activity_quantiles(_load_user_totals(spark, sf_dir))


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user with a sketch, to scale to very large numbers of users."""
    return profiles.approx_activity_quantiles(_load_user_totals(spark, sf_dir))


def user_count_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of rating counts per user, with 30 logarithmic bins."""
    return profiles.user_count_histogram(_load_user_totals(spark, sf_dir))


def user_activity_bands(
    spark: SparkSession, sf_dir: str, max_activity: int = profiles.MAX_ACTIVITY
) -> DataFrame:
    """Compute users' mean rating and its error band by activity level."""
    return profiles.user_activity_bands(_load_user_totals(spark, sf_dir), max_activity)


def popularity_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation between rating count and mean rating, for movies and for users."""
    return profiles.compute_popularity_correlations(
        _load_movie_totals(spark, sf_dir), _load_user_totals(spark, sf_dir)
    )


def variance_by_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of rating variance explained by each of movie, user, genre, release year and week."""
    return profiles.compute_variance_by_factor(
        *read_tables(spark, sf_dir, "ratings", "movies")
    )


def genre_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank genres by rating count, with mean rating and standard error."""
    return genres.genre_stats(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def genre_top_and_bottom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five and bottom five genres by rating count."""
    return genres.genre_top_and_bottom(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def genre_deviation_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank genres by the deviation of their mean rating from the global mean, with error bands."""
    return genres.genre_deviation_bands(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def genre_deviation_boxplot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of genre deviations from the global mean, in six popularity bins."""
    return genres.genre_deviation_boxplot(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def approx_genre_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies in each genre's ratings."""
    return genres.estimate_genre_audience(
        *read_tables(spark, sf_dir, "ratings", "movies")
    )


def genre_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of users' ratings for each pair of genres."""
    return affinity.genre_correlations(*read_tables(spark, sf_dir, "ratings", "movies"))


def weekly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating count and mean rating per week."""
    return trends.weekly_trend(*read_tables(spark, sf_dir, "ratings", "movies"))


def release_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating count and mean rating per release year."""
    return trends.release_trend(
        _load_movie_totals(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


def smooth_weekly_trends(
    spark: SparkSession,
    sf_dir: str,
    axes: trends.AxisLimits = trends.DEFAULT_AXIS_LIMITS,
) -> DataFrame:
    """Fit smoothed curves to the rating count and mean rating per week."""
    return trends.fit_trend_curves(
        trends.build_weekly_series(weekly_trend(spark, sf_dir), axes)
    )


def smooth_release_trends(
    spark: SparkSession,
    sf_dir: str,
    axes: trends.AxisLimits = trends.DEFAULT_AXIS_LIMITS,
) -> DataFrame:
    """Fit smoothed curves to the rating count and mean rating per release year."""
    return trends.fit_trend_curves(
        trends.build_release_series(release_trend(spark, sf_dir), axes)
    )


def smooth_trend_bands(
    spark: SparkSession,
    sf_dir: str,
    axes: trends.AxisLimits = trends.DEFAULT_AXIS_LIMITS,
) -> DataFrame:
    """Return the four smoothed trends with their 95% confidence bands."""
    return trends.trend_bands(
        weekly_trend(spark, sf_dir), release_trend(spark, sf_dir), axes
    )
