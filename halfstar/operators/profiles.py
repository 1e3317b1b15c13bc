"""Rating distribution profiles: overall, per movie and per user.

These operators take the output of `aggregate_by_movie` and `aggregate_by_user`, so a job that needs
many profiles scans the ratings only once per aggregation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import confidence_bounds, round_to_multiple, sample_sd
from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.operators.distributions import (
    compute_boxplot_stats,
    with_fixed_width_bins,
    compute_log_histogram,
    mark_outliers,
)
from halfstar.operators.ranking import compute_exact_quantiles
from halfstar.operators.totals import (
    aggregate_genre_rows,
    aggregate_by_movie,
    aggregate_by_user,
    aggregate_by_week,
)
from halfstar.sources.scratch import measured

ACTIVITY_BIN_WIDTH = 10
# Upper limit of the activity chart's axis.
MAX_ACTIVITY = 1000
POPULARITY_BIN_WIDTH = 1000
SUMMARY_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
SKETCH_ACCURACY = 10_000


def ratings_summary(movie_totals: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Return one row with `n`, distinct counts `n_users` and `n_movies`, the global mean `mu` and `sd_rating`."""
    return movie_totals.unionByName(
        user_totals.select("user_id"), allowMissingColumns=True
    ).selectExpr(
        "coalesce(sum(n), 0) AS n",
        "count(user_id) AS n_users",
        "count(movie_id) AS n_movies",
        "sum(total) / sum(n) AS mu",
        f"{sample_sd('sum(n)', 'sum(total)', 'sum(squares)')} AS sd_rating",
    )


def movie_profile(movie_totals: DataFrame) -> DataFrame:
    """Return `movie_id, n, mean_rating` for each movie."""
    return movie_totals.selectExpr("movie_id", "n", "total / n AS mean_rating")


def movie_count_histogram(movie_totals: DataFrame) -> DataFrame:
    """Compute a log-scale histogram of rating counts per movie."""
    return compute_log_histogram(movie_totals, "n").withColumnRenamed("n", "n_movies")


def bin_movies_by_popularity(movie_totals: DataFrame) -> DataFrame:
    """Return the movie profile with each movie's rating-count bin as `bin, lo, hi`."""
    return with_fixed_width_bins(movie_profile(movie_totals), "n", POPULARITY_BIN_WIDTH)


def movie_mean_boxplot(movie_totals: DataFrame) -> DataFrame:
    """Compute box plot statistics of mean movie ratings for each popularity bin."""
    binned_means = bin_movies_by_popularity(movie_totals).select("bin", "mean_rating")
    stats = compute_boxplot_stats(binned_means, ["bin"], "mean_rating").drop(
        "lowest", "highest"
    )
    return stats.withColumnRenamed("n_points", "n_movies")


def compute_approx_movie_boxplot(
    movie_totals: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate `movie_mean_boxplot` using a mergeable quantile sketch instead of a sort."""
    binned_means = bin_movies_by_popularity(movie_totals).select("bin", "mean_rating")
    stats = compute_boxplot_stats(binned_means, ["bin"], "mean_rating", accuracy).drop(
        "whisker_lo", "whisker_hi"
    )
    return stats.withColumnsRenamed(
        {"n_points": "n_movies", "lowest": "min_mean", "highest": "max_mean"}
    )


def movie_mean_outliers(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movies whose mean rating is an outlier in their popularity bin, with titles."""
    flagged = mark_outliers(
        bin_movies_by_popularity(movie_totals), ["bin"], "mean_rating"
    )
    outliers = flagged.filter("side IS NOT NULL").join(movies, "movie_id", "left")
    return outliers.select("movie_id", "title", "bin", "n", "mean_rating", "side")


def compute_activity_level(count_col: str) -> Column:
    """Return a user's `activity`: their rating count rounded to a multiple of ten."""
    return (
        round_to_multiple(F.col(count_col), ACTIVITY_BIN_WIDTH)
        .cast("bigint")
        .alias("activity")
    )


def build_user_profile(user_totals: DataFrame) -> DataFrame:
    """Return `n`, `activity`, `mean_rating` and `se` per user, where `se` is sample SD / sqrt(activity)."""
    se_sql = f"try_divide({sample_sd('n', 'total', 'squares')}, sqrt(activity))"
    return user_totals.select("*", compute_activity_level("n")).selectExpr(
        "user_id", "n", "activity", "total / n AS mean_rating", f"{se_sql} AS se"
    )


def user_count_histogram(user_totals: DataFrame) -> DataFrame:
    """Compute a log-scale histogram of rating counts per user."""
    return compute_log_histogram(user_totals, "n").withColumnRenamed("n", "n_users")


def build_activity_profile(user_totals: DataFrame) -> DataFrame:
    """Return `n_users` and the unweighted means of `mean_rating` and `se` for each `activity` level."""
    agg_exprs = aliased_exprs(
        n_users="count(*)", mean_rating="avg(mean_rating)", se="avg(se)"
    )
    return build_user_profile(user_totals).groupBy("activity").agg(*agg_exprs)


def user_activity_bands(
    user_totals: DataFrame, max_activity: int = MAX_ACTIVITY
) -> DataFrame:
    """Return the activity profile up to the chart's axis limit, `max_activity`, with confidence bounds."""
    profile = build_activity_profile(user_totals).filter(f"activity <= {max_activity}")
    return profile.select("*", *confidence_bounds("mean_rating", "se"))


def activity_quantiles(
    user_totals: DataFrame, probs: Sequence[float] = SUMMARY_QUANTILES
) -> DataFrame:
    """Compute exact, interpolated quantiles of rating counts per user as `prob, n_ratings`."""
    quantile_cols = {f"quantile_{index}": prob for index, prob in enumerate(probs)}
    rows_sql = array(
        f"struct({double(prob)} AS prob, {name} AS n_ratings)"
        for name, prob in quantile_cols.items()
    )
    return compute_exact_quantiles(user_totals, [], "n", quantile_cols).selectExpr(
        f"inline({rows_sql})"
    )


def approx_activity_quantiles(
    user_totals: DataFrame,
    probs: Sequence[float] = SUMMARY_QUANTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate the quantiles of rating counts per user as `prob, n_users, n_ratings`. Min and max are exact."""
    summary = user_totals.selectExpr(
        "count(*) AS n_users",
        "min(n) AS fewest",
        "max(n) AS most",
        f"approx_percentile(n, {array(map(double, probs))}, {accuracy}) AS sketched",
    )
    quantile_exprs = {
        prob: {0: "fewest", 1: "most"}.get(prob, f"sketched[{i}]")
        for i, prob in enumerate(probs)
    }
    rows_sql = array(
        f"struct({double(prob)} AS prob, n_users, {expr} AS n_ratings)"
        for prob, expr in quantile_exprs.items()
    )
    return summary.selectExpr(f"inline({rows_sql})")


def compute_popularity_correlations(
    movie_totals: DataFrame, user_totals: DataFrame
) -> DataFrame:
    """Compute the correlation and linear fit of mean rating against log10(rating count), for movies and users."""

    def fit_regression(side: str, totals: DataFrame) -> DataFrame:
        slope_sql = "IF(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL)"
        return totals.selectExpr("log10(n) AS x", "total / n AS y").selectExpr(
            f"'{side}' AS side",
            "count(*) AS n_points",
            f"IF(min(y) < max(y), {slope_sql} * sqrt(try_divide(var_pop(x), var_pop(y))), NULL) AS correlation",
            f"{slope_sql} AS slope",
            f"avg(y) - {slope_sql} * avg(x) AS intercept",
        )

    return fit_regression("movie", movie_totals).union(
        fit_regression("user", user_totals)
    )


def compute_variance_by_factor(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the fraction of rating variance explained individually by movie, user, genre, release year and week."""
    movie_totals = measured(aggregate_by_movie(ratings), "movie-totals")
    totals_by_factor = {
        "movie": movie_totals,
        "user": aggregate_by_user(ratings),
        "genre": aggregate_genre_rows(movie_totals, movies, "genre"),
        "year": aggregate_genre_rows(movie_totals, movies, "release_year"),
        "week": aggregate_by_week(ratings, movies),
    }
    mean_correction_sql = "sum(total) * sum(total) / sum(n)"
    explained_sql = f"try_divide(greatest(sum(total * total / n) - {mean_correction_sql}, 0), sum(squares) - {mean_correction_sql})"
    factor_stats = [
        totals.selectExpr(
            f"'{factor}' AS factor",
            "coalesce(sum(n), 0) AS n_rows",
            "count(*) AS n_groups",
            f"IF(min(lowest) < max(highest), {explained_sql}, NULL) AS explained",
        )
        for factor, totals in totals_by_factor.items()
    ]
    return reduce(DataFrame.union, factor_stats)
