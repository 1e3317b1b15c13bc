"""Rating statistics by genre. A rating counts once for each genre of its movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import confidence_bounds, mean_deviation, sample_sd
from halfstar.functions.sql import aliased_exprs
from halfstar.operators.catalogue import explode_genres, rated
from halfstar.operators.distributions import (
    compute_boxplot_stats,
    with_equal_width_bins,
)
from halfstar.operators.ranking import top_and_bottom_k, with_global_rank
from halfstar.operators.totals import aggregate_genre_rows, with_global_mean

POPULARITY_BINS = 6
# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def compute_genre_stats(genre_totals: DataFrame) -> DataFrame:
    """Compute `genre, n, mean_rating, se` from per-genre totals."""
    standard_error_sql = f"{sample_sd('n', 'total', 'squares')} / sqrt(n)"
    return genre_totals.selectExpr(
        "genre", "n", "total / n AS mean_rating", f"{standard_error_sql} AS se"
    )


def genre_stats(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `genre, n, mean_rating, se` and `place`, the rank by descending rating count."""
    return with_global_rank(
        compute_genre_stats(aggregate_genre_rows(movie_totals, movies, "genre")),
        [F.desc("n"), "genre"],
    )


def genre_top_and_bottom(
    movie_totals: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top and bottom `k` genres by rating count, with `side` set to `most` or `least`."""
    stats = compute_genre_stats(aggregate_genre_rows(movie_totals, movies, "genre"))
    return top_and_bottom_k(stats, [F.desc("n"), "genre"], k, ("most", "least"))


def compute_genre_deviations(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute genre statistics and their `deviation` from the global mean, which counts each rating once."""
    movie_totals, _, global_mean = with_global_mean(movie_totals)
    stats = compute_genre_stats(aggregate_genre_rows(movie_totals, movies, "genre"))
    return stats.select(
        "*",
        *confidence_bounds("mean_rating", "se"),
        *mean_deviation(F.col("mean_rating"), global_mean),
    )


def genre_deviation_bands(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return genres with confidence bounds, ranked by ascending deviation from the global mean."""
    return with_global_rank(
        compute_genre_deviations(movie_totals, movies), ["deviation", "genre"]
    )


def bin_genres_by_popularity(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's `n`, `deviation` and popularity bin (`bin, lo, hi`)."""
    deviations = compute_genre_deviations(movie_totals, movies).select(
        "genre", "n", "deviation"
    )
    return with_equal_width_bins(deviations, "n", POPULARITY_BINS)


def genre_deviation_boxplot(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute box plot statistics of the genre deviations in each popularity bin."""
    boxplot_stats = compute_boxplot_stats(
        bin_genres_by_popularity(movie_totals, movies), ["bin", "lo", "hi"], "deviation"
    )
    return boxplot_stats.drop("lowest", "highest").withColumnRenamed(
        "n_points", "n_genres"
    )


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each genre's exact `n`, and estimate `n_users` and `n_movies` with fixed-size HyperLogLog sketches."""
    agg_exprs = aliased_exprs(
        n="count(*)",
        n_users=f"hll_sketch_estimate(hll_sketch_agg(user_id, {HLL_PRECISION_BITS}))",
        n_movies=f"hll_sketch_estimate(hll_sketch_agg(movie_id, {HLL_PRECISION_BITS}))",
    )
    return explode_genres(rated(ratings), movies).groupBy("genre").agg(*agg_exprs)
