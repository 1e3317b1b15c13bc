"""Joins between ratings and the movie catalogue.

*Genre rows* are ratings exploded to one row per genre of the movie. Most operators avoid building
them, either by giving each rating a `weight` (its genre count) or by exploding per-movie totals.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_list, release_year
from halfstar.functions.dates import nearest_sunday
from halfstar.operators.joins import HotKeys, lookup
from halfstar.operators.lanes import PartitionedLookup
from halfstar.operators.ranking import top_k
from halfstar.sources.scratch import measured
from halfstar.sources.tables import RATING_COLUMNS

# Minimum rating that counts as liking a movie.
MIN_LIKED_RATING = 4.0


def rated(ratings: DataFrame) -> DataFrame:
    """Filter to rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def get_catalogue_join_keys(df: DataFrame) -> list[str]:
    """Return the join keys between ratings and the catalogue.

    When sources describe the same movie differently, both sides also have an `edition` key.
    """
    return ["movie_id", "edition"] if "edition" in df.columns else ["movie_id"]


def build_genre_catalogue(movies: DataFrame) -> DataFrame:
    """Return the join keys, `genre_list`, `release_year` and `weight` of movies with at least one genre."""
    catalogue = movies.select(
        *get_catalogue_join_keys(movies),
        genre_list("genres").alias("genre_list"),
        release_year("title").alias("release_year")
    )
    return catalogue.selectExpr("*", "array_size(genre_list) AS weight").filter(
        "weight > 0"
    )


def genre_weights(movies: DataFrame) -> DataFrame:
    """Select only the genre catalogue's join keys and `weight`, which can often be broadcast when titles can't."""
    return measured(
        build_genre_catalogue(movies).select(
            *get_catalogue_join_keys(movies), "weight"
        ),
        "genre-weights",
    )


def with_week(ratings: DataFrame) -> DataFrame:
    """Add `rating_week`, the Sunday nearest to `rated_at`."""
    return ratings.withColumn("rating_week", nearest_sunday(F.col("rated_at")))


def with_titles(
    ratings: DataFrame, movies: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `title`, `genres` and `release_year`, which are null for movies missing from the catalogue."""
    catalogue = movies.withColumn("release_year", release_year("title"))
    joined = lookup(ratings, catalogue, get_catalogue_join_keys(movies), hot=hot)
    return joined.select(*ratings.columns, "title", "genres", "release_year")


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title`, `genres`, `release_year`, `rated_time` and `rating_week`."""
    return with_week(
        with_titles(ratings, movies).selectExpr(
            "*", "timestamp_seconds(rated_at) AS rated_time"
        )
    )


def explode_genres(
    ratings: DataFrame,
    movies: DataFrame,
    hot: HotKeys | None = None,
    lanes: PartitionedLookup | None = None,
) -> DataFrame:
    """Explode ratings to one row per `genre`, adding `release_year` and dropping unmatched movies.

    If `lanes` is given, the ratings keep its partitioning.
    """
    join_fn = lanes.lookup if lanes else partial(lookup, hot=hot)
    joined = join_fn(
        ratings,
        build_genre_catalogue(movies).drop("weight"),
        get_catalogue_join_keys(movies),
        "inner",
    )
    return joined.selectExpr(
        *ratings.columns, "explode(genre_list) AS genre", "release_year"
    )


def preview_genre_rows(
    ratings: DataFrame, movies: DataFrame, k: int = 5, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` genre rows ordered by user, movie, time, rating, genre and the `tie_break` columns."""
    join_keys = get_catalogue_join_keys(movies)
    sort_keys = [
        "user_id",
        "movie_id",
        F.asc_nulls_last("rated_at"),
        "rating",
        "genre",
        *tie_break,
    ]
    # Rank each rating by its first genre row so that only the top k ratings need to be exploded.
    first_genres = measured(
        build_genre_catalogue(movies).selectExpr(
            *join_keys, "array_min(genre_list) AS genre"
        ),
        "first-genres",
    )
    first_ratings = (
        lookup(rated(ratings), first_genres, join_keys, "inner")
        .orderBy(*sort_keys)
        .limit(k)
    )
    genre_rows = (
        F.broadcast(first_ratings)
        .join(movies, join_keys)
        .withColumn("genre", F.explode(genre_list("genres")))
    )
    year = release_year("title").alias("release_year")
    return with_week(
        top_k(genre_rows, sort_keys, k).select(
            "place", *RATING_COLUMNS, "title", "genre", year
        )
    )
