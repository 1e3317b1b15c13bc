"""Per-user genre scores and correlations between genres."""

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.catalogue import get_catalogue_join_keys, explode_genres, rated
from halfstar.operators.joins import aggregate_in_partitions
from halfstar.operators.lanes import PartitionedLookup
from halfstar.operators.totals import aggregate_ratings
from halfstar.sources.scratch import measured, estimate_task_count


def genre_scores(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate genre rows into `user_id, genre, n, total`. Genres that a user has not rated have no row."""

    def aggregate_by_user_genre(
        df: DataFrame, partitioned: PartitionedLookup | None
    ) -> DataFrame:
        return aggregate_ratings(
            explode_genres(df, movies, lanes=partitioned), ["_lane", "user_id", "genre"]
        )

    narrow_ratings = rated(ratings).select(
        "user_id", *get_catalogue_join_keys(movies), "rating"
    )
    return aggregate_in_partitions(
        narrow_ratings, "user_id", aggregate_by_user_genre
    ).select("user_id", "genre", "n", "total")


def compute_genre_correlations(scores: DataFrame) -> DataFrame:
    """Correlate users' mean ratings for each genre pair, over the users who rated both genres.

    Returns `genre_a, genre_b, n_users, correlation` with `genre_a < genre_b`. The self-join pairs
    genres within each user, and the pairs are partially aggregated in the same task.
    """
    scores = scores.repartition(estimate_task_count(scores), "user_id")
    left, right = (
        scores.selectExpr("user_id", f"genre AS genre_{side}", f"total / n AS {side}")
        for side in "ab"
    )
    is_defined = "count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)"
    pearson_sql = "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))"
    pairs = (
        left.join(right.hint("merge"), "user_id")
        .filter("genre_a < genre_b")
        .groupBy("genre_a", "genre_b")
    )
    return pairs.agg(
        *aliased_exprs(
            n_users="count(*)", correlation=f"IF({is_defined}, {pearson_sql}, NULL)"
        )
    )


def genre_correlations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the correlation of every pair of distinct genres with at least one user in common."""
    return compute_genre_correlations(
        measured(genre_scores(ratings, movies), "genre-scores")
    )
