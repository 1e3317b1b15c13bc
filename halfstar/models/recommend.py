"""Recommendations from the additive model, in which the movie ranking is the same for every user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_list
from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group, with_positions
from halfstar.sources.scratch import materialise, materialise_with_metrics, measured
from halfstar.sources.tables import create_small_df

# The bitmask has one bit per shortlisted movie and must fit in a positive 64-bit integer.
SHORTLIST_SIZE = 63
POSITIONS_PER_ROW = 4096


def _build_score_ordering(score_col: str) -> list:
    """Order by descending score, then `movie_id`. Round to nine decimals so floating-point error can't break ties."""
    return [F.round(score_col, 9).desc(), "movie_id"]


def get_top_movies_per_genre(
    model: AdditiveModel, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` movies per genre by `score`, the global mean plus the regularised movie effect."""
    scores = model.effects["movie"].selectExpr(
        "movie_id", "n", f"{double(model.mu)} + effect AS score"
    )
    exploded = scores.join(movies, "movie_id").withColumn(
        "genre", F.explode(F.array_distinct(genre_list("genres")))
    )
    top_movies = top_k_per_group(exploded, ["genre"], _build_score_ordering("score"), k)
    return top_movies.select("genre", "place", "movie_id", "title", "n", "score")


def _recommend_from_shortlist(users: DataFrame, shortlist: list, k: int) -> DataFrame:
    """Return the shortlisted movies for the first `k` unset bits in each user's `seen` bitmask.

    A movie's `place` is the number of unset bits up to and including its own.
    """
    entries = array(
        f"struct({movie.movie_id}L AS movie_id, {double(movie.effect)} AS b_movie, "
        f"{1 << index}L AS own_bit, {(2 << index) - 1}L AS bits_so_far)"
        for index, movie in enumerate(shortlist)
    )
    entry_type = (
        "STRUCT<movie_id BIGINT, b_movie DOUBLE, own_bit BIGINT, bits_so_far BIGINT>"
    )
    return (
        users.selectExpr("*", f"inline(CAST({entries} AS ARRAY<{entry_type}>))")
        .selectExpr("*", "bit_count(~seen & bits_so_far) AS place")
        .filter(f"(seen & own_bit) = 0 AND place <= {k}")
    )


def _recommend_from_catalogue(
    users: DataFrame, candidates: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` unrated movies from the full catalogue.

    A user with n ratings only needs the top n + k movies checked, so the cost scales with the number of ratings.
    """
    ranked = with_positions(candidates, [], _build_score_ordering("effect"))
    ranked = ranked.selectExpr("position", "movie_id", "effect AS b_movie")
    ranked, metrics = materialise_with_metrics(ranked, "ranked-movies", size="count(*)")
    # Split positions into ranges and repartition before exploding them, to avoid skew from very active users.
    user_positions = (
        users.selectExpr(
            "user_id", "effect", f"least(n + {k}, {metrics['size']}L) AS depth"
        )
        .selectExpr("*", f"explode(sequence(1L, depth, {POSITIONS_PER_ROW}L)) AS start")
        .repartition("user_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {POSITIONS_PER_ROW - 1}, depth))) AS position",
        )
    )
    seen = lookup(ratings, users.select("user_id"), "user_id", "left_semi").distinct()
    unseen = lookup(user_positions, ranked, "position", "inner").join(
        seen, ["user_id", "movie_id"], "left_anti"
    )
    return top_k_per_group(unseen, ["user_id"], ["position"], k)


def recommend_unseen(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return each user's top `k` unrated catalogued movies, as `user_id, place, movie_id, prediction`.

    Nearly all users are served from a shortlist of the top movies, with the ones they have rated encoded
    as a bitmask. Only users with fewer than `k` unrated movies on it fall back to the full catalogue.
    """
    pairs = rated(ratings).select("user_id", "movie_id")
    candidates = measured(
        model.effects["movie"].join(movies, "movie_id", "left_semi"), "candidates"
    )
    top_movies = candidates.orderBy(*_build_score_ordering("effect")).take(
        shortlist_size + 1
    )
    shortlist = top_movies[: min(shortlist_size, SHORTLIST_SIZE)]
    bits = [(movie.movie_id, 1 << index) for index, movie in enumerate(shortlist)]
    masks = (
        lookup(
            pairs,
            create_small_df(
                ratings.sparkSession, bits, "movie_id BIGINT, own_bit BIGINT"
            ),
            "movie_id",
            "inner",
        )
        .groupBy("user_id")
        .agg(*aliased_exprs(seen="bit_or(own_bit)"))
    )
    needs_fallback = (
        f"{len(shortlist)} - bit_count(seen) < {k}"
        if len(top_movies) > len(shortlist)
        else "false"
    )
    users = model.effects["user"].join(masks, "user_id", "left").fillna(0, ["seen"])
    users, metrics = materialise_with_metrics(
        users, "seen-masks", exhausted=f"count_if({needs_fallback})"
    )

    columns = [
        "user_id",
        "place",
        "movie_id",
        f"{double(model.mu)} + b_movie + effect AS prediction",
    ]
    result = _recommend_from_shortlist(
        users.filter(f"NOT ({needs_fallback})"), shortlist, k
    ).selectExpr(*columns)
    if not metrics["exhausted"]:
        return result
    fallback_users = materialise(users.filter(needs_fallback), "exhausted-users")
    return result.union(
        _recommend_from_catalogue(fallback_users, candidates, pairs, k).selectExpr(
            *columns
        )
    )
