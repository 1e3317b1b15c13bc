"""Generate top-10 recommendations with three methods and evaluate them against movies users later liked."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_exprs
from halfstar.models.factors import fit_factor_model
from halfstar.models.fitting import fit_movie_user_model
from halfstar.models.personal import recommend_personalised
from halfstar.models.recommend import recommend_unseen
from halfstar.operators.catalogue import MIN_LIKED_RATING, rated
from halfstar.operators.joins import lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.sinks import write_results

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def get_liked_movies(
    later: DataFrame, history: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return distinct `user_id, movie_id` pairs for catalogue movies that known users first rated in `later` and liked."""
    seen_pairs = rated(history).select(*_USER_MOVIE_KEYS)
    liked = lookup(
        later.filter(f"rating >= {MIN_LIKED_RATING}"),
        movies.select("movie_id"),
        "movie_id",
        "left_semi",
    )
    newly_liked = materialise(
        liked.select(*_USER_MOVIE_KEYS)
        .distinct()
        .join(seen_pairs.distinct(), _USER_MOVIE_KEYS, "left_anti"),
        "newly-liked",
    )
    return lookup(
        newly_liked, seen_pairs.select("user_id").distinct(), "user_id", "left_semi"
    )


def list_quality(
    recommendations: DataFrame, liked: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row of ranking metrics for `user_id, place, movie_id` recommendations against `get_liked_movies`.

    Precision, recall and NDCG are averaged over the `n_users` with at least one liked movie, including
    those without recommendations. `n_movies` is the number of distinct movies recommended.
    """
    # Collect each user's list into one row, which shuffles far less data than one row per entry.
    user_lists = recommendations.groupBy("user_id").agg(
        *aliased_exprs(entries="collect_list(struct(movie_id AS offered, place))")
    )
    user_metrics = (
        lookup(liked, user_lists, "user_id")
        .selectExpr(
            "user_id",
            "explode_outer(filter(entries, entry -> entry.offered = movie_id).place) AS place",
        )
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                n_liked="count(*)",
                n_hits="count(place)",
                gain="coalesce(sum(1 / log2(place + 1)), 0)",
            )
        )
    )
    ideal_dcg_sql = f"aggregate(sequence(1, least(n_liked, {k})), 0D, (total, place) -> total + 1 / log2(place + 1))"
    metrics = user_metrics.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(n_hits), 0) AS n_hits",
        f"avg(n_hits / {k}) AS precision_at_{k}",
        f"avg(n_hits / n_liked) AS recall_at_{k}",
        f"avg(gain / {ideal_dcg_sql}) AS ndcg_at_{k}",
    )
    return metrics.withColumn(
        "n_movies", recommendations.selectExpr("count(DISTINCT movie_id)").scalar()
    )


@scratch_scope()
def compare_lists(
    ratings: DataFrame, movies: DataFrame, later: DataFrame, output: str
) -> DataFrame:
    """Write the `popular`, `additive` and `personal` lists to `output/lists` and their metrics to `output/list_quality`.

    The `later` ratings are used only for evaluation and never influence the recommendations.
    """
    additive_model = fit_movie_user_model(ratings)
    popularity_effects = additive_model.effects["movie"].selectExpr(
        "movie_id", "n", "double(n) AS effect"
    )
    popularity_model = replace(
        additive_model, effects={**additive_model.effects, "movie": popularity_effects}
    )
    recommenders = {
        "popular": lambda: recommend_unseen(popularity_model, ratings, movies).drop(
            "prediction"
        ),
        "additive": lambda: recommend_unseen(additive_model, ratings, movies),
        "personal": lambda: recommend_personalised(
            fit_factor_model(ratings), ratings, movies
        ),
    }
    liked = materialise(get_liked_movies(later, ratings, movies), "liked")

    def write_and_evaluate(method: str) -> DataFrame:
        recommendations = write_results(
            recommenders[method](), f"{output}/lists/{method}"
        )
        return list_quality(recommendations, liked).selectExpr(
            f"'{method}' AS method", "*"
        )

    metric_dfs = run_concurrently(
        ratings.sparkSession,
        *[partial(write_and_evaluate, method) for method in recommenders],
    )
    return write_results(reduce(DataFrame.union, metric_dfs), f"{output}/list_quality")
