"""Additive rating aggregates per group, used to derive profiles and models.

Totals are partially aggregated before the shuffle, so a hot movie or user key produces one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.catalogue import (
    get_catalogue_join_keys,
    build_genre_catalogue,
    genre_weights,
    rated,
    with_week,
)
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialise_with_metrics

TOTALS_SCHEMA = "n BIGINT, total DOUBLE, squares DOUBLE, lowest DOUBLE, highest DOUBLE"


def aggregate_ratings(
    ratings: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Aggregate each group's non-null ratings into `n`, `total`, sum of `squares`, `lowest` and `highest`."""
    agg_exprs = aliased_exprs(
        n=f"sum({weight})",
        total=f"sum({weight} * rating)",
        squares=f"sum({weight} * rating * rating)",
        lowest="min(rating)",
        highest="max(rating)",
    )
    return rated(ratings).groupBy(*by).agg(*agg_exprs)


def aggregate_by_movie(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per catalogue entry into the `movie_totals` used by the profile operators."""
    return aggregate_ratings(ratings, get_catalogue_join_keys(ratings))


def aggregate_by_user(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user into the `user_totals` used by the profile operators."""
    return aggregate_ratings(ratings, ["user_id"])


def merge_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up totals into coarser groups."""
    agg_exprs = aliased_exprs(
        n="coalesce(sum(n), 0)",
        total="sum(total)",
        squares="sum(squares)",
        lowest="min(lowest)",
        highest="max(highest)",
    )
    return totals.groupBy(*by).agg(*agg_exprs)


def with_global_mean(totals: DataFrame) -> tuple[DataFrame, int, float | None]:
    """Materialise `totals` and return it with the rating count and global mean, computed in the same pass."""
    materialised, metrics = materialise_with_metrics(
        totals, "totals", n_ratings="sum(n)", mu="sum(total) / sum(n)"
    )
    return materialised, metrics["n_ratings"] or 0, metrics["mu"]


def aggregate_genre_rows(
    movie_totals: DataFrame, movies: DataFrame, by: str
) -> DataFrame:
    """Aggregate genre rows by `genre` or `release_year`, exploding movie totals rather than individual ratings."""
    joined = movie_totals.join(
        build_genre_catalogue(movies), get_catalogue_join_keys(movies)
    )
    return merge_totals(joined.selectExpr("*", "explode(genre_list) AS genre"), [by])


def aggregate_by_week(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate genre rows by `rating_week`. Rows without a timestamp are grouped under null."""
    weighted = lookup(
        rated(ratings), genre_weights(movies), get_catalogue_join_keys(movies), "inner"
    )
    return aggregate_ratings(with_week(weighted), ["rating_week"], weight="weight")
