"""Tests for the shuffle volume of the lookup joins used by the joint fits."""

from halfstar.operators.joins import RepeatedLookups
from tests.made_up import make_dense_ratings
from tests.support import count_shuffled_rows


def test_user_and_movie_lookups_share_one_ratings_shuffle(spark_at_scale):
    ratings = make_dense_ratings(spark_at_scale)
    totals = []

    def join_on_each_key():
        with RepeatedLookups(ratings) as lookups:
            for join_key, group_key in (
                ("movie_id", "user_id"),
                ("user_id", "movie_id"),
            ):
                lookup_df = spark_at_scale.range(600).selectExpr(
                    f"id AS {join_key}", "1 AS one"
                )
                totals.append(
                    sum(
                        n
                        for _, n in lookups.join(lookup_df, join_key)
                        .groupBy(group_key)
                        .sum("one")
                        .collect()
                    )
                )

    assert (
        ratings.count()
        <= count_shuffled_rows(spark_at_scale, join_on_each_key)
        < 1.3 * ratings.count()
    )
    assert totals == [ratings.count()] * 2
