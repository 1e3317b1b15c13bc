"""Tests for the per-iteration shuffle volume of the joint movie and user fit."""

import pytest

from halfstar.models.joint import fit_joint_model
from halfstar.operators.joins import RepeatedLookups
from tests.made_up import make_dense_ratings
from tests.support import assert_same_rows, count_shuffled_rows


def test_iteration_shuffles_only_movie_level_rows(spark_at_scale):
    ratings = make_dense_ratings(spark_at_scale, n_users=1000, n_movies=10)

    def fit(n_steps):
        with pytest.raises(RuntimeError, match="only within"):
            fit_joint_model(ratings, tolerance=0, max_steps=n_steps)

    baseline_count, one_step_count = (
        count_shuffled_rows(spark_at_scale, lambda n=n: fit(n)) for n in (0, 1)
    )
    assert 0 < one_step_count - baseline_count < 300


def test_join_and_sum_fully_aggregates_user_split_across_partitions(spark_at_scale):
    user_expr = "IF(user_id % 2 = 0, 7, nullif(user_id, 5)) AS user_id"
    ratings = make_dense_ratings(spark_at_scale).selectExpr(user_expr, "movie_id")
    lookup_df = spark_at_scale.range(38).selectExpr(
        "id AS movie_id", "id * id AS value"
    )
    joined = ratings.join(lookup_df, "movie_id")
    expected = joined.join(
        joined.groupBy("user_id").sum("value").toDF("user_id", "total"), "user_id"
    )
    with RepeatedLookups(ratings) as lookups:
        assert lookups.lanes.pieces
        assert_same_rows(
            lookups.join_and_sum(lookup_df, "movie_id", total="value").select(
                *expected.columns
            ),
            expected,
        )
