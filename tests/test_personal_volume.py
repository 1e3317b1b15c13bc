"""Tests for the shuffle volume of personalised recommendations."""

from halfstar.models.personal import _group_seen_by_block
from tests.made_up import make_dense_ratings
from tests.support import count_shuffled_rows


def test_grouping_seen_movies_shuffles_ratings_once(spark_at_scale):
    ratings = make_dense_ratings(spark_at_scale, n_users=3000, n_movies=6)
    ranked = spark_at_scale.range(6).selectExpr("id AS movie_id", "id + 1 AS position")
    n_shuffled = count_shuffled_rows(
        spark_at_scale, lambda: _group_seen_by_block(ratings, ranked, [(0, 2), (2, 8)])
    )
    assert ratings.count() <= n_shuffled < 1.1 * ratings.count()
