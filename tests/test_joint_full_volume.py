"""Tests for the combined shuffle volume of the single-pass and joint fits of the four-effect model."""

from halfstar.plans.scoring import write_joint_model
from tests.made_up import make_dense_movies, make_dense_ratings
from tests.support import count_shuffled_rows


def test_single_pass_and_joint_fits_share_one_ratings_shuffle(spark_at_scale, tmp_path):
    ratings = make_dense_ratings(spark_at_scale, n_users=100).selectExpr(
        "*", "explode(sequence(1, 20)) AS copy"
    )
    movies = make_dense_movies(spark_at_scale)
    n_shuffled = count_shuffled_rows(
        spark_at_scale, lambda: write_joint_model(ratings, movies, str(tmp_path))
    )
    assert ratings.count() <= n_shuffled < 1.5 * ratings.count()
