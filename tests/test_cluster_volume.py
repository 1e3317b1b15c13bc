"""Tests for the shuffle volume of the cluster model's residual aggregation."""

from halfstar.functions.sql import aliased_exprs
from halfstar.models.cluster_effects import _residual_sums
from halfstar.models.genre_fit import fit_full_model
from tests.made_up import make_dense_movies, make_dense_ratings
from tests.support import assert_same_rows, count_shuffled_rows


def test_residual_aggregation_shuffles_ratings_once(spark_at_scale, tmp_path):
    ratings_df = make_dense_ratings(spark_at_scale)
    movies_df = make_dense_movies(spark_at_scale)
    results = []
    base_model = fit_full_model(ratings_df, movies_df).save(f"{tmp_path}/base")

    def collect_residual_sums():
        results.append(
            _residual_sums(base_model, ratings_df, movies_df, ratings_df).toArrow()
        )

    assert (
        2 * ratings_df.count()
        <= count_shuffled_rows(spark_at_scale, collect_residual_sums)
        < 2.4 * ratings_df.count()
    )
    agg_exprs = aliased_exprs(m="count(*)", fitted="sum(rating - prediction)")
    expected_df = (
        base_model.predict(ratings_df, movies_df)
        .groupBy("user_id", "genre")
        .agg(*agg_exprs)
    )
    assert_same_rows(results[0].select(expected_df.columns), expected_df)
