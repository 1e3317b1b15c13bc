"""Tests for aggregating per-user genre scores in partitions of bounded size."""

from halfstar.operators.affinity import genre_scores
from halfstar.operators.catalogue import explode_genres
from halfstar.operators.totals import aggregate_ratings
from tests.made_up import make_dense_movies, make_dense_ratings
from tests.support import assert_same_rows


def test_genre_scores_scale_partitions_with_input_and_fully_aggregate_hot_user(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.joins.ROWS_PER_LANE", 2000)
    user_expr = "IF(user_id % 3 = 0, 7, nullif(user_id, 5)) AS user_id"
    ratings = make_dense_ratings(spark_at_scale).selectExpr(
        user_expr, "nullif(movie_id, 2) AS movie_id", "rating"
    )
    movies = make_dense_movies(spark_at_scale, 38)
    scores = genre_scores(ratings, movies)
    expected = aggregate_ratings(explode_genres(ratings, movies), ["user_id", "genre"])
    assert_same_rows(scores, expected.select(*scores.columns))
    partition_ids = (
        scores.selectExpr("*", "spark_partition_id() AS task").toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.25
