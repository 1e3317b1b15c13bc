"""Tests for the shuffle volume of recommendation list evaluation."""

from halfstar.plans.lists import list_quality
from tests.support import count_shuffled_rows


def test_each_recommendation_list_is_shuffled_as_one_row(spark_at_scale):
    columns = "id DIV 10 AS user_id", "int(id % 10 + 1) AS place", "id % 10 AS movie_id"
    recommendations = spark_at_scale.range(5000).selectExpr(*columns)
    liked = spark_at_scale.range(480, 520).selectExpr(
        "id AS user_id", "id % 20 AS movie_id"
    )
    metrics = []
    n_shuffled = count_shuffled_rows(
        spark_at_scale,
        lambda: metrics.extend(list_quality(recommendations, liked).collect()),
    )
    # Each of the 500 lists is shuffled once for aggregation, and once more if the join is salted.
    assert n_shuffled // 500 in (1, 2)
    assert [(row.n_users, row.n_hits, row.n_movies) for row in metrics] == [
        (40, 10, 10)
    ]
