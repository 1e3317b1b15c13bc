import numpy as np
import pytest
from halfstar.models.fitting import fit_movie_user_model
from halfstar.models.personal import fit_popularity_weight
from halfstar.models.recommend import recommend_unseen
from halfstar.queries import modelling_sql
from halfstar.sources.tables import read_tables, create_small_df
from tests.support import assert_same_rows, rows, run_sql


def like_rate_over_slope(ratings):
    return (
        np.mean(ratings >= 4) / np.polyfit(ratings, (ratings >= 4).astype(float), 1)[0]
    )


def brute_force_recommendations(model, ratings, movies, popularity_weight):
    seen = {
        (row.user_id, row.movie_id)
        for row in ratings.collect()
        if row.rating is not None
    }

    def collect_weights(ids, weights):
        weights = {row[0]: row.weights for row in weights.collect()}
        return [
            (key, np.array(weights.get(key, [0.0] * (model.rank + 1))))
            for (key,) in rows(ids.distinct())
        ]

    popularity_boosts = {
        movie.movie_id: popularity_weight * np.log1p(movie.n)
        for movie in model.movies.collect()
    }
    catalogue = collect_weights(movies.select("movie_id"), model.movies)
    for user_id, user in collect_weights(ratings.select("user_id"), model.users):
        scores = [
            (
                model.mu
                + user[0]
                + movie[0]
                + movie[1:] @ user[1:]
                + popularity_boosts.get(movie_id, 0),
                -movie_id,
            )
            for movie_id, movie in catalogue
            if (user_id, movie_id) not in seen
        ]
        for rank, (score, negated_id) in enumerate(
            sorted(scores, reverse=True)[:10], 1
        ):
            yield user_id, rank, -negated_id, pytest.approx(score)


@pytest.mark.parametrize("shortlist_size", [1, 12])
def test_recommendations_are_exact_when_shortlist_is_exhausted(
    spark, awkward_data, monkeypatch, shortlist_size
):
    monkeypatch.setattr("halfstar.models.recommend.POSITIONS_PER_ROW", 7)
    ratings, movies = read_tables(spark, awkward_data, "ratings", "movies")
    actual = recommend_unseen(
        fit_movie_user_model(ratings), ratings, movies, shortlist_size=shortlist_size
    )
    assert_same_rows(
        actual, run_sql(awkward_data, modelling_sql.RECOMMEND_UNSEEN_MOVIES)
    )


@pytest.mark.parametrize(
    ("stars", "weight"),
    [
        ([3.0, 5.0, None], 1),
        ([3.0, 3.0, 3.0, 4.0], 0.25),
        ([4.0, 5.0], 0),
        ([1.0, 3.5], 0),
        ([4.0], 0),
        ([], 0),
    ],
)
def test_popularity_weight_is_like_rate_over_regression_slope(spark, stars, weight):
    ratings = create_small_df(spark, [(value,) for value in stars], "rating DOUBLE")
    assert fit_popularity_weight(ratings) == pytest.approx(weight)
