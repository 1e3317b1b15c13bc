"""Tests that check queries on small synthetic datasets against hand-calculated results."""

import hashlib
from itertools import count, product
from math import log2, sqrt

import pytest

from halfstar.operators.trends import AxisLimits
from halfstar.plans.lists import get_liked_movies, list_quality
from halfstar.queries import evaluating, loading, modelling, profiling, steps
from halfstar.sources.tables import read_tables, create_small_df
from tests.made_up import NEW_YEAR, write_tables
from tests.support import rows

END_OF_2020, WEEK = 1_609_459_199, 604_800
MOVIES = [
    (1, "A (1990)", "Noir|Farce"),
    (2, "B (2000)", "Noir"),
    (3, "C", "(no genres listed)"),
]
# The global mean is 3. Deviations from it sum to +3 for movie 1, +2 for user 1, -3 for movie 2 and -2 for user 2.
TWO_BY_TWO_RATINGS = [
    (1, 1, 5.0, END_OF_2020),
    (1, 2, 3.0, END_OF_2020),
    (2, 1, 4.0, END_OF_2020),
    (2, 2, 0.0, END_OF_2020),
]
# With d = 3 / (2 + movie lambda) + 2 / (2 + user lambda), the errors are |1 - d| and |2 - d|. User 9 is a cold-start user.
LATER_RATINGS = [
    (1, 1, 4.0, END_OF_2020 + 1),
    (2, 2, 1.0, END_OF_2020 + 1),
    (9, 1, 3.0, END_OF_2020 + 1),
]


@pytest.fixture
def data(tmp_path):
    def write_dataset(ratings, new_ratings=LATER_RATINGS, movies=MOVIES):
        messages = [
            (message_id, *rating, NEW_YEAR)
            for message_id, rating in enumerate(new_ratings)
        ]
        return write_tables(
            tmp_path, ratings=ratings, movies=movies, new_ratings=messages
        )

    return write_dataset


def approx_rows(*expected):
    return [pytest.approx(row) for row in expected]


def test_audit_ratings(spark, data):
    ratings = [
        *[(1, 1, None, None)] * 3,
        (1, 1, 3.75, 5),
        (1, 3, 5.0, None),
        (2, 3, 5.5, 5),
        (2, 7, 0.0, 5),
    ]
    violations = {
        "null_rating": 3,
        "null_time": 4,
        "off_scale": 2,
        "repeated_row": 2,
        "repeated_pair": 3,
    }
    violations |= {"unknown_movie": 1, "no_genre": 2, "no_year": 2}
    assert rows(loading.audit_ratings(spark, data(ratings))) == sorted(
        (*violation, 7) for violation in violations.items()
    )


def test_variance_by_factor(spark, data):
    # The total sum of squares is 14 for the ratings and 17.5 for the exploded genre rows (5, 5, 3, 4, 4, 0).
    ratings_with_null_times = [
        *TWO_BY_TWO_RATINGS[:2],
        *[(*rating[:3], None) for rating in TWO_BY_TWO_RATINGS[2:]],
    ]
    assert rows(
        profiling.variance_by_factor(spark, data(ratings_with_null_times))
    ) == approx_rows(
        ("genre", 6, 2, 3 / 17.5),
        ("movie", 4, 2, 9 / 14),
        ("user", 4, 2, 4 / 14),
        ("week", 6, 2, 25 / 6 / 17.5),
        ("year", 6, 2, 12 / 17.5),
    )


def test_popularity_correlations(spark, data):
    # The movies' (log10 rating count, mean rating) points are (0, 2), (1, 4) and (2, 3). Every user has one rating.
    ratings = [
        (user_id, *rating, 0)
        for user_id, rating in enumerate(
            [(1, 2.0), *[(2, 4.0)] * 10, *[(3, 3.0)] * 100]
        )
    ]
    actual = rows(profiling.popularity_correlations(spark, data(ratings)))
    assert actual == approx_rows(
        ("movie", 3, 0.5, 0.5, 2.5), ("user", 111, None, None, None)
    )


def test_cross_validate_lambda(spark, data):
    def get_fold_ids(offset):
        keys = (
            f"{user_id + offset}:{movie_id}".encode()
            for user_id, movie_id in product((1, 2), repeat=2)
        )
        return {int(hashlib.md5(key).hexdigest()[:8], 16) % 5 for key in keys}

    # With each rating in its own fold and no regularisation, the predictions are 5.5, 0.5, 3.5 and 2.5 respectively.
    offset = next(offset for offset in count() if len(get_fold_ids(offset)) == 4)
    curve = rows(
        evaluating.cross_validate_lambda(
            spark,
            data([(user_id + offset, *rest) for user_id, *rest in TWO_BY_TWO_RATINGS]),
        )
    )
    assert curve[0][:3] == pytest.approx((0, 4, sqrt(13 / 4)))


def test_yearly_backtest(spark, data):
    actual = rows(
        evaluating.yearly_backtest(
            spark, data([*TWO_BY_TWO_RATINGS, *LATER_RATINGS, (1, 1, 0.0, None)])
        )
    )
    assert actual == approx_rows((2021, 4, 3, 2, sqrt(1 / 2)))


def test_tune_separate_lambdas(spark, data):
    # RMSE is minimised at d = 1.5, reached by both (movie lambda, user lambda) pairs (1, 2) and (4, 0).
    curve = rows(evaluating.tune_separate_lambdas(spark, data(TWO_BY_TWO_RATINGS)))
    assert [row for row in curve if row[3] < 0.500001] == approx_rows(
        (1, 2, 2, 0.5, True), (4, 0, 2, 0.5, False)
    )


@pytest.mark.parametrize(("copies", "support", "d"), [(1, 1, 5 / 5), (5, 10, 25 / 13)])
def test_error_by_support(spark, data, copies, support, d):
    expected_rmses = sqrt((1.5**2 + 0.5**2) / 2), sqrt(
        ((1 - d) ** 2 + (2 - d) ** 2) / 2
    )
    actual = rows(evaluating.error_by_support(spark, data(TWO_BY_TWO_RATINGS * copies)))
    assert actual == approx_rows(
        ("movie", support, 2, *expected_rmses), ("user", support, 2, *expected_rmses)
    )


def test_error_by_genre(spark, data):
    movie_effect_1, movie_effect_2 = 6 / 17, -3 / 15
    user_effect_1 = (4 - 2 * movie_effect_1 - movie_effect_2) / 16
    user_effect_2 = (-1 - 2 * movie_effect_1 - movie_effect_2) / 16
    residual_sum_1 = 3 - 2 * movie_effect_1 - user_effect_1 - user_effect_2
    residual_sum_2 = -3 - 2 * movie_effect_2 - user_effect_1 - user_effect_2
    noir_effect = (residual_sum_1 + residual_sum_2) / 17
    farce_effect = residual_sum_1 / 15
    year_effect_1 = (residual_sum_1 - noir_effect - farce_effect) / 2
    year_effect_2 = residual_sum_2 / 2 - noir_effect
    error_1 = 1 - movie_effect_1 - user_effect_1 - year_effect_1
    error_2 = -2 - movie_effect_2 - user_effect_2 - year_effect_2
    assert rows(
        evaluating.error_by_genre(spark, data(TWO_BY_TWO_RATINGS))
    ) == approx_rows(
        ("Farce", 2, 1, abs(error_1 - farce_effect)),
        (
            "Noir",
            3,
            2,
            sqrt(((error_1 - noir_effect) ** 2 + (error_2 - noir_effect) ** 2) / 2),
        ),
    )


def test_activity_effects(spark, data):
    # The user effects are 2/3 and -1, leaving six residuals of 1/3 and three of -1.
    data_dir = data(
        [(1, 1, 4.0, 0)] * 6 + [(2, 1, 1.0, 0)] * 3,
        new_ratings=[(1, 1, 5.0, 0), (2, 2, 5.0, 0)],
    )
    actual = rows(evaluating.activity_effects(spark, data_dir))
    assert actual == approx_rows(
        (0, 3, -1 / 2, 0, None, None), (10, 6, 2 / 9, 1, 4 / 3, 10 / 9)
    )


def test_best_movies_per_genre(spark, data):
    assert rows(
        modelling.best_movies_per_genre(
            spark, data([*TWO_BY_TWO_RATINGS, (1, 3, 3.0, 0)])
        )
    ) == approx_rows(
        ("Farce", 1, 1, "A (1990)", 2, 3.75),
        ("Noir", 1, 1, "A (1990)", 2, 3.75),
        ("Noir", 2, 2, "B (2000)", 2, 2.25),
    )


def test_count_series_excludes_weeks_above_axis_limit(spark, data):
    # Each rating of movie 1 explodes into 1,000 genre rows, and each rating of movie 2 into one.
    movies = [(1, "A (1990)", "|".join(["Noir"] * 1000)), MOVIES[1]]
    ratings = [
        (1, 1, 4.0, week * WEEK) for week in range(1, 10) for _ in range(150)
    ] + [(1, 2, 4.0, 9 * WEEK)]
    data_dir = data(ratings, movies=movies)
    assert [
        row.y
        for row in steps.filter_range(spark, data_dir)
        .filter("series = 'count'")
        .collect()
    ] == [150_000] * 8

    def get_last_day(query, *axis_limits):
        return (
            query(spark, data_dir, *axis_limits)
            .filter("series = 'count'")
            .selectExpr("max(x)")
            .first()[0]
        )

    for query in (profiling.smooth_weekly_trends, profiling.smooth_trend_bands):
        assert (
            get_last_day(query),
            get_last_day(query, AxisLimits(weekly_count=(0, 150_001))),
        ) == (8 * 7 + 3, 9 * 7 + 3)


def test_activity_bands_exclude_users_above_axis_limit(spark, data):
    data_dir = data([(1, 1, 4.0, 0)] * 1005 + [(2, 1, 2.0, 0)] * 1006)
    assert rows(profiling.user_activity_bands(spark, data_dir)) == [
        (1000, 1, 4, 0, 4, 4)
    ]
    assert [
        row[0]
        for row in rows(
            profiling.user_activity_bands(spark, data_dir, max_activity=1010)
        )
    ] == [1000, 1010]


def test_list_quality(spark, data):
    # The relevant movies are 3 and 4 for user 1, and 3 for user 2. The other ratings are for
    # already-rated movies, have an unknown user or movie, or fall below the like threshold.
    new_ratings = [
        (1, 3, 4.0),
        (1, 3, 5.0),
        (1, 4, 4.5),
        (1, 1, 5.0),
        (1, 8, 5.0),
        (2, 3, 4.0),
        (2, 4, 3.5),
        (9, 3, 5.0),
    ]
    data_dir = data(
        [*TWO_BY_TWO_RATINGS, (1, 4, None, 0)],
        [(*rating, 0) for rating in new_ratings],
        [*MOVIES, (4, "D", "")],
    )
    liked_df = get_liked_movies(
        *read_tables(spark, data_dir, "new_ratings", "ratings", "movies")
    )
    recommendations_df = create_small_df(
        spark,
        [(1, 1, 5), (1, 2, 3), (2, 1, 4), (7, 1, 3)],
        "user_id LONG, place INT, movie_id LONG",
    )
    user_1_ndcg = 1 / log2(3) / (1 + 1 / log2(3))
    assert rows(list_quality(recommendations_df, liked_df)) == approx_rows(
        (2, 1, 0.1 / 2, 0.5 / 2, user_1_ndcg / 2, 3)
    )
