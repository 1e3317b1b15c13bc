import numpy as np
import pytest

from halfstar.operators.distributions import (
    compute_boxplot_stats,
    with_equal_width_bins,
    with_fixed_width_bins,
    compute_log_histogram,
)
from halfstar.queries import profiling
from halfstar.sources.tables import create_small_df
from tests.support import genre_rows, load_rating_history, rows


def numbers(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "x BIGINT")


def collect_bins(binned_df):
    return [bin_index for _, bin_index in rows(binned_df.select("x", "bin"))]


def assert_near_rank(value, values, prob, relative_error):
    ranks = np.flatnonzero(np.sort(values) == value) + 1
    assert np.abs(ranks - prob * len(values)).min() <= relative_error * len(values) + 1


def test_log_histogram_includes_empty_bins(spark):
    histogram = rows(compute_log_histogram(numbers(spark, 1, 1, 2, 10, 100, 1000), "x"))
    assert [row[0] for row in histogram] == list(range(30))
    assert {bin_index: n for bin_index, _, _, n in histogram if n} == {
        0: 2,
        3: 1,
        10: 1,
        19: 1,
        29: 1,
    }


def test_log_histogram_of_constant_values_has_one_bin(spark):
    assert rows(compute_log_histogram(numbers(spark, 7, 7), "x")) == [(0, 7, 7, 2)]


def test_bins_are_right_closed(spark):
    assert collect_bins(
        with_fixed_width_bins(numbers(spark, 1, 500, 501, 1500, 1501), "x", 1000)
    ) == [0, 0, 1, 1, 2]
    values = numbers(spark, 10, 20, 21, 30, 45, 60, 70, None)
    assert collect_bins(with_equal_width_bins(values, "x", 6)) == [
        1,
        1,
        2,
        2,
        4,
        5,
        6,
        None,
    ]
    assert rows(with_equal_width_bins(numbers(spark, 4), "x", 6)) == [(4, 1, 4, 4)]


def test_boxplot_whiskers_end_at_most_extreme_non_outliers(spark):
    points = numbers(spark, 1, 2, 3, 4, 5, 100).selectExpr("'all' AS name", "x")
    assert rows(compute_boxplot_stats(points, ["name"], "x")) == [
        ("all", 6, 1, 1, 2.25, 3.5, 4.75, 5, 100, 1)
    ]


def test_approx_activity_quantiles_are_within_rank_error(spark, medium_data):
    counts = load_rating_history(medium_data).groupby("user_id").size().to_numpy()
    quantiles = rows(profiling.approx_activity_quantiles(spark, medium_data))
    assert (quantiles[0], quantiles[-1]) == (
        (0, len(counts), counts.min()),
        (1, len(counts), counts.max()),
    )
    for prob, _, value in quantiles:
        assert_near_rank(value, counts, prob, 0.001)


def test_approx_boxplot_quartiles_are_within_rank_error(either_spark, medium_data):
    movie_stats = (
        load_rating_history(medium_data)
        .groupby("movie_id")
        .rating.agg(["size", "mean"])
    )
    means_by_bin = movie_stats.groupby(
        np.ceil((movie_stats["size"] - 500) / 1000).astype(int)
    )["mean"]
    boxes = profiling.approx_movie_boxplot(either_spark, medium_data).collect()
    assert len(boxes) == means_by_bin.ngroups
    for box in boxes:
        means = means_by_bin.get_group(box.bin)
        outlier_margin = 1.5 * (box.q3 - box.q1) + 1e-9
        assert (box.n_movies, box.min_mean, box.max_mean) == (
            len(means),
            means.min(),
            means.max(),
        )
        assert (
            box.n_outliers
            == (~means.between(box.q1 - outlier_margin, box.q3 + outlier_margin)).sum()
        )
        for prob, value in {0.25: box.q1, 0.5: box.median, 0.75: box.q3}.items():
            assert_near_rank(value, means.to_numpy(), prob, 0.005)


def test_approx_genre_audience_is_close_to_exact_counts(spark, medium_data):
    genres = genre_rows(medium_data).groupby("genre")
    audiences = profiling.approx_genre_audience(spark, medium_data).collect()
    assert len(audiences) == genres.ngroups
    for genre, n_ratings, n_users, n_movies in audiences:
        group = genres.get_group(genre)
        assert n_ratings == len(group)
        assert n_users == pytest.approx(group.user_id.nunique(), rel=0.05, abs=2)
        assert n_movies == pytest.approx(group.movie_id.nunique(), rel=0.05, abs=2)
