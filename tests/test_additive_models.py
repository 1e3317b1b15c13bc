"""Tests for the single-pass additive models on a hand-computable example, plus their tuning and evaluation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import baseline_error, rmse
from halfstar.models.fitting import fit_movie_model, fit_movie_user_model, movie_sums
from halfstar.models.genre_fit import fit_full_model
from halfstar.models.tuning import (
    SEARCH_NODES,
    param_grid,
    sweep_genre_model,
    sweep_movie_user,
    tuning_curve,
)
from halfstar.queries import evaluating, evaluating_sql
from halfstar.queries.shared_sql import (
    HOLDOUT_CTE,
    TRAIN_CTE,
    tuning_curve_sql,
    fitted,
    genre_rows,
    lambda_grid_sql,
    score_rows_sql,
)
from halfstar.sources.tables import SCHEMAS, create_small_df
from tests.support import (
    compute_additive_predictions,
    assert_same_rows,
    root_mean_square,
    rows,
    run_sql,
)

MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta (1995)", "Drama"),
    (3, "Gamma (2001)", "Comedy|Drama"),
    (4, "Delta (2007)", "(no genres listed)"),
]
TRAIN = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 4.0),
    (2, 3, 2.0),
    (3, 2, 4.0),
    (3, 3, 2.5),
    (3, 4, 4.0),
]
TEST = [(1, 3, 3.0), (2, 2, 3.5), (3, 1, 4.5)]
RATING_TRIPLE_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


@pytest.fixture
def movies(spark):
    return create_small_df(spark, MOVIES, SCHEMAS["movies"])


@pytest.fixture
def train(spark):
    return create_small_df(spark, TRAIN, RATING_TRIPLE_SCHEMA)


@pytest.fixture
def held(spark):
    return create_small_df(spark, TEST, RATING_TRIPLE_SCHEMA)


def effects(model, term):
    return [effect for _, _, effect in rows(model.effects[term])]


def test_models_without_genres(train, held):
    assert rows(baseline_error(train, held)) == [pytest.approx((3.5, 3.5, 3, 0.645497))]
    assert effects(fit_movie_model(train, lam=0), "movie") == pytest.approx(
        [1, 0, -5 / 4, 1 / 2]
    )
    model = fit_movie_user_model(train, lam=1)
    assert effects(model, "movie") == pytest.approx([2 / 3, 0, -5 / 6, 1 / 4])
    assert effects(model, "user") == pytest.approx([1 / 9, -5 / 18, 7 / 48])
    assert rmse(model.predict(held)).first().strict_rmse == pytest.approx(
        0.232163, abs=1e-6
    )


def test_full_model_save_load_round_trip(spark, train, movies, held, tmp_path):
    fit_full_model(train, movies, lam=1).save(str(tmp_path))
    model = AdditiveModel.load(spark, str(tmp_path))
    assert (model.mu, model.n_ratings, model.lam) == (3.5, 7, 1)
    assert effects(model, "movie") == pytest.approx([4 / 5, 0, -1])
    assert effects(model, "user") == pytest.approx([9 / 40, -8 / 25, 1 / 8])
    assert effects(model, "genre") == pytest.approx([33 / 200, 19 / 500, -131 / 1000])
    assert effects(model, "year") == pytest.approx([31 / 375, -53 / 500])
    with_unseen_user_df = held.union(
        create_small_df(spark, [(4, 1, 4.0)], RATING_TRIPLE_SCHEMA)
    )
    assert rows(rmse(model.predict(with_unseen_user_df, movies))) == [
        (7, 5, pytest.approx(0.330866, abs=1e-6), None)
    ]
    with pytest.raises(ValueError, match="catalogue"):
        model.predict(held)


def test_partially_overwritten_model_fails_to_load(spark, train, tmp_path):
    model = fit_movie_user_model(train)
    model.save(str(tmp_path))
    failing_df = model.effects["user"].selectExpr(
        "user_id", "n", "double(raise_error('stop')) AS effect"
    )
    with pytest.raises(PySparkException):
        replace(model, effects={**model.effects, "user": failing_df}).save(
            str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        AdditiveModel.load(spark, str(tmp_path))


def test_sweep_matches_separate_fits(train, movies, held):
    curve = rows(sweep_genre_model(train, movies, held, [0, 1, 2, 13]))
    assert [row[2] for row in curve] == pytest.approx(
        [0.493502, 0.330866, 0.282469, 0.406805], abs=1e-6
    )
    assert [row[3] for row in curve] == [False, False, True, False]


def test_large_catalogue_plan_matches_reference_tuning_curve(
    spark_at_scale, awkward_data, monkeypatch
):
    monkeypatch.setattr("halfstar.models.genre_fit.MANY_MOVIES", 0)
    actual_df = evaluating.lambda_sweep_full(spark_at_scale, awkward_data)
    assert_same_rows(actual_df, run_sql(awkward_data, evaluating_sql.LAMBDA_SWEEP_FULL))


def test_tuning_curve_breaks_ties_by_smallest_lambda(spark):
    errors_df = create_small_df(
        spark,
        [(1, 4, 1), (2, 4, 1), (9, 4, 0)],
        "lam DOUBLE, n_scored BIGINT, squared_error DOUBLE",
    )
    assert rows(tuning_curve(errors_df, lam=[0, 1, 2])) == [
        (0, 0, None, False),
        (1, 4, 0.5, True),
        (2, 4, 0.5, False),
    ]


def test_job_count_does_not_grow_with_grid_size(spark, train, held):
    def count_jobs(lambdas):
        job_group = f"sweep over {len(lambdas)} lambdas"
        spark.sparkContext.setJobGroup(job_group, job_group)
        sweep_movie_user(movie_sums(train), train, held, lambdas).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(param_grid(0, 10)) <= count_jobs(param_grid(0, 1)) + 1


@pytest.mark.parametrize("nodes", [SEARCH_NODES, 9], ids=["interpolated", "measured"])
def test_lambda_search_reaches_fine_grid_minimum(
    spark, awkward_data, monkeypatch, nodes
):
    monkeypatch.setattr("halfstar.models.tuning.SEARCH_NODES", nodes)
    lam, n_scored, best_rmse = evaluating.search_best_lambda(
        spark, awkward_data
    ).first()
    grid_sql = (
        f"(FROM {lambda_grid_sql(0, 30, 0.2)} UNION SELECT CAST('{lam}' AS DOUBLE))"
    )
    sql = f"WITH {TRAIN_CTE}, {HOLDOUT_CTE}, {fitted(genre_rows('train'), 4, grid_sql)} {tuning_curve_sql(score_rows_sql(genre_rows('held'), 4), grid_sql)}"
    reference_curve = run_sql(awkward_data, sql).to_pandas().set_index("lam")
    assert 0 <= lam <= 30
    assert (n_scored, best_rmse) == (
        reference_curve.n_scored[lam],
        pytest.approx(reference_curve.rmse[lam], abs=1e-10),
    )
    assert best_rmse <= reference_curve.rmse.min() + 1e-8


def test_bootstrap_interval_agrees_with_standard_error(spark, medium_data):
    predictions = compute_additive_predictions(medium_data)
    errors = (predictions.rating - predictions.prediction).dropna()
    half_width = 0.98 * np.square(errors).sem() / root_mean_square(errors)
    interval_df = evaluating.bootstrap_error_interval(spark, medium_data)
    n_scored, actual_rmse, lower, upper = interval_df.first()
    assert (n_scored, actual_rmse) == (
        len(errors),
        pytest.approx(root_mean_square(errors)),
    )
    assert (actual_rmse - lower, upper - actual_rmse) == pytest.approx(
        (half_width, half_width), rel=0.3
    )
    assert_same_rows(
        evaluating.bootstrap_error_interval(spark, medium_data), interval_df
    )
