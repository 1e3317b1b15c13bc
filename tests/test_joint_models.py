"""Tests comparing the iterative fits with a dense ridge regression."""

import numpy as np
import pandas as pd
import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.models.genre_fit import fit_genre_model
from halfstar.models.joint import fit_joint_model
from halfstar.models.joint_full import minimise_loss, compute_single_pass_loss
from halfstar.models.linear import solve_symmetric
from halfstar.queries import modelling, modelling_sql
from halfstar.sources.tables import read_table, read_tables, create_small_df
from tests.made_up import write_tables
from tests.support import genre_rows, load_rating_history, rows, run_sql


class DenseProblem:
    """Reference ridge regression with one indicator column per effect, named `<term>_<key>`."""

    def __init__(self, keys: dict[str, pd.Series], centred: pd.Series, lam: float):
        self.design = pd.get_dummies(
            pd.DataFrame(keys).astype("string").fillna("none"), dtype=float
        )
        self.penalties = np.where(self.design.columns.str.startswith("year_"), 0, lam)
        self.centred = centred

    def best(self) -> pd.Series:
        gram = self.design.T @ self.design + np.diag(self.penalties)
        return pd.Series(
            np.linalg.solve(gram, self.design.T @ self.centred), self.design.columns
        )

    def loss_and_rmse(self, effects: pd.Series) -> tuple[float, float]:
        sq_errors = np.square(self.centred - self.design @ effects)
        return sq_errors.sum() + self.penalties @ np.square(
            effects[self.design.columns]
        ), np.sqrt(sq_errors.mean())


def index_effects_by_name(effect_rows: pd.DataFrame) -> pd.Series:
    return effect_rows.set_index(
        effect_rows.term + "_" + effect_rows.iloc[:, 1].astype(str)
    ).effect


def build_full_problem(folder: str) -> DenseProblem:
    data = genre_rows(folder).astype({"release_year": "Int64"})
    keys = {
        "movie": data.movie_id,
        "user": data.user_id,
        "genre": data.genre,
        "year": data.release_year,
    }
    return DenseProblem(
        keys, data.rating - load_rating_history(folder).rating.mean(), lam=13
    )


@pytest.fixture
def islands(tmp_path):
    """Write dense, disconnected user-movie groups, on which alternating least squares converges very slowly."""
    pairs = [
        (10 * group + user, 10 * group + movie)
        for group in range(4)
        for user in range(3)
        for movie in range(2)
    ]
    ratings = [
        (user, movie, (user % 7 + movie % 4) / 2, 0)
        for user, movie in pairs
        for _ in range(20 + 9 * user)
    ]
    return write_tables(tmp_path, ratings=ratings)


@pytest.mark.parametrize(
    ("session", "data"),
    [("spark", "small_data"), ("spark_at_scale", "awkward_data"), ("spark", "islands")],
)
def test_joint_effects_are_within_tolerance_of_the_optimum(session, data, request):
    folder = request.getfixturevalue(data)
    ratings = load_rating_history(folder)
    keys = {"movie": ratings.movie_id, "user": ratings.user_id}
    expected = DenseProblem(keys, ratings.rating - ratings.rating.mean(), lam=3).best()
    actual = modelling.joint_movie_user_effects(
        request.getfixturevalue(session), folder
    ).toPandas()
    assert len(actual) == len(expected)
    assert (index_effects_by_name(actual) - expected).abs().max(skipna=False) <= 1e-3
    assert actual.n.sum() == 2 * len(ratings)
    np.testing.assert_allclose(
        actual.expected_rating - actual.effect, ratings.rating.mean()
    )


def test_joint_fit_raises_when_not_converged(spark, small_data):
    with pytest.raises(RuntimeError, match="only within"):
        fit_joint_model(read_table(spark, small_data, "ratings"), max_steps=1)


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "small_data"), ("spark_at_scale", "awkward_data")]
)
def test_stored_joint_model_matches_reported_loss_and_is_near_optimal(
    session, data, request, tmp_path
):
    spark = request.getfixturevalue(session)
    folder = request.getfixturevalue(data)
    problem = build_full_problem(folder)
    reported = {
        row[0]: row[1:]
        for row in modelling.joint_full_model(spark, folder, str(tmp_path)).collect()
    }
    stored = AdditiveModel.load(spark, f"{tmp_path}/model").effect_rows().toPandas()
    single_pass = (
        run_sql(folder, modelling_sql.FIT_FULL_MODEL)
        .to_pandas()
        .query("term != 'mean'")
    )
    for method, effects in {"joint": stored, "single_pass": single_pass}.items():
        expected = (
            len(problem.centred),
            *problem.loss_and_rmse(index_effects_by_name(effects)),
        )
        assert reported[method] == pytest.approx(expected, rel=1e-9)
    assert reported["joint"][1] <= min(
        1.001 * problem.loss_and_rmse(problem.best())[0], reported["single_pass"][1]
    )


def test_fit_converges_with_heavily_duplicated_user_movie_pair(spark, tmp_path):
    base_ratings = [
        (user, movie, (user * 3 + movie * 5) % 9 / 2, 0)
        for user in range(12)
        for movie in range(8)
    ]
    movies = [
        (movie, f"Movie ({1990 + movie % 2})", "Noir|Farce" if movie % 3 else "Noir")
        for movie in range(8)
    ]
    folder = write_tables(
        tmp_path, ratings=base_ratings * 10 + [(1, 1, 5.0, 0)] * 30_000, movies=movies
    )
    ratings, catalogue = read_tables(spark, folder, "ratings", "movies")
    fit = minimise_loss(
        ratings,
        catalogue,
        compute_single_pass_loss(fit_genre_model(ratings, catalogue)),
        max_passes=8,
    )
    problem = build_full_problem(folder)
    assert fit.loss == pytest.approx(problem.loss_and_rmse(problem.best())[0], rel=1e-3)


def test_tighter_tolerance_converges_closer_to_minimum_loss(spark, small_data):
    ratings, movies = read_tables(spark, small_data, "ratings", "movies")
    baseline = compute_single_pass_loss(fit_genre_model(ratings, movies))
    problem = build_full_problem(small_data)
    min_loss, _ = problem.loss_and_rmse(problem.best())
    assert minimise_loss(
        ratings, movies, baseline, tolerance=1e-6
    ).loss == pytest.approx(min_loss, rel=1e-6)


def test_fit_handles_movie_with_hundreds_of_genres(spark, tmp_path):
    ratings = [
        (user, movie, (user * 3 + movie * 5) % 9 / 2, 0)
        for user in range(10)
        for movie in range(4)
    ]
    genres = [
        "|".join(f"Odd {n}" for n in range(710)),
        "Noir|Odd 700",
        "Noir",
        "Farce|Odd 3",
    ]
    movies = [
        (movie, f"Movie ({1990 + movie % 2})", movie_genres)
        for movie, movie_genres in enumerate(genres)
    ]
    folder = write_tables(tmp_path, ratings=ratings, movies=movies)
    problem = build_full_problem(folder)
    joint = (
        modelling.joint_full_model(spark, folder, f"{tmp_path}/out")
        .where("method = 'joint'")
        .first()
    )
    stored = AdditiveModel.load(spark, f"{tmp_path}/out/model").effect_rows().toPandas()
    assert joint.loss == pytest.approx(
        problem.loss_and_rmse(index_effects_by_name(stored))[0], rel=1e-9
    )
    assert joint.loss <= 1.001 * problem.loss_and_rmse(problem.best())[0]


@pytest.mark.parametrize("block_size", [2, 5])
def test_solve_symmetric_is_independent_of_block_size(spark, monkeypatch, block_size):
    monkeypatch.setattr("halfstar.models.linear.BLOCK_SIZE", block_size)
    *factors, targets = np.random.default_rng(1).normal(size=(9, 5))
    matrix = np.transpose(factors) @ factors
    entries = [
        (f"x'{i}", f"x'{j}", value, targets[i])
        for (i, j), value in np.ndenumerate(matrix)
    ]
    solution = solve_symmetric(
        create_small_df(
            spark,
            entries,
            "name STRING, other STRING, coefficient DOUBLE, target DOUBLE",
        )
    )
    np.testing.assert_allclose(
        [row[-1] for row in rows(solution)], np.linalg.solve(matrix, targets)
    )
