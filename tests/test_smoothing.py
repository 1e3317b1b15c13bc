import numpy as np
import pytest

from halfstar.operators.smoothing import smooth_trend
from halfstar.queries import profiling, steps_sql
from halfstar.sources.tables import create_small_df
from tests.support import assert_same_rows, rows, run_sql


def series(spark, values):
    return create_small_df(
        spark,
        [("one", x, y) for x, y in enumerate(values, 1)],
        "name STRING, x INT, y DOUBLE",
    )


def fit_reference_curve(x, y):
    """Return a reference LOESS curve as `x, fit, lo, hi`, solving one weighted least-squares problem per point."""

    def compute_smoother_weights(target):
        bandwidth = np.sort(np.abs(x - target))[int(0.75 * len(x)) - 1]
        z = (x - target) / bandwidth
        sqrt_weights = np.sqrt(np.clip(1 - np.abs(z) ** 3, 0, None) ** 3)
        return np.linalg.pinv(np.vander(z, 3) * sqrt_weights[:, None])[2] * sqrt_weights

    grid = np.linspace(x.min(), x.max(), 80)
    grid_weights = np.array([compute_smoother_weights(target) for target in grid])
    residual_matrix = np.eye(len(x)) - np.array(
        [compute_smoother_weights(target) for target in x]
    )
    residual_std = np.linalg.norm(residual_matrix @ y) / np.linalg.norm(residual_matrix)
    fit = grid_weights @ y
    margin = 1.96 * residual_std * np.linalg.norm(grid_weights, axis=1)
    return np.column_stack([grid, fit, fit - margin, fit + margin])


def test_smooth_trend_matches_known_values(spark):
    curve = smooth_trend(
        series(spark, [3, 3.5, 3, 4, 4.5, 4, 3.5, 3.5, 3, 2.5, 3, 3.5]),
        ["name"],
        points=3,
    )
    expected = [(1, 2.925603), (6.5, 3.944070), (12, 3.386840)]
    np.testing.assert_allclose(rows(curve.select("x", "fit")), expected, atol=1e-6)


@pytest.mark.parametrize(
    ("length", "has_fit", "has_band"),
    [(1, False, False), (5, False, False), (7, True, False), (8, True, True)],
)
def test_smooth_trend_returns_nulls_for_short_series(spark, length, has_fit, has_band):
    curve = smooth_trend(
        series(spark, [x * x for x in range(1, length + 1)]), ["name"]
    ).collect()
    assert len(curve) == 80
    for point in curve:
        assert point.fit == (pytest.approx(point.x**2) if has_fit else None)
        assert point.lo == (pytest.approx(point.fit) if has_band else None)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_trend_curves_match_reference_least_squares(spark, data, request):
    folder = request.getfixturevalue(data)
    bands = profiling.smooth_trend_bands(spark, folder)
    curves = bands.toPandas().sort_values("point_no").groupby(["axis", "series"])
    points = (
        run_sql(folder, steps_sql.FILTER_RANGE).to_pandas().groupby(["axis", "series"])
    )
    assert curves.ngroups == points.ngroups == 4
    for key, group in points:
        expected = fit_reference_curve(group.x.to_numpy(), group.y.to_numpy())
        np.testing.assert_allclose(
            curves.get_group(key)[["x", "fit", "lo", "hi"]], expected, rtol=1e-7
        )
    for axis, query in {
        "week": profiling.smooth_weekly_trends,
        "release": profiling.smooth_release_trends,
    }.items():
        assert_same_rows(
            query(spark, folder),
            bands.where(f"axis = '{axis}'").drop("axis", "lo", "hi"),
        )
