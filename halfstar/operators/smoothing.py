"""LOESS smoothing: local quadratic regression with tricube weights (Cleveland and Devlin, 1988)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CONFIDENCE_Z = 1.96
MIN_POINTS_FOR_BAND = 8
TARGET_BATCH_SIZE = 256


def _iter_smoother_weights(
    x: np.ndarray, targets: np.ndarray, n_neighbours: int
) -> Iterator[np.ndarray]:
    """Yield batches of smoother matrix rows that map the values at `x` to each target's fit (NaN if undefined).

    The quadratic uses a polynomial basis that is orthogonal under the weights. Unlike the normal
    equations, this stays numerically stable when a target is far from its neighbours.
    """
    for start in range(0, len(targets), TARGET_BATCH_SIZE):
        offsets = x - targets[start : start + TARGET_BATCH_SIZE, None]
        distances = np.abs(offsets)
        radius = np.partition(distances, n_neighbours - 1, axis=1)[
            :, n_neighbours - 1, None
        ]
        within_radius = distances < radius
        with np.errstate(divide="ignore", invalid="ignore"):
            weights = np.where(within_radius, (1 - (distances / radius) ** 3) ** 3, 0.0)
            # Append the target as a zero-weight point so each polynomial is also evaluated there.
            weights, z = (
                np.pad(values, ((0, 0), (0, 1)))
                for values in (weights, offsets / radius)
            )
            basis = []
            for degree in range(3):
                polynomial = z * basis[-1] if degree else np.ones_like(z)
                for basis_vector in basis:
                    polynomial = polynomial - basis_vector * (
                        weights * basis_vector * polynomial
                    ).sum(axis=1, keepdims=True)
                basis.append(
                    polynomial
                    / np.sqrt((weights * polynomial**2).sum(axis=1, keepdims=True))
                )
            smoother_rows = (
                weights * sum(polynomial * polynomial[:, -1:] for polynomial in basis)
            )[:, :-1]
        smoother_rows[within_radius.sum(axis=1) < 3] = np.nan
        yield smoother_rows


def _compute_residual_sd(x: np.ndarray, y: np.ndarray, n_neighbours: int) -> float:
    if len(x) < MIN_POINTS_FOR_BAND:
        return np.nan
    rss = degrees_of_freedom = row_offset = 0
    for smoother_rows in _iter_smoother_weights(x, x, n_neighbours):
        residual_rows = np.eye(len(smoother_rows), len(x), row_offset) - smoother_rows
        rss += np.square(residual_rows @ y).sum()
        degrees_of_freedom += np.square(residual_rows).sum()
        row_offset += len(smoother_rows)
    return float(np.sqrt(rss / degrees_of_freedom))


def smooth_trend(
    series: DataFrame,
    by: Sequence[str],
    span: float = 0.75,
    points: int = 80,
    with_band: bool = True,
) -> DataFrame:
    """Smooth each `x, y` series to `point_no, x, fit` on a uniform grid, with an optional 95% band `lo, hi`.

    Each series is fitted in one task, so pass aggregates by calendar period, whose length is bounded
    by the date range rather than data volume. `span` is the fraction of points used in each local fit.
    """

    def smooth_group(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("x")
        x = table["x"].to_numpy()
        y = table["y"].to_numpy()
        n_neighbours = max(int(span * len(x)), 1)
        grid = x[0] + np.arange(points) * (x[-1] - x[0]) / (points - 1)
        smoother_matrix = np.vstack(list(_iter_smoother_weights(x, grid, n_neighbours)))
        fit = smoother_matrix @ y
        curve = {"point_no": np.arange(points, dtype=np.int32), "x": grid, "fit": fit}
        if with_band:
            margin = (
                CONFIDENCE_Z
                * _compute_residual_sd(x, y, n_neighbours)
                * np.linalg.norm(smoother_matrix, axis=1)
            )
            curve |= {"lo": fit - margin, "hi": fit + margin}
        key_cols = {
            name: pa.repeat(value, points) for name, value in zip(by, key, strict=True)
        }
        return pa.table(
            key_cols
            | {
                name: pa.array(values, from_pandas=True)
                for name, values in curve.items()
            }
        )

    valid_points = series.where("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        *by, "double(x) AS x", "double(y) AS y"
    )
    key_fields = [f"{name} {dtype}" for name, dtype in valid_points.dtypes[: len(by)]]
    schema = ", ".join(
        [
            *key_fields,
            "point_no INT, x DOUBLE, fit DOUBLE",
            *["lo DOUBLE, hi DOUBLE"] * with_band,
        ]
    )
    return valid_points.groupBy(*by).applyInArrow(smooth_group, schema)
