"""Rounding, confidence intervals and statistics computed from additive aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs


def round_to_multiple(value: Column, step: float) -> Column:
    """Round to the nearest multiple of `step` using half-even rounding."""
    return F.bround(value / step) * step


def confidence_bounds(mean: str, se: str) -> list[Column]:
    """Return columns `lo` and `hi`, two standard errors below and above the mean."""
    return aliased_exprs(lo=f"{mean} - 2 * {se}", hi=f"{mean} + 2 * {se}")


def mean_deviation(mean: Column, mu: float | None) -> list[Column]:
    """Return columns `deviation` (absolute difference from `mu`) and `label` (signed difference to three decimals)."""
    difference = mean - F.lit(mu)
    return [
        F.abs(difference).alias("deviation"),
        F.bround(difference, 3).alias("label"),
    ]


def sample_sd(n: str, total: str, sum_squares: str) -> str:
    """Build SQL for the sample standard deviation, which is null for fewer than two values."""
    return f"IF({n} > 1, sqrt(greatest({sum_squares} - {total} * {total} / {n}, 0) / ({n} - 1)), NULL)"


def sum_squared_deviations(
    centre: str, n: str = "n", total: str = "residual", sum_squares: str = "squares"
) -> str:
    """Build SQL for the sum of (value - `centre`)^2 over `n` values, from their `total` and `sum_squares`."""
    return f"({sum_squares} - 2 * ({centre}) * {total} + {n} * ({centre}) * ({centre}))"


def root_mean_square(sum_squares: str, n: str) -> str:
    """Build SQL for the root mean square, which is null when there are no values."""
    return f"IF({n} > 0, sqrt(greatest({sum_squares}, 0) / {n}), NULL)"
