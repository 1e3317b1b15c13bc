"""Rating volume and mean rating over time, computed over genre rows (one per rating and genre)."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.sql import double
from halfstar.operators.smoothing import smooth_trend
from halfstar.operators.totals import aggregate_genre_rows, aggregate_by_week

Range = tuple[float, float]


class AxisLimits(NamedTuple):
    """Y-axis limits of the trend charts. Out-of-range points are excluded from smoothing.

    The default weekly count range suits about ten million ratings; widen it for larger datasets.
    """

    weekly_count: Range = (0, 150_000)
    mean_rating: Range = (3, 4.25)


DEFAULT_AXIS_LIMITS = AxisLimits()


def compute_trend_stats(totals: DataFrame, period_col: str) -> DataFrame:
    """Derive `n` and `mean_rating` from per-period totals."""
    return totals.selectExpr(period_col, "n", "total / n AS mean_rating")


def weekly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `rating_week, n, mean_rating`, omitting empty weeks and ratings without a timestamp."""
    return compute_trend_stats(
        aggregate_by_week(ratings.filter("rated_at IS NOT NULL"), movies), "rating_week"
    )


def release_trend(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `release_year, n, mean_rating`. Movies without a year form one group."""
    return compute_trend_stats(
        aggregate_genre_rows(movie_totals, movies, "release_year"), "release_year"
    )


def _null_outside_range_sql(column: str, limits: Range) -> str:
    return f"IF({column} BETWEEN {double(limits[0])} AND {double(limits[1])}, double({column}), NULL)"


def _build_series(
    trend: DataFrame, axis: str, x_expr: str, **y_exprs: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', double({x_expr}), {y_expr}" for name, y_expr in y_exprs.items()
    )
    points = trend.selectExpr(
        f"'{axis}' AS axis", f"stack({len(y_exprs)}, {stack_args}) AS (series, x, y)"
    )
    return points.filter("x IS NOT NULL AND y IS NOT NULL")


def build_weekly_series(
    trend: DataFrame, axes: AxisLimits = DEFAULT_AXIS_LIMITS
) -> DataFrame:
    """Unpivot a weekly trend into the chart series `count` and `mean`, with `x` in days since the Unix epoch."""
    count_sql = _null_outside_range_sql("n", axes.weekly_count)
    mean_sql = _null_outside_range_sql("mean_rating", axes.mean_rating)
    return _build_series(
        trend, "week", "unix_date(rating_week)", count=count_sql, mean=mean_sql
    )


def build_release_series(
    trend: DataFrame, axes: AxisLimits = DEFAULT_AXIS_LIMITS
) -> DataFrame:
    """Unpivot a release trend into the chart series `log_count` and `mean`, with the year as `x`."""
    mean_sql = _null_outside_range_sql("mean_rating", axes.mean_rating)
    return _build_series(
        trend, "release", "release_year", log_count="log10(n)", mean=mean_sql
    )


def fit_trend_curves(series: DataFrame) -> DataFrame:
    """Fit a smoothed curve to each series on a single axis, returning `series, point_no, x, fit`."""
    return smooth_trend(series, ["series"], with_band=False)


def trend_bands(
    weekly: DataFrame, by_release: DataFrame, axes: AxisLimits = DEFAULT_AXIS_LIMITS
) -> DataFrame:
    """Return all four smoothed curves with their confidence bands, keyed by `axis` and `series`."""
    return smooth_trend(
        build_weekly_series(weekly, axes).union(build_release_series(by_release, axes)),
        ["axis", "series"],
    )
