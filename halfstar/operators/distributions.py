"""Binning and summary statistics for histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_exprs
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import QUARTILES, compute_exact_quantiles
from halfstar.sources.scratch import materialise_with_metrics, measured

WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from pushing a value that lies exactly on a boundary across it.
EDGE_TOLERANCE = 1e-9


def compute_log_histogram(
    counts: DataFrame, column: str, n_bins: int = 30
) -> DataFrame:
    """Compute a log-scale histogram (`bin, lo, hi, n`) of positive group sizes, including empty bins.

    Bins are right-closed and centred on multiples of their width. Groups totalling N rows have at most
    sqrt(2N) distinct sizes, and only those are moved to a single partition to compute the range.
    """

    def bin_index_sql(size_sql: str) -> str:
        return f"CAST(IF(width = 0, 0, ceil(log10({size_sql}) / width - 0.5D - {double(EDGE_TOLERANCE)})) AS INT)"

    size_counts = counts.groupBy(column).agg(*aliased_exprs(_groups="count(*)"))
    sizes_with_range = size_counts.selectExpr(
        "*",
        f"min({column}) OVER () AS smallest",
        f"max({column}) OVER () AS largest",
        f"log10(max({column}) OVER () / min({column}) OVER ()) / {n_bins - 1} AS width",
    )
    # Explode the smallest size across all later bins with a zero count so that empty bins appear.
    last_bin_sql = bin_index_sql(f"IF({column} = smallest, largest, {column})")
    exploded = sizes_with_range.selectExpr(
        "*",
        f"posexplode(sequence({bin_index_sql(column)}, {last_bin_sql})) AS (steps, bin)",
    )
    return exploded.groupBy("bin").agg(
        *aliased_exprs(
            lo="min(IF(width = 0, smallest, pow(10, (bin - 0.5D) * width)))",
            hi="min(IF(width = 0, smallest, pow(10, (bin + 0.5D) * width)))",
            n="sum(IF(steps = 0, _groups, 0))",
        )
    )


def with_fixed_width_bins(df: DataFrame, column: str, width: float) -> DataFrame:
    """Add `bin, lo, hi` for right-closed bins centred on multiples of `width`."""
    width_sql = double(width)
    binned = df.selectExpr(
        "*", f"ceil(({column} - {width_sql} / 2) / {width_sql}) AS bin"
    )
    return binned.selectExpr(
        "*", f"(bin - 0.5D) * {width_sql} AS lo", f"(bin + 0.5D) * {width_sql} AS hi"
    )


def with_equal_width_bins(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Add `bin, lo, hi` for 1-based, right-closed bins over the range of `column`. Bin 1 includes the minimum."""
    materialised, bounds = materialise_with_metrics(
        df, "unbinned", start=f"min({column})", stop=f"max({column})"
    )
    min_sql = double(bounds["start"])
    range_sql = f"({double(bounds['stop'])} - {min_sql})"
    bin_sql = f"least(greatest(ceil(try_divide(({column} - {min_sql}) * {n_bins}, {range_sql})), 1), {n_bins})"
    binned = materialised.selectExpr(
        "*", f"IF({column} IS NULL, NULL, CAST({bin_sql} AS INT)) AS bin"
    )
    return binned.selectExpr(
        "*",
        f"{min_sql} + (bin - 1) * {range_sql} / {n_bins} AS lo",
        f"{min_sql} + bin * {range_sql} / {n_bins} AS hi",
    )


def mark_outliers(
    df: DataFrame, by: Sequence[str], column: str, accuracy: int | None = None
) -> DataFrame:
    """Add the group's `q1, median, q3`, and `side`: `low` or `high` outside Tukey's fences, otherwise null.

    Quartiles are exact by default. With `accuracy`, they are approximated by data values whose rank
    error is at most the group size divided by `accuracy`.
    """
    df = measured(df.filter(f"{column} IS NOT NULL"), "points")
    if accuracy is None:
        quartiles = compute_exact_quantiles(df, by, column, QUARTILES).drop("n")
    else:
        percentiles_sql = (
            f"approx_percentile({column}, array(0.25, 0.5, 0.75), {accuracy})"
        )
        quartiles = df.groupBy(*by).agg(
            *aliased_exprs(
                **{name: f"{percentiles_sql}[{i}]" for i, name in enumerate(QUARTILES)}
            )
        )
    threshold_sql = (
        f"{double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1) + {double(EDGE_TOLERANCE)}"
    )
    side_sql = f"CASE WHEN q1 - {column} > {threshold_sql} THEN 'low' WHEN {column} - q3 > {threshold_sql} THEN 'high' END"
    return lookup(df, measured(quartiles, "quartiles"), by).selectExpr(
        "*", f"{side_sql} AS side"
    )


def compute_boxplot_stats(
    df: DataFrame, by: Sequence[str], column: str, accuracy: int | None = None
) -> DataFrame:
    """Compute `n_points`, the minimum, maximum, whiskers, quartiles and `n_outliers` for each group."""
    agg_exprs = aliased_exprs(
        n_points="count(*)",
        lowest=f"min({column})",
        whisker_lo=f"min(IF(side IS NULL, {column}, NULL))",
        **{name: f"min({name})" for name in QUARTILES},
        whisker_hi=f"max(IF(side IS NULL, {column}, NULL))",
        highest=f"max({column})",
        n_outliers="count(side)",
    )
    return mark_outliers(df, by, column, accuracy).groupBy(*by).agg(*agg_exprs)
