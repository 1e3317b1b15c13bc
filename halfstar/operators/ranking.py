"""Ranks, running totals and exact quantiles, without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.sources.scratch import is_small, materialise, measured

SortOrder = Sequence[Column | str]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    weight_sum = F.expr(f"sum({weight})")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": weight_sum.over(running_window),
            "group_size": weight_sum.over(full_window),
        }
    )


def _with_running_totals_by_range(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    """Compute running totals within range partitions, then offset them by the group's total in earlier partitions."""
    partition_keys = [*by, "_range"]
    partitioned = df.repartitionByRange(*by, *order).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    partitioned = materialise(partitioned, "ranges")
    partition_sizes = partitioned.groupBy(*partition_keys).agg(
        *aliased_exprs(_size=f"sum({weight})")
    )
    offsets = _with_running_totals(partition_sizes, by, ["_range"], "_size").selectExpr(
        *partition_keys, "position - _size AS _shift", "group_size"
    )
    ranked = (
        _with_running_totals(partitioned, partition_keys, order, weight)
        .drop("group_size")
        .join(offsets, partition_keys)
    )
    return ranked.selectExpr(*df.columns, "position + _shift AS position", "group_size")


def with_positions(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: str = "1"
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Each row spans `weight` positions and is assigned the last one. `order` must have no ties within
    a group, and the `by` columns must be non-null. Only small inputs are ranked with a plain window.
    """
    df = measured(df, "unranked")
    rank_fn = _with_running_totals if is_small(df) else _with_running_totals_by_range
    return rank_fn(df, by, order, weight)


def with_global_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `place`, the 1-based global row number in `order`."""
    return with_positions(df, [], order).selectExpr(
        *df.columns, "CAST(position AS INT) AS place"
    )


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows in `order`, with their rank as `place`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return each group's first `k` rows, with their rank as `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def top_and_bottom_k(
    df: DataFrame, order: SortOrder, k: int, labels: tuple[str, str]
) -> DataFrame:
    """Return the first and last `k` rows in `order`, with their global rank as `place` and a `side` label."""
    sides_sql = f"array(IF(position <= {k}, '{labels[0]}', NULL), IF(position > group_size - {k}, '{labels[1]}', NULL))"
    return with_positions(df, [], order).selectExpr(
        f"explode(array_compact({sides_sql})) AS side",
        "CAST(position AS INT) AS place",
        *df.columns,
    )


def _interpolated_quantile_sql(column: str, prob: float) -> str:
    position = f"(1 + {double(prob)} * (group_size - 1))"
    lower_value = f"min(IF(position >= floor({position}), {column}, NULL))"
    upper_value = f"min(IF(position >= ceil({position}), {column}, NULL))"
    return f"{lower_value} + max({position} - floor({position})) * ({upper_value} - {lower_value})"


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probs: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with the non-null count `n` and one quantile column per entry of `probs`.

    The quantile p is interpolated linearly at position 1 + p * (size - 1): type 7 of Hyndman and
    Fan (1996). Spark's `percentile` holds a group's distinct values in one task, so it is used only
    when cardinality is known to be low. Each row counts as `weight` observations.
    """
    value_counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*by, column)
        .agg(*aliased_exprs(_copies=f"sum({weight})"))
    )
    value_counts = measured(value_counts, "value-counts")
    if is_small(value_counts):
        percentiles_sql = (
            f"percentile({column}, {array(map(double, probs.values()))}, _copies)"
        )
        quantile_exprs = {
            name: f"{percentiles_sql}[{index}]" for index, name in enumerate(probs)
        }
    else:
        value_counts = _with_running_totals_by_range(
            value_counts, by, [column], "_copies"
        )
        quantile_exprs = {
            name: _interpolated_quantile_sql(column, prob)
            for name, prob in probs.items()
        }
    return value_counts.groupBy(*by).agg(
        *aliased_exprs(n="coalesce(sum(_copies), 0)", **quantile_exprs)
    )
