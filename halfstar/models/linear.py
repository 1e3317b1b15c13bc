"""Solver for sparse, symmetric positive definite linear systems stored as DataFrames."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.operators.joins import HotKeys, lookup
from halfstar.sources.scratch import materialise, materialise_with_metrics, release

# Number of unknowns in the preconditioner block. Affects the iteration count, not the solution.
BLOCK_SIZE = 256
RELATIVE_RESIDUAL_TOLERANCE = 1e-10


def _invert_block(coefficients: DataFrame, names: list[str]) -> np.ndarray:
    index_by_name = {name: i for i, name in enumerate(names)}
    block = np.zeros((len(names), len(names)))
    block_entries = coefficients.filter(
        F.col("name").isin(names) & F.col("other").isin(names)
    )
    for row_name, col_name, coefficient in block_entries.select(
        "name", "other", "coefficient"
    ).collect():
        block[index_by_name[row_name], index_by_name[col_name]] = coefficient
    return np.linalg.inv(block)


def solve_symmetric(equations: DataFrame) -> DataFrame:
    """Solve a system of `name, other, coefficient, target` rows, returning the diagonal rows with their `solution`.

    `target` is read from the diagonal rows, so at least one is required. Uses conjugate gradients.
    Unknowns with the largest diagonal entries are preconditioned by the inverse of their block and the
    rest by their diagonal (Jacobi), so a system that fits in the block is solved without iterating.
    """
    coefficients = materialise(equations, "coefficients")
    unknowns = coefficients.filter("name = other")
    hot_keys = HotKeys(coefficients, "other")
    largest_diagonals = unknowns.orderBy(F.desc("coefficient"), "name").take(
        BLOCK_SIZE + 1
    )
    block_names = [row.name for row in largest_diagonals[:BLOCK_SIZE]]
    block_inverse = _invert_block(coefficients, block_names)

    def apply_preconditioner(residual_col: str, block_residuals: list[float]) -> str:
        return f"coalesce(get({array(map(double, block_inverse @ block_residuals))}, slot - 1), {residual_col} / coefficient)"

    unknowns = unknowns.withColumn(
        "slot", F.array_position(F.lit(block_names), F.col("name")).cast("int")
    )
    if len(largest_diagonals) <= BLOCK_SIZE:
        solution = apply_preconditioner(
            "target", [row.target for row in largest_diagonals]
        )
        return unknowns.selectExpr(*equations.columns, f"{solution} AS solution")

    state = with_product = unknowns.selectExpr(
        "*", "0D AS solution", "target AS residual", "0D AS direction"
    )
    initial_norm_sq, prev_norm_sq = None, math.inf
    while True:
        block_residuals, jacobi_norm_sq = state.selectExpr(
            "sort_array(collect_list(IF(slot > 0, struct(slot, residual), NULL))).residual",
            "sum(IF(slot = 0, residual * residual / coefficient, 0))",
        ).first()
        norm_sq = block_residuals @ block_inverse @ block_residuals + jacobi_norm_sq
        if norm_sq <= RELATIVE_RESIDUAL_TOLERANCE**2 * (
            initial_norm_sq := initial_norm_sq or norm_sq
        ):
            return state.select(*equations.columns, "solution")
        direction = f"{apply_preconditioner('residual', block_residuals)} + {double(norm_sq / prev_norm_sq)} * direction"
        state = state.withColumn("direction", F.expr(direction))
        prev_norm_sq = norm_sq
        prev_state = with_product
        joined = lookup(
            coefficients, state.select("other", "direction"), "other", "inner", hot_keys
        )
        product = joined.groupBy("name").agg(
            *aliased_exprs(image="sum(coefficient * direction)")
        )
        with_product, metrics = materialise_with_metrics(
            state.join(product, "name"), "step", curvature="sum(direction * image)"
        )
        release(prev_state)
        step_size = double(norm_sq / metrics["curvature"])
        updates = {
            "solution": f"solution + {step_size} * direction",
            "residual": f"residual - {step_size} * image",
        }
        state = with_product.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("image")
