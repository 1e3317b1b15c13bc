"""Helpers for writing formulas as Spark SQL expressions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, as in `agg(*aliased_exprs(n="count(*)"))`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Format a value as an exact DOUBLE literal. Spark would parse a bare `0.25` as a DECIMAL."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def uniform(*hash_inputs: object) -> str:
    """Build SQL for a deterministic pseudo-random number in [0, 1) by hashing the given seeds and columns."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, hash_inputs))}), 11) * {double(2**-53)})"


def array(expressions: Iterable[str]) -> str:
    """Build SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"
