"""Intermediate results, kept as Parquet in the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts the lineage of long plans, and tells the
planner its true size.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.functions.sql import aliased_exprs
from halfstar.sources.folders import resolve_hadoop_path

MAX_TASKS_FOR_SMALL_INPUT = 32
ROWS_PER_TASK = 1_000_000

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], bool]] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The directory is optional only in local mode, which falls back to the application's working
    directory. Spark deletes that directory when the application exits.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{SparkFiles.getRootDirectory()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/halfstar/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialised in this scope on exit. Use when the final results are persisted elsewhere."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialise(
    df: DataFrame,
    label: str,
    options: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    The table is deleted when the active `scratch_scope` exits, or at application exit if there is none.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[table] = partial(file_system.delete, hadoop_path, True)
    if scope := _active_scope.get():
        scope.callback(_cleanup_callbacks[table])
    else:
        file_system.deleteOnExit(hadoop_path)
    return table


def materialise_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialise the result of `compute`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialise, compute(), label)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialise`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def materialise_with_metrics(
    df: DataFrame, label: str, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `df` and return it with the SQL aggregates in `totals`, observed during the write."""
    observation = Observation()
    table = materialise(df.observe(observation, *aliased_exprs(**totals)), label)
    return table, observation.get


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Return whether the stored size of every table that `df` reads is within the broadcast threshold.

    This check guards every single-task fast path in the library and does not trigger a job. Inputs of
    unknown size count as large, as do all inputs when the threshold is -1.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).stats().sizeInBytes() <= threshold for i in range(leaves.size())
    )


def _has_variable_size(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_has_variable_size(field.dataType) for field in dtype)
    return isinstance(dtype, StringType | BinaryType | ArrayType | MapType)


def _variable_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of the variable-length data in `value`."""
    if not _has_variable_size(dtype):
        return F.lit(0)
    if isinstance(dtype, StructType):
        return sum(
            _variable_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _variable_size_bytes(F.map_entries(value), ArrayType(entry_type))
    zero = F.lit(0).cast("long")
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + 8 + _variable_size_bytes(x, dtype.elementType),
        )
        return F.coalesce(array_bytes, zero)
    return F.coalesce(F.octet_length(value), zero)


def _total_decoded_bytes(df: DataFrame) -> Column:
    return F.coalesce(F.sum(_variable_size_bytes(F.struct("*"), df.schema)), F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small and its decoded variable-length data is within the broadcast threshold.

    This check guards every broadcast join. Long repeated values compress to almost nothing on disk, so
    a small table with variable-length columns triggers a job to measure its decoded size.
    """
    if not (small := is_small(df)) or not _has_variable_size(df.schema):
        return small
    # Aggregate in a single task to avoid a shuffle; a small table rarely has more than one partition anyway.
    [(decoded_bytes,)] = df.coalesce(1).agg(_total_decoded_bytes(df)).collect()
    return decoded_bytes <= get_broadcast_threshold(df.sparkSession)


def _is_scan(df: DataFrame) -> bool:
    """Return whether `df` is a single table scan with only filters and projections."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def prepare_for_join(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df` and whether it can be broadcast (see `fits_broadcast`).

    If measuring `df` takes more than a simple scan, return a materialised copy to avoid recomputing it.
    """
    if not is_small(df) or not _has_variable_size(df.schema) or _is_scan(df):
        return df, fits_broadcast(df)
    table = materialise(
        df.observe(
            observation := Observation(), _total_decoded_bytes(df).alias("size")
        ),
        "join-side",
    )
    return table, is_small(table) and observation.get[
        "size"
    ] <= get_broadcast_threshold(df.sparkSession)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key`, so that expensive per-row work isn't limited to one or two tasks."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, MAX_TASKS_FOR_SMALL_INPUT
    )
    return df.repartition(n_partitions, key) if is_small(df) else df


def estimate_task_count(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Estimate the task count for `df`. Large inputs trigger a count job and get a multiple of the core count.

    Spark sizes tasks by compressed bytes, a poor proxy for cost when rows are then sorted or exploded.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if is_small(df):
        return min(cores, MAX_TASKS_FOR_SMALL_INPUT)
    return cores * max(
        math.ceil(df.count() / (cores * (rows_per_task or ROWS_PER_TASK))), 1
    )


def measured(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` if its inputs are large, so that it is computed once and has its own size statistics.

    Dictionary encoding is disabled because it would make a table of long repeated strings appear small.
    """
    return (
        df
        if is_small(df)
        else materialise(df, label, {"parquet.enable.dictionary": False})
    )
