"""Helpers for running NumPy code over a text column in size-bounded batches."""

from collections.abc import Callable, Iterable
from itertools import batched, pairwise
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64
ROWS_PER_BATCH = 1 << 13


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, in order, into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive slices. A slice may exceed `target_size` by less than the size of its last item."""
    group_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return [
        slice(*pair)
        for pair in pairwise(
            [0, *(np.flatnonzero(np.diff(group_ids)) + 1).tolist(), len(sizes)]
        )
    ]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` bytes, without splitting any individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    return (texts[chunk_slice] for chunk_slice in split_by_size(sizes, chunk_bytes))


def unpack(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array without nulls into a flat `dtype` array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    item_size = np.dtype(dtype).itemsize
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        (offsets - offsets[0]) // item_size,
    )


def pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array and its offsets into a binary array. This is the inverse of `unpack`."""
    byte_offsets = np.ascontiguousarray(
        offsets if items.itemsize == 1 else offsets * items.itemsize, np.int64
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array with the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a column's UTF-8 bytes. It must map a binary array to an array of the same length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_chunks(texts, chunk_bytes))

    # Mark the UDF nondeterministic so the optimiser doesn't evaluate it twice by pushing down a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(to_utf8_bytes(text))


def map_rows(
    df: DataFrame,
    function: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows, in order, through a function that consumes and yields tuples."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batched(function(input_rows), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    return df.mapInArrow(apply, from_arrow_schema(schema))


def broadcast_with_cache[T](
    spark: SparkSession, data: Any, build: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast plain `data` of bounded size, and return a getter that caches `build(data)` once per worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
