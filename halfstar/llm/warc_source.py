"""The `warc` data source for reading and writing web archives as DataFrames.

The reader accepts a file or a directory, in which it skips names starting with `.` or `_`. File formats
are detected from content alone. Small files are packed into shared partitions. Large files are split at
the record offsets in the sidecar index created by the writer or `index_archives`. An unindexed file is
read by a single task, because payload bytes can look like a record boundary. Predicates on header
columns are evaluated against the WARC headers, and those on `http_status` and `media_type` against the
HTTP headers, before the payload is decompressed.

Spark 4.1 retains the predicates last pushed down to a loaded Python data source and applies them to
other queries on the same DataFrame. When using `spark.read.format("warc")`, reload for each query.
DataFrames returned by `read_warc` are safe to reuse.

| Option | Meaning |
| --- | --- |
| `payloads` | `false` reads headers only, and leaves `payload` null |
| `onError` | `fail`, or `report` to emit a row with an `error`; error rows bypass pushed-down predicates |
| `maxPartitionBytes`, `minPartitions` | Control the size and number of input partitions |
| `compressionLevel` | For writing: 1 to 9 for gzip, or 0 for uncompressed files |
"""

import math
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.sql import aliased_exprs
from halfstar.llm.warc_format import (
    END_OF_RECORD,
    CorruptRecord,
    Record,
    gzip_member,
    read_records,
    serialise_record,
)
from halfstar.llm.warc_index import (
    list_archives,
    open_archive,
    read_offsets,
    write_offsets,
)
from halfstar.session import register_source
from halfstar.sources.folders import qualify_path, task_storage

# Header fields with a dedicated column. All other fields go in the `headers` map, keyed by lower-case name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
# Columns derived from `http_headers` on read.
HTTP_COLUMNS = {"http_status": pa.int32(), "media_type": pa.string()}
SCHEMA = pa.schema(
    {
        name: pa.int64() if name == "content_length" else pa.string()
        for name in HEADER_COLUMNS
    }
    | {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
    | HTTP_COLUMNS
    | {"path": pa.string(), "offset": pa.int64(), "error": pa.string()}
)

BATCH_BYTES = 4 << 20
ROWS_PER_BATCH = 256
BYTES_BETWEEN_OFFSETS = 1 << 20
FILE_OPEN_COST_BYTES = 1 << 16

_COLUMN_TO_HEADER = {column: field.lower() for column, field in HEADER_COLUMNS.items()}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}


def _get_column_value(record: Record, column: str) -> str | int | None:
    if column in HTTP_COLUMNS:
        return getattr(record, column)
    value = record.headers.get(_COLUMN_TO_HEADER[column])
    return int(value) if column == "content_length" else value


def _to_row(record: Record | CorruptRecord) -> dict[str, Any]:
    if isinstance(record, CorruptRecord):
        return dict.fromkeys(SCHEMA.names) | {
            "offset": record.offset,
            "error": record.reason,
        }
    row = record._asdict() | {
        column: _get_column_value(record, column)
        for column in (*_COLUMN_TO_HEADER, *HTTP_COLUMNS)
    }
    return row | {
        "headers": [
            field
            for field in record.headers.items()
            if field[0] not in _COLUMN_TO_HEADER.values()
        ]
    }


def _get_filter_column(condition: ds.Filter) -> str | None:
    """Return the column a predicate references, or None if `_evaluate_filter` doesn't support the predicate."""
    if isinstance(condition, ds.Not):
        return _get_filter_column(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return (
        condition.attribute[0]
        if is_supported and len(condition.attribute) == 1
        else None
    )


def _evaluate_filter(condition: ds.Filter, record: Record) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        return (
            None
            if (result := _evaluate_filter(condition.child, record)) is None
            else not result
        )
    value = _get_column_value(record, condition.attribute[0])
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


def _matches_filters(conditions: list[ds.Filter], record: Record) -> bool:
    return all(_evaluate_filter(condition, record) for condition in conditions)


class WarcReader(ds.DataSourceReader):
    """Partitions files into byte ranges and reads the records that match the pushed-down predicates."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._with_payloads = options.get("payloads", "true").lower() != "false"
        self._max_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        if (on_error := options.get("onError", "fail")) not in ("fail", "report"):
            raise ValueError(f"onError must be fail or report, not {on_error}.")
        self._resume = on_error == "report"
        self._on_headers: list[ds.Filter] = []
        self._on_http: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._on_headers = [
            condition
            for condition in filters
            if _get_filter_column(condition) in HEADER_COLUMNS
        ]
        self._on_http = [
            condition
            for condition in filters
            if _get_filter_column(condition) in HTTP_COLUMNS
        ]
        return [
            condition
            for condition in filters
            if _get_filter_column(condition) not in HEADER_COLUMNS | HTTP_COLUMNS
        ]

    def partitions(self) -> list[ds.InputPartition]:
        filesystem, location = task_storage(self._path)
        archives = list_archives(filesystem, location)
        total_bytes = sum(file.size + FILE_OPEN_COST_BYTES for file, _ in archives)
        target_bytes = min(
            self._max_bytes, math.ceil(total_bytes / self._min_partitions)
        )
        partitions, partition_bytes = [[]], 0
        for file, is_indexed in archives:
            offsets = (
                read_offsets(filesystem, file)
                if is_indexed and file.size > target_bytes
                else []
            )
            for start, end in pairwise(offsets or [0, file.size]):
                if partition_bytes >= target_bytes:
                    partitions.append([])
                    partition_bytes = 0
                ranges, partition_bytes = partitions[
                    -1
                ], partition_bytes + end - start + (
                    0 if start else FILE_OPEN_COST_BYTES
                )
                ranges.append(
                    (file.path, ranges.pop()[1] if ranges and start else start, end)
                )
        return [ds.InputPartition(ranges) for ranges in partitions]

    def _rows(
        self, filesystem: FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict[str, Any]]:
        predicates = partial(_matches_filters, self._on_headers), partial(
            _matches_filters, self._on_http
        )
        with open_archive(filesystem, path) as file:
            try:
                for record in read_records(
                    file, start, end, *predicates, self._with_payloads, self._resume
                ):
                    yield _to_row(record) | {"path": path}
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = task_storage(self._path)[0]
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, *byte_range) for byte_range in partition.value
        ):
            rows.append(row)
            buffered_bytes += (
                len(row["payload"] or b"")
                + len(row["http_headers"] or "")
                + len(row["target_uri"] or "")
                + 1024
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends one archive per partition to a directory. Files stay hidden until the job commits."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._level = int(options.get("compressionLevel", 4))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record(self, row: Mapping[str, Any]) -> bytes:
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self._now,
        }
        headers |= {
            field: row[column]
            for column, field in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        for name, value in row.get("headers") or []:
            if value is not None and name.lower() not in _COLUMN_TO_HEADER.values():
                headers[name] = value
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            headers.setdefault("Content-Type", "application/http")
            block = (
                row["http_headers"].encode("latin-1", "replace") + END_OF_RECORD + block
            )
        record = serialise_record(headers, block)
        return gzip_member(record, self._level) if self._level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        slices = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in iterator
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        if (first_row := next(rows, None)) is None:
            return _WarcCommitMessage([])
        filesystem, directory = task_storage(self._path)
        filesystem.create_dir(directory)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
        offsets = [0]
        with filesystem.open_output_stream(
            f"{directory}/.{name}", compression=None, buffer_size=1 << 20
        ) as file:
            for row in chain([first_row], rows):
                if file.tell() - offsets[-1] >= BYTES_BETWEEN_OFFSETS:
                    offsets.append(file.tell())
                file.write(self._record(row))
            offsets.append(file.tell())
        write_offsets(filesystem, f"{directory}/{name}", offsets)
        return _WarcCommitMessage([name])

    def _for_each_file(
        self,
        messages: list[_WarcCommitMessage | None],
        action: Callable[[FileSystem, str, str], None],
    ) -> None:
        filesystem, directory = task_storage(self._path)
        filesystem.create_dir(directory)
        for name in (name for message in messages if message for name in message.names):
            action(filesystem, f"{directory}/.{name}", f"{directory}/{name}")

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._for_each_file(
            messages,
            lambda filesystem, temp_path, final_path: filesystem.move(
                temp_path, final_path
            ),
        )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._for_each_file(
            messages, lambda filesystem, temp_path, _: filesystem.delete_file(temp_path)
        )


class WarcDataSource(ds.DataSource):
    """Spark data source for the `warc` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        if schema != self.schema():
            raise ValueError(
                "WARC files have a fixed schema; select columns after loading."
            )
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or choose a new folder."
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the `warc` data source with the session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    register_source(spark, WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    on_error: str = "fail",
) -> DataFrame:
    """Read one row per WARC record, splitting HTTP messages into `http_headers` and the raw `payload`.

    The `where` predicate, such as `http_status = 200 AND media_type = 'text/html'`, is pushed down.
    Filters applied to the result are evaluated by Spark, so they can't leak between queries.
    Missing fields are null, fields are never truncated, and an empty directory or file yields no records.

    A corrupt record or a non-WARC file fails the read. With `on_error="report"` it instead yields a row
    with only `path`, `offset` and `error`, as does an empty file, and reading continues. Error rows are
    kept regardless of `where`; to ensure this, `where` is then pushed down either fully or not at all.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "onError": on_error,
        "maxPartitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    load = partial(
        spark.read.format("warc").options(**options).load, qualify_path(spark, path)
    )
    records = load().where(
        condition := F.expr(where) if isinstance(where, str) else where
    )
    if (
        on_error == "report"
        and records._jdf.queryExecution().optimizedPlan().nodeName()
        != "DataSourceV2ScanRelation"
    ):
        records = load().where(F.when(F.isnull("error"), condition).otherwise(True))
    # Block further pushdown: Spark never pushes a filter below a non-deterministic one.
    return records.where(F.spark_partition_id() >= 0)


def audit_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's `path`, `n_records` and `n_errors`, plus its first `error` and that error's `offset`.

    Every record is decompressed.
    """
    by_file = read_warc(spark, path, on_error="report").groupBy("path")
    first_error = "min(IF(error IS NULL, NULL, struct(offset, error)))"
    totals = by_file.agg(
        *aliased_exprs(
            n_records="count_if(error IS NULL)",
            n_errors="count(error)",
            first=first_error,
        )
    )
    return totals.select("path", "n_records", "n_errors", "first.*")


def write_warc(records: DataFrame, path: str, compression_level: int = 4) -> None:
    """Append records to the directory `path`. Accepts any subset of the `read_warc` columns and ignores others.

    When null, the type defaults to `resource`, the ID to a random UUID, the date to the current time
    and the payload to empty.
    """
    register(records.sparkSession)
    projected = records.select(
        *(column for column in SCHEMA.names if column in records.columns)
    )
    writer = (
        projected.write.format("warc")
        .mode("append")
        .option("compressionLevel", compression_level)
    )
    writer.save(qualify_path(records.sparkSession, path))
