"""List web archives and index the record boundaries at which they can be split.

Each archive has a sidecar index, `_<name>.offsets`, with one offset per line from 0 to the file size.
The writer creates this index automatically. Use `index_archives` to build it for external archives.
"""

import io
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from halfstar.llm.warc_format import Record, find_candidate_offsets, read_records
from halfstar.sources.folders import qualify_path, task_storage
from halfstar.sources.tables import create_small_df

SPAN_BYTES = 64 << 20


def offsets_path(path: str) -> str:
    """Return the path of the offset index for the archive at `path`."""
    directory, _, name = path.rpartition("/")
    return f"{directory}/_{name}.offsets"


def list_archives(fs: FileSystem, location: str) -> list[tuple[FileInfo, bool]]:
    """Return (file, has_index) for the file at `location`, or for every non-hidden file under it."""
    root_info, index_info = fs.get_file_info([location, offsets_path(location)])
    if root_info.type == FileType.File:
        return [(root_info, index_info.is_file)]
    files = {
        file.path: file
        for file in fs.get_file_info(FileSelector(location, recursive=True))
        if file.is_file
    }
    visible_paths = [
        path
        for path in sorted(files)
        if not re.search("/[._]", path.removeprefix(location.rstrip("/")))
    ]
    return [(files[path], offsets_path(path) in files) for path in visible_paths]


def open_archive(fs: FileSystem, path: str) -> BinaryIO:
    """Open an archive with buffering for line-by-line reads."""
    return io.BufferedReader(fs.open_input_file(path), 1 << 18)


def read_offsets(fs: FileSystem, archive: FileInfo) -> list[int]:
    """Read an archive's offset index. Return an empty list if it is incomplete or doesn't match the file size."""
    with fs.open_input_file(offsets_path(archive.path)) as file:
        offsets = [int(offset) for offset in file.read().split()]
    return offsets if offsets[-1:] == [archive.size] else []


def write_offsets(fs: FileSystem, path: str, offsets: Sequence[int]) -> None:
    """Write the offset index for the archive at `path`."""
    with fs.open_output_stream(offsets_path(path), compression=None) as file:
        file.write("".join(f"{offset}\n" for offset in offsets).encode())


def _scan_offsets(
    file: BinaryIO, start: int, size: int, resume: bool = False
) -> Iterator[int]:
    records = read_records(file, start, size, with_payloads=False, resume=resume)
    yield from (record.offset for record in records if isinstance(record, Record))
    yield size


def _guess_boundaries(
    file: BinaryIO, start: int, end: int, size: int
) -> dict[str, int | None]:
    """Return a span's candidate `first` record offset and the resulting `next` boundary at or after `end`."""
    last_offset = -1
    for candidate in find_candidate_offsets(file, start, end):
        # Skip candidates covered by a failed scan, since those records would lead to the same error.
        if candidate > last_offset:
            with suppress(ValueError):
                for last_offset in _scan_offsets(file, candidate, size):
                    if last_offset >= end:
                        return {"first": candidate, "next": last_offset}
    return {"first": None, "next": None}


def _verify_boundaries(
    file: BinaryIO, candidates: dict[int, int], size: int, span_bytes: int
) -> list[int]:
    """Verify candidate boundaries by chaining them from offset 0, rescanning only spans with a wrong candidate."""
    offsets = [0]
    while (start := offsets[-1]) < size:
        end = min((start // span_bytes + 1) * span_bytes, size)
        next_offsets = (
            offset
            for offset in _scan_offsets(file, start, size, resume=True)
            if offset >= end
        )
        offsets.append(candidates.get(start) or next(next_offsets))
    return offsets


def index_archives(spark: SparkSession, path: str, span_bytes: int = SPAN_BYTES) -> int:
    """Index the archives at `path` that exceed `span_bytes` and lack a valid index. Return the number indexed.

    A boundary is recorded about every `span_bytes`. Spans are scanned in parallel, each from a candidate
    first record. A candidate is accepted only if the previous span ends at that offset, so payloads that
    resemble records can't create false boundaries. Archives are not modified. An archive consisting of a
    single gzip member has no internal boundaries, and corrupt records are skipped.
    """
    path = qualify_path(spark, path)
    fs, location = task_storage(path)
    file_sizes = [
        (file.path, file.size)
        for file, has_index in list_archives(fs, location)
        if file.size > span_bytes and not (has_index and read_offsets(fs, file))
    ]
    candidate_schema = pa.schema(
        {
            "file": pa.string(),
            "size": pa.int64(),
            "first": pa.int64(),
            "next": pa.int64(),
        }
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (row for batch in batches for row in batch.to_pylist()):
            with open_archive(task_storage(path)[0], span["file"]) as file:
                boundaries = _guess_boundaries(
                    file,
                    span["start"],
                    min(span["start"] + span_bytes, span["size"]),
                    span["size"],
                )
            yield pa.RecordBatch.from_pylist([span | boundaries], candidate_schema)

    def verify_and_write_index(spans: pa.Table) -> pa.Table:
        fs = task_storage(path)[0]
        archive_path = spans["file"][0].as_py()
        size = spans["size"][0].as_py()
        candidates = dict(
            zip(spans["first"].to_pylist(), spans["next"].to_pylist(), strict=True)
        )
        with open_archive(fs, archive_path) as file:
            write_offsets(
                fs, archive_path, _verify_boundaries(file, candidates, size, span_bytes)
            )
        return spans.select(["file"]).slice(0, 1)

    files_df = create_small_df(spark, file_sizes, "file STRING, size BIGINT")
    spans_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {span_bytes}L)) AS start"
    )
    repartitioned_df = spans_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "start"
    )
    candidates_df = repartitioned_df.mapInArrow(
        find_candidates, "file STRING, size BIGINT, first BIGINT, next BIGINT"
    )
    return (
        candidates_df.groupBy("file")
        .applyInArrow(verify_and_write_index, "file STRING")
        .count()
    )
