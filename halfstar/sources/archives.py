"""Parallel extraction of text files from zip archives.

Python only handles decompression. It emits text in chunks of about a megabyte, so a large member never
has to fit in memory, and Spark splits the chunks into lines. The input is either a table with a
`zip_bytes` column or a file listing without it, in which case tasks open the files, of any size, directly.
"""

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import cache
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup
from halfstar.sources.folders import qualify_path, task_storage
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import create_small_df

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"


class ArchiveMembers(NamedTuple):
    """Exact member names of the ratings file and the movie catalogue file in an archive."""

    ratings: str
    movies: str


EXPORT_MEMBERS = ArchiveMembers(RATINGS_MEMBER, MOVIES_MEMBER)

PIECE_BYTES = 1 << 20
BATCH_CHARACTERS = 16 << 20
ARCHIVE_BYTES_AT_ONCE = 2 << 20
ROW_GROUP_BYTES = 4 << 20
BYTES_PER_TASK = 64 << 20
COST_OF_OPENING = 64 << 10

LISTING_COLUMNS = (
    "xxhash64(path) AS archive_id",
    "path AS file_name",
    "modificationTime AS arrived_at",
    "length AS size",
)
# Sentinel `first_line` of a retraction row, which marks the archive's earlier chunks as corrupt.
_WITHDRAWAL = 0
_PIECE_SCHEMA = "archive_id BIGINT, file_name STRING, status STRING, member STRING, first_line BIGINT, text STRING"
_PIECE_TYPES = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)

# Exceptions raised by `zipfile` and its codecs on truncated, corrupt, encrypted or unsupported input.
_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def _iter_member_chunks(
    archive: ZipFile, member: str, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield chunks of complete lines, with CRLF normalised to LF and the trailing newline removed."""
    with archive.open(member) as stream:
        while chunk := stream.read(chunk_bytes) + stream.readline():
            yield chunk.replace(b"\r\n", b"\n").removesuffix(b"\n")


def _inspect_archive(
    file: BinaryIO, members: Sequence[str]
) -> tuple[str, list[int] | None]:
    """Return the archive's status and, if it is valid, the line count of each member."""
    status, archive = _open_archive(file, members)
    try:
        member_chunks = (
            _iter_member_chunks(archive, member, PIECE_BYTES) for member in members
        )
        return status, archive and [
            sum(chunk.count(b"\n") + 1 for chunk in chunks) for chunks in member_chunks
        ]
    except _ZIP_ERRORS:
        return "damaged_member", None


def _open_archive(file: BinaryIO, members: Sequence[str]) -> tuple[str, ZipFile | None]:
    try:
        archive = ZipFile(file)
    except _ZIP_ERRORS:
        return "unreadable", None
    return (
        ("ok", archive)
        if set(members) <= set(archive.namelist())
        else ("missing_member", None)
    )


def _iter_chunk_records(
    archive: ZipFile, members: Sequence[str], chunk_bytes: int
) -> Iterator[dict]:
    for member in members:
        first_line = 1
        for chunk in _iter_member_chunks(archive, member, chunk_bytes):
            yield {
                "status": "ok",
                "member": member,
                "first_line": first_line,
                "text": chunk.decode(errors="replace"),
            }
            first_line += chunk.count(b"\n") + 1


def _iter_chunk_records_until_error(
    archive: ZipFile, members: Sequence[str], chunk_bytes: int
) -> Iterator[dict]:
    try:
        yield from _iter_chunk_records(archive, members, chunk_bytes)
    except _ZIP_ERRORS:
        yield {"status": "damaged_member", "first_line": _WITHDRAWAL}


def _read_archive_chunks(
    file: BinaryIO, members: Sequence[str], chunk_bytes: int, may_withdraw: bool
) -> Iterable[dict]:
    """Return the archive's chunk records, or a status record if it is invalid.

    A checksum can only be verified at the end of a member. Archives too large to buffer are validated
    in a separate pass or, with `may_withdraw`, streamed and retracted on error.
    """
    status, archive = _open_archive(file, members)
    if (
        archive
        and sum(archive.getinfo(member).file_size for member in members)
        <= BATCH_CHARACTERS
    ):
        try:
            return list(_iter_chunk_records(archive, members, chunk_bytes))
        except _ZIP_ERRORS:
            status = "damaged_member"
    elif archive and may_withdraw:
        return _iter_chunk_records_until_error(archive, members, chunk_bytes)
    elif archive:
        status, _ = _inspect_archive(file, members)
    return (
        _iter_chunk_records(archive, members, chunk_bytes)
        if status == "ok"
        else [{"status": status}]
    )


def _iter_archive_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, BinaryIO | None]]:
    """Yield each archive's `archive_id` and `file_name` with a seekable file, or None if its content is null."""
    resolve_filesystem = cache(task_storage)
    for batch in batches:
        for row_index, metadata in enumerate(
            batch.select(["archive_id", "file_name"]).to_pylist()
        ):
            if "zip_bytes" in batch.column_names:
                content = batch["zip_bytes"][row_index].as_py()
                yield metadata, None if content is None else io.BytesIO(content)
                continue
            directory, _, name = metadata["file_name"].rpartition("/")
            fs, fs_path = resolve_filesystem(f"{directory}/")
            with fs.open_input_file(f"{fs_path.rstrip('/')}/{name}") as file:
                fits_in_memory = file.size() <= BATCH_CHARACTERS
                yield metadata, (
                    io.BytesIO(file.read())
                    if fits_in_memory
                    else io.BufferedReader(file, PIECE_BYTES)
                )


def _select_content_columns(archives: DataFrame) -> DataFrame:
    return archives.select(
        "archive_id", "file_name", *{"zip_bytes"}.intersection(archives.columns)
    )


def estimate_read_tasks(sizes: Sequence[int], n_cores: int) -> int:
    """Estimate the number of tasks needed to read files of the given sizes."""
    n_tasks_by_size = sum(size + COST_OF_OPENING for size in sizes) // BYTES_PER_TASK
    return max(min(max(n_tasks_by_size, n_cores), len(sizes)), 1)


def read_archives(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """List the files at or under `path` whose names match `glob`, as `archive_id, file_name, arrived_at, size`.

    Unlike Spark's built-in file sources, this includes empty files and names starting with `.` or `_`.
    """
    root = qualify_path(spark, path)
    fs, fs_path = task_storage(root)
    root_info = fs.get_file_info(fs_path)
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(FileSelector(fs_path, recursive=True))
    )
    files = [
        file for file in entries if file.is_file and fnmatchcase(file.base_name, glob)
    ]
    rows = [
        (root + file.path.removeprefix(fs_path), file.mtime, file.size)
        for file in files
    ]
    listing = create_small_df(
        spark, rows, "path STRING, modificationTime TIMESTAMP, length BIGINT"
    )
    n_tasks = estimate_read_tasks(
        [file.size for file in files], spark.sparkContext.defaultParallelism
    )
    return listing.selectExpr(*LISTING_COLUMNS).repartition(n_tasks)


def unpack(
    archives: DataFrame,
    members: Sequence[str],
    chunk_bytes: int = PIECE_BYTES,
    may_withdraw: bool = False,
) -> DataFrame:
    """Extract `members` as text chunks: `archive_id, file_name, status, member, first_line, text`.

    If any member is missing or unreadable, the archive yields a single row with the reason in `status`.
    Large members are decompressed twice to validate them before emitting chunks. With `may_withdraw`,
    they are decompressed once, and the status row retracts any chunks already emitted.
    """
    members = list(members)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for metadata, file in _iter_archive_files(batches):
            for chunk in _read_archive_chunks(
                file or io.BytesIO(), members, chunk_bytes, may_withdraw
            ):
                rows.append(metadata | chunk)
                buffered_size += len(chunk.get("text") or chunk["status"])
                # Flush early: buffered text is duplicated in Python strings, in Arrow and during serialisation.
                if buffered_size >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(rows, _PIECE_TYPES)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PIECE_TYPES)

    return _select_content_columns(archives).mapInArrow(unpack_batches, _PIECE_SCHEMA)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size for the whole session.

    By default, Spark sends Python up to 10,000 archives per batch, and there is no per-operator limit.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_limit = spark.conf.get(config_key)
    new_limit = f"{ARCHIVE_BYTES_AT_ONCE}b"
    spark.conf.set(config_key, new_limit)
    try:
        yield
    finally:
        # With concurrent loads, only the first one to start restores the setting.
        if previous_limit != new_limit:
            spark.conf.set(config_key, previous_limit)


def materialise_chunks(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Materialise the output of `unpack`, decompressing each archive only once.

    Small row groups let multiple tasks read the chunks of one large archive in parallel.
    """
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 8,
    }
    is_retraction = F.col("first_line") == _WITHDRAWAL
    observation = Observation()
    chunks = unpack(archives, members, may_withdraw=True).observe(
        observation, F.count_if(is_retraction).alias("n")
    )
    with _limit_arrow_batch_size(archives.sparkSession):
        chunks = materialise(chunks, "unpacked", options)
    if not observation.get["n"]:
        return chunks
    corrupt_archives = materialise(
        chunks.where(is_retraction).withColumn("first_line", F.lit(None).cast("long")),
        "withdrawn",
    )
    return lookup(
        chunks, corrupt_archives.select("archive_id"), "archive_id", "left_anti"
    ).unionByName(corrupt_archives)


def extract_member_lines(pieces: DataFrame, member: str) -> DataFrame:
    """Split the chunks of `member` into lines: `archive_id, file_name, member, line_no, line_text`."""
    metadata_cols = ["archive_id", "file_name", "member"]
    lines = pieces.where(pieces["member"] == member).selectExpr(
        *metadata_cols,
        "first_line",
        r"posexplode(split(text, '\n')) AS (skipped, line_text)",
    )
    return lines.selectExpr(
        *metadata_cols, "first_line + skipped AS line_no", "line_text"
    )


def read_member(archives: DataFrame, member: str) -> DataFrame:
    """Read the lines of `member` from each archive, skipping archives where it is missing or corrupt."""
    return extract_member_lines(unpack(archives, [member]), member).drop("member")


def scan_zip_member(
    spark: SparkSession, path: str, member: str, glob: str = "*"
) -> DataFrame:
    """Read the lines of `member` from every zip file under `path`, regardless of file name unless `glob` is set."""
    return read_member(read_archives(spark, path, glob), member)


def inspect_archives(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return each archive's `status`, the `line_counts` of `members` and the SHA-256 `digest` of its bytes."""
    members = list(members)

    def inspect_file(metadata: dict, file: BinaryIO | None) -> dict:
        digest = file and hashlib.file_digest(file, "sha256").hexdigest()
        status, line_counts = _inspect_archive(file or io.BytesIO(), members)
        return metadata | {
            "status": status,
            "line_counts": line_counts,
            "digest": digest,
        }

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [inspect_file(*archive) for archive in _iter_archive_files([batch])],
                arrow_schema,
            )

    schema = StructType.fromDDL(
        "archive_id BIGINT, status STRING, line_counts ARRAY<BIGINT>, digest STRING"
    )
    arrow_schema = to_arrow_schema(schema)
    return _select_content_columns(archives).mapInArrow(inspect_batches, schema)
