"""The `downloads` streaming source, which emits one row per new file in a directory, including empty files.

File names and timestamps are arbitrary, so neither can identify new files. Instead, the source keeps a
journal in which each numbered entry lists one batch of new files. The offset is the latest entry number.
Tasks read only the entries for their batch, so replays are deterministic.

| Option | Meaning |
| --- | --- |
| `path`, `glob` | Directory to monitor recursively, and the file name pattern to match |
| `journal` | Directory dedicated to this stream, which must be retained as long as its checkpoint |
| `filesPerBatch`, `minPartitions` | Maximum files per batch, and the target minimum number of read partitions |
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import register_source
from halfstar.sources.archives import (
    LISTING_COLUMNS,
    estimate_read_tasks,
    read_archives,
)
from halfstar.sources.folders import qualify_path, task_storage

LISTING_BATCH_SIZE = 1 << 14

_FILE_METADATA_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)


def _hash_paths(paths: Sequence[str]) -> np.ndarray:
    return np.array(
        [hashlib.blake2b(path.encode(), digest_size=16).digest() for path in paths],
        "S16",
    )


def _resolve_journal_entry(
    journal_dir: str, entry_number: int
) -> tuple[FileSystem, str]:
    return task_storage(f"{journal_dir}/entry-{entry_number:012d}.parquet")


def _read_journal_entry(journal_dir: str, entry_number: int) -> pa.Table:
    fs, fs_path = _resolve_journal_entry(journal_dir, entry_number)
    with fs.open_input_file(fs_path) as file:
        return pq.ParquetFile(file).read()


class _Journal:
    """Append-only log of discovered files. Keeps a 16-byte path hash in memory for each file."""

    def __init__(self, journal_dir: str) -> None:
        self._folder = journal_dir
        self.n_entries = 0
        digests = [_hash_paths([""])]
        while FileSystem.get_file_info(
            *_resolve_journal_entry(journal_dir, self.n_entries + 1)
        ).is_file:
            self.n_entries += 1
            digests.append(
                _hash_paths(
                    _read_journal_entry(journal_dir, self.n_entries)["path"].to_pylist()
                )
            )
        self._known = np.sort(np.concatenate(digests))

    def lacks(self, paths: Sequence[str]) -> np.ndarray:
        digests = _hash_paths(paths)
        return (
            self._known.take(np.searchsorted(self._known, digests), mode="clip")
            != digests
        )

    def add(self, files: pa.Table) -> None:
        """Write the next journal entry atomically."""
        fs, fs_path = _resolve_journal_entry(self._folder, self.n_entries + 1)
        fs.create_dir(fs_path.rpartition("/")[0])
        pq.write_table(
            files, temp_path := f"{fs_path}.{uuid.uuid4().hex}", filesystem=fs
        )
        fs.move(temp_path, fs_path)
        digests = np.sort(_hash_paths(files["path"].to_pylist()))
        self._known = np.insert(
            self._known, np.searchsorted(self._known, digests), digests
        )
        self.n_entries += 1


def _list_completed_files(fs: FileSystem, directory: str) -> Iterator[FileInfo]:
    """List files recursively, one directory at a time, skipping names that start with `.` or `_`."""
    for info in sorted(
        fs.get_file_info(FileSelector(directory, allow_not_found=True)),
        key=lambda info: info.path,
    ):
        if not info.base_name.startswith((".", "_")):
            yield from (
                _list_completed_files(fs, info.path)
                if info.type == FileType.Directory
                else [info] * info.is_file
            )


class DownloadReader(ds.DataSourceStreamReader):
    """Stream reader that discovers new files and partitions journal entries across tasks."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = dict(options)
        self._journal: _Journal | None = None
        self._waiting: Iterator[dict] = iter(())

    def __reduce__(self) -> tuple:
        """Pickle only the options, since tasks need no other state."""
        return DownloadReader, (self._options,)

    def _new_files(self) -> Iterator[dict]:
        root = self._options["path"]
        glob = self._options.get("glob", "*")
        fs, fs_path = task_storage(root)
        if fs.get_file_info(fs_path).type != FileType.Directory:
            raise FileNotFoundError(f"{root} isn't a folder.")
        matching_files = (
            file
            for file in _list_completed_files(fs, fs_path)
            if fnmatchcase(file.base_name, glob)
        )
        for files in batched(matching_files, LISTING_BATCH_SIZE):
            paths = [root + file.path.removeprefix(fs_path) for file in files]
            for path, file in compress(zip(paths, files), self._journal.lacks(paths)):
                yield {
                    "path": path,
                    "modificationTime": file.mtime,
                    "length": file.size,
                }

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        """Append a batch of new files, if any, to the journal and return the latest offset.

        The directory is rescanned only when no files are pending from the previous scan.
        """
        self._journal = self._journal or _Journal(self._options["journal"])
        max_files = int(self._options.get("filesperbatch", 10_000))
        if not (files := list(islice(self._waiting, max_files))):
            self._waiting = self._new_files()
            files = list(islice(self._waiting, max_files))
        if files:
            self._journal.add(pa.Table.from_pylist(files, _FILE_METADATA_SCHEMA))
        return {"entry": self._journal.n_entries}

    def partitions(self, start: dict, end: dict) -> list[ds.InputPartition]:
        if end["entry"] < start["entry"]:
            raise ValueError(
                f"The journal {self._options['journal']} has fewer entries than the checkpoint has seen."
            )
        input_partitions = []
        for entry_number in range(start["entry"] + 1, end["entry"] + 1):
            sizes = _read_journal_entry(self._options["journal"], entry_number)[
                "length"
            ].to_pylist()
            n_tasks = estimate_read_tasks(
                sizes, int(self._options.get("minpartitions", 1))
            )
            input_partitions += [
                ds.InputPartition((entry_number, task_index, n_tasks))
                for task_index in range(n_tasks)
            ]
        return input_partitions

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        entry_number, task_index, n_tasks = partition.value
        files = _read_journal_entry(self._options["journal"], entry_number).sort_by(
            [("length", "descending")]
        )
        yield from files.take(np.arange(task_index, len(files), n_tasks)).to_batches()


class DownloadSource(ds.DataSource):
    """Python data source for the `downloads` format."""

    @classmethod
    def name(cls) -> str:
        return "downloads"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_METADATA_SCHEMA)

    def streamReader(self, schema: StructType) -> DownloadReader:
        return DownloadReader(self.options)


def stream_archives(
    spark: SparkSession,
    path: str,
    journal_dir: str,
    glob: str = "*",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream a file listing like that of `read_archives`, emitting each path once, when it first appears.

    Files and directories whose names start with `.` or `_` are skipped as incomplete downloads; see
    `list_incomplete_archives`. Retain `journal_dir` together with the query's checkpoint.
    """
    register_source(spark, DownloadSource)
    reader = spark.readStream.format("downloads").options(
        glob=glob, journal=qualify_path(spark, journal_dir)
    )
    reader = reader.options(
        filesPerBatch=files_per_batch,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    return reader.load(qualify_path(spark, path)).selectExpr(*LISTING_COLUMNS)


def list_incomplete_archives(
    spark: SparkSession, path: str, glob: str = "*"
) -> DataFrame:
    """List the files that `read_archives` includes but `stream_archives` skips until they are renamed."""
    relative_path = F.expr(
        f"substring(file_name, {len(qualify_path(spark, path)) + 1})"
    )
    return read_archives(spark, path, glob).where(relative_path.rlike("/[._]"))
