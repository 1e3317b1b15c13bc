"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, so that it resolves to the same location in every task."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def task_storage(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result. Used in tasks, which have no JVM gateway."""
    scheme, host, fs_path = re.fullmatch(
        r"(?:([a-zA-Z][\w+.-]*):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if not fs_path.startswith("/"):
        raise ValueError(f"{path} isn't an absolute path.")
    scheme = {None: "file", "s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{host or ''}{quote(fs_path)}")


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Create an ownership marker next to `path` to allow overwrites. Raise if `path` exists without one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, marker = resolve_hadoop_path(
        spark, f"{path}/../_{hadoop_path.getName()}.halfstar"
    )
    if file_system.exists(marker):
        return
    if file_system.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists and wasn't written by halfstar; choose another output folder."
        )
    file_system.create(marker).close()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a `_SUCCESS` marker."""
    file_system, marker = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return file_system.exists(marker)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to the marker file at `path`, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as file:
        file.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_marker`. Return an empty string if it is missing or currently unreadable."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        with closing(file_system.open(hadoop_path)) as file:
            return file.readAllBytes().decode()
    except Py4JJavaError:
        return ""


class GlobListing(Sequence[str]):
    """Sorted file names that match a glob, fetched lazily from the JVM."""

    def __init__(self, spark: SparkSession, pattern: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
        self._matches = file_system.globStatus(hadoop_path) or []

    def __len__(self) -> int:
        return len(self._matches)

    def __getitem__(self, index: int) -> str:
        return self._matches[index].getPath().getName()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
