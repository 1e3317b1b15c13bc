"""Tests for the streaming source of downloaded files, using synthetic archives."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.sources.downloads import DownloadReader, list_incomplete_archives
from halfstar.streaming.ingest import ArchiveIngest
from tests.made_up import make_export_zip
from tests.support import rows

ARCHIVE = make_export_zip("1::7::4::10", b"7::Old::Noir")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files" / "_staging").mkdir(parents=True)
    (tmp_path / "files" / "week 1").mkdir()
    for name in ("b", "c", "week 1/d", ".partial", "_staging/e"):
        (tmp_path / "files" / name).write_bytes(ARCHIVE)
    (tmp_path / "files" / "empty").touch()
    return tmp_path / "files"


def open_reader(folder, **options):
    path_options = {"path": str(folder), "journal": f"{folder.parent}/journal"}
    return DownloadReader(
        path_options | {"filesperbatch": "3", "minpartitions": "2"} | options
    )


def read_file_names_between(reader, start, end):
    batches = (
        batch
        for part in reader.partitions({"entry": start}, {"entry": end})
        for batch in reader.read(part)
    )
    return sorted(
        os.path.basename(path)
        for batch in batches
        for path in batch["path"].to_pylist()
    )


def test_each_file_is_in_exactly_one_batch_regardless_of_name_mtime_or_size(folder):
    reader = open_reader(folder)
    assert [reader.latestOffset()["entry"] for _ in range(3)] == [1, 2, 2]
    (folder / ".partial").rename(folder / "a")
    os.utime(folder / "a", (1, 1))
    (folder / "b").write_bytes(b"changed")
    (folder / "c").unlink()
    assert reader.latestOffset() == reader.latestOffset() == {"entry": 3}
    assert [read_file_names_between(reader, n, n + 1) for n in range(3)] == [
        ["b", "c", "empty"],
        ["d"],
        ["a"],
    ]


def test_restart_replays_journaled_files_and_discovers_pending_files(folder):
    assert open_reader(folder).latestOffset() == {"entry": 1}
    assert read_file_names_between(open_reader(folder), 0, 1) == ["b", "c", "empty"]
    assert (
        open_reader(folder).latestOffset()
        == open_reader(folder).latestOffset()
        == {"entry": 2}
    )
    assert read_file_names_between(open_reader(folder), 0, 2) == [
        "b",
        "c",
        "d",
        "empty",
    ]
    with pytest.raises(ValueError, match="fewer entries"):
        read_file_names_between(open_reader(folder), 3, 2)


def test_glob_filters_by_file_name(folder):
    reader = open_reader(folder, glob="[cd]")
    assert read_file_names_between(reader, 0, reader.latestOffset()["entry"]) == [
        "c",
        "d",
    ]


def test_ingest_batches_backlog_and_reports_unreadable_and_incomplete_files(
    spark, folder, tmp_path
):
    job = ArchiveIngest(spark, f"{tmp_path}/out")
    query = job.start(job.watch(str(folder), files_per_batch=3))
    query.awaitTermination()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [3, 1]
    assert job.read().select("archive_id").distinct().count() == job.read().count() == 3
    basename_expr = "substring_index(file_name, '/', -1)"
    assert rows(job.read_quarantine().selectExpr(basename_expr, "reason")) == [
        ("empty", "unreadable")
    ]
    assert rows(
        list_incomplete_archives(spark, str(folder)).selectExpr(basename_expr)
    ) == [(".partial",), ("e",)]


def test_watching_missing_folder_raises(spark, tmp_path):
    job = ArchiveIngest(spark, f"{tmp_path}/out")
    with pytest.raises(StreamingQueryException, match="isn't a folder"):
        job.run(job.watch(f"{tmp_path}/mistyped"))
