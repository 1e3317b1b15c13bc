"""Tests for reading, auditing and ingesting zip archives. The corrupt archives are synthetic."""

import zipfile

import pytest

from halfstar.operators.audit import audit_archives
from halfstar.plans.ingest import ingest_archive_folder, ingest_archives
from halfstar.queries import loading
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    extract_member_lines,
    read_archives,
    read_member,
    scan_zip_member,
    materialise_chunks,
    unpack,
)
from halfstar.sources.tables import SCHEMAS, create_small_df
from halfstar.streaming.ingest import ArchiveIngest
from tests.made_up import make_archive_rows, make_export_zip, zip_bytes
from tests.support import connect, delete_first_commit, rows

VALID_ARCHIVE = make_export_zip(
    "1::7::4::10\r\nbad\r\n2::8::3::20", b"7::Old::Noir\n7::Caf\xe9 (1999)::Farce\nid\n"
)
ARCHIVES = [
    VALID_ARCHIVE,
    VALID_ARCHIVE,
    None,
    VALID_ARCHIVE[:-30],
    b"<html>not found</html>",
    zip_bytes({RATINGS_MEMBER: "3::7::1::30\n"}),
    zip_bytes({f"backup/{RATINGS_MEMBER}": "4::7::1::40\n", MOVIES_MEMBER: ""}),
    make_export_zip("5::7::1::50\n", "", zipfile.ZIP_STORED).replace(b"::50", b"::51"),
    make_export_zip("", "\n"),
    None,
    b"<html>not found</html>",
]
UNREADABLE_FILES = ["empty.zip", "huge.bin", "notes"]


def archives(spark, contents=ARCHIVES):
    return create_small_df(
        spark, make_archive_rows(contents), SCHEMAS["rating_archives"]
    )


def test_audit_reports_status_line_counts_and_duplicates(either_spark):
    assert rows(audit_archives(archives(either_spark))) == [
        (1, "ok", 3, 3, None),
        (2, "ok", 3, 3, 1),
        (3, "unreadable", None, None, None),
        (4, "unreadable", None, None, None),
        (5, "unreadable", None, None, None),
        (6, "missing_member", None, None, None),
        (7, "missing_member", None, None, None),
        (8, "damaged_member", None, None, None),
        (9, "ok", 0, 1, None),
        (10, "unreadable", None, None, None),
        (11, "unreadable", None, None, 5),
    ]


def test_read_member_returns_lines_from_all_intact_members(spark):
    lines = [(1, "1::7::4::10"), (2, "bad"), (3, "2::8::3::20")]
    expected = [(archive_id, *line) for archive_id in (1, 2) for line in lines] + [
        (6, 1, "3::7::1::30")
    ]
    assert (
        rows(read_member(archives(spark), RATINGS_MEMBER).drop("file_name")) == expected
    )


@pytest.mark.parametrize("piece_bytes", [1, 4, 1000])
def test_lines_are_independent_of_chunk_boundaries(spark, piece_bytes):
    content = zip_bytes(
        {"text": "é灯\r\n\n\r\na\rb\n".encode() + b"\xff\r\r\n\nlast\r"}
    )
    lines_df = extract_member_lines(
        unpack(archives(spark, [content]), ["text"], piece_bytes), "text"
    )
    expected = ["é灯", "", "", "a\rb", "\ufffd\r", "", "last\r"]
    assert rows(lines_df.select("line_no", "line_text")) == list(enumerate(expected, 1))


def test_ingest_quarantines_malformed_lines_and_unreadable_archives(spark, tmp_path):
    ratings_df = ingest_archives(archives(spark, ARCHIVES[1:4]), str(tmp_path))
    assert rows(ratings_df) == [
        (1, 1, 1, 7, 4, 10, "Caf\ufffd (1999)", "Farce"),
        (1, 3, 2, 8, 3, 20, None, None),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine").drop("file_name")) == [
        (1, MOVIES_MEMBER, 3, "id", "movie_id"),
        (1, RATINGS_MEMBER, 2, "bad", "field_count"),
        (2, None, None, None, "unreadable"),
        (3, None, None, None, "unreadable"),
    ]


def test_scan_zip_member_reads_directory_glob_or_single_file(spark, tmp_path):
    (tmp_path / "one.zip").write_bytes(zip_bytes({"notes": "a\nb\n"}))
    (tmp_path / "two.zip").write_bytes(VALID_ARCHIVE[:50])
    (tmp_path / "three.txt").write_bytes(zip_bytes({"notes": "c\n"}))
    (tmp_path / "_four 100%").write_bytes(zip_bytes({"notes": "d"}))

    def scan_lines(path, *glob):
        return rows(
            scan_zip_member(spark, str(path), "notes", *glob).select(
                "line_no", "line_text"
            )
        )

    assert scan_lines(tmp_path) == [(1, "a"), (1, "c"), (1, "d"), (2, "b")]
    assert (
        scan_lines(tmp_path, "*.zip")
        == scan_lines(tmp_path / "one.zip")
        == [(1, "a"), (2, "b")]
    )


@pytest.fixture
def downloads(tmp_path):
    """Create a directory with unusual file names, an empty file and two files over 2 GiB (sparse to save disk space)."""
    input_dir = tmp_path / "down loads"
    (input_dir / "nested").mkdir(parents=True)
    for name, content in {
        "a.zip": VALID_ARCHIVE,
        "B.ZIP": VALID_ARCHIVE,
        "nested/c": VALID_ARCHIVE,
        "empty.zip": b"",
        "notes": b"x",
    }.items():
        (input_dir / name).write_bytes(content)
    for name, trailing_bytes in {"huge.zip": VALID_ARCHIVE, "huge.bin": b"x"}.items():
        with open(input_dir / name, "wb") as file:
            file.seek(1 << 31)
            file.write(trailing_bytes)
    return input_dir


def assert_ingest_reconciles(
    ratings_df, quarantine_df, n_valid_archives, expected_unreadable
):
    assert [n for _, n in ratings_df.groupBy("archive_id").count().collect()] == [
        2
    ] * n_valid_archives
    unreadable_df = quarantine_df.filter("reason = 'unreadable'").selectExpr(
        "substring_index(file_name, '/', -1)"
    )
    assert [name for (name,) in rows(unreadable_df)] == expected_unreadable


def test_folder_ingest_loads_or_quarantines_every_file(spark, downloads, tmp_path):
    ratings_df = ingest_archive_folder(spark, str(downloads), f"{tmp_path}/out")
    assert_ingest_reconciles(
        ratings_df,
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        4,
        UNREADABLE_FILES,
    )
    assert (
        audit_archives(read_archives(spark, str(downloads), "[!h]*"))
        .filter("copy_of IS NOT NULL")
        .count()
        == 2
    )


def test_streaming_ingest_is_exactly_once_across_replays(spark, downloads, tmp_path):
    job = ArchiveIngest(spark, f"{tmp_path}/out")
    assert_ingest_reconciles(
        job.run(job.watch(str(downloads))), job.read_quarantine(), 4, UNREADABLE_FILES
    )
    delete_first_commit(tmp_path / "out")
    (downloads / "void").touch()
    ratings_df = job.run(job.watch(str(downloads)))
    assert_ingest_reconciles(
        ratings_df, job.read_quarantine(), 4, [*UNREADABLE_FILES, "void"]
    )


def test_unpack_result_is_unchanged_when_members_exceed_buffer(spark, monkeypatch):
    buffered_rows = rows(unpack(archives(spark), [RATINGS_MEMBER, MOVIES_MEMBER]))
    monkeypatch.setattr("halfstar.sources.archives.BATCH_CHARACTERS", 3)
    assert (
        rows(unpack(archives(spark), [RATINGS_MEMBER, MOVIES_MEMBER])) == buffered_rows
    )


def test_large_archive_chunks_are_discarded_when_later_checksum_fails(
    either_spark, monkeypatch
):
    corrupt_movies_archive = make_export_zip(
        "5::7::1::50\n", "7::Old::Noir", zipfile.ZIP_STORED
    ).replace(b"Old", b"New")
    archives_df = archives(either_spark, [*ARCHIVES, corrupt_movies_archive])
    members = [RATINGS_MEMBER, MOVIES_MEMBER]
    buffered_rows = rows(unpack(archives_df, members))
    monkeypatch.setattr("halfstar.sources.archives.BATCH_CHARACTERS", 3)
    assert rows(materialise_chunks(archives_df, members)) == buffered_rows


def test_audit_line_counts_match_lines_read(spark, medium_data):
    line_counts = dict(
        loading.read_archive_member(spark, medium_data)
        .groupBy("archive_id")
        .count()
        .collect()
    )
    valid_archives = (
        loading.audit_archives(spark, medium_data).filter("status = 'ok'").collect()
    )
    assert valid_archives
    assert all(
        row.n_rating_lines == line_counts.get(row.archive_id, 0)
        for row in valid_archives
    )
