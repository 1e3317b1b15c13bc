"""Tests for parsing and loading text files. The malformed lines are synthetic."""

import pytest

from halfstar.operators.parsing import (
    get_valid_lines,
    parse_movie_lines,
    parse_rating_lines,
    get_quarantined_lines,
)
from halfstar.plans.ingest import ingest_text_folders
from halfstar.sources.tables import create_small_df
from halfstar.sources.text import read_lines, scan_movies, scan_ratings
from tests.made_up import BAD_RATING_LINES
from tests.support import rows


def make_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "line_text STRING")


@pytest.fixture
def folders(tmp_path):
    files = {
        "ratings/a.dat": "1::7::4.5::100\r\noops\r\n2::8::3::200",
        "ratings/b.dat": "1::7::4.5::100\n3::9::1::-5\n",
        "movies/a.dat": "7::First (1990)::Noir\n8::Other\n",
        "movies/b.dat": "7::Second (1991)::Farce\n7::Third (1992)::Fable\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_each_line_is_loaded_or_quarantined_with_reason(spark):
    valid_lines = [
        " 007 :: -3 ::-0.50:: -9 ",
        "9223372036854775807::-9223372036854775808::10::0",
    ]
    parsed_df = parse_rating_lines(
        make_lines_df(spark, [*valid_lines, *BAD_RATING_LINES])
    )
    assert rows(get_valid_lines(parsed_df).drop("line_text")) == [
        (7, -3, -0.5, -9),
        (2**63 - 1, -(2**63), 10.0, 0),
    ]
    assert dict(get_quarantined_lines(parsed_df).collect()) == BAD_RATING_LINES


def test_movie_lines_split_on_first_two_separators(spark):
    expected = {
        '1::"Great" Day, The (1995)::Farce': (1, '"Great" Day, The (1995)', "Farce"),
        "7::A::B::C": (7, "A", "B::C"),
        " 7 :: A ": (7, " A ", ""),
        "7:::A": (7, ":A", ""),
        "x::A::B": (None, "A", "B"),
        "": (None, "", ""),
    }
    parsed_df = parse_movie_lines(make_lines_df(spark, expected)).drop("reason")
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_lines_are_numbered_in_order_across_files_and_blocks(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 601)]
    for name, file_lines in {
        "a": lines[:100],
        "b": lines[100:550],
        "c": lines[550:],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert rows(
        read_lines(session, str(tmp_path)).select("line_id", "line_text")
    ) == list(enumerate(lines, 1))


def test_scans_read_directories(spark, folders):
    assert rows(scan_ratings(spark, f"{folders}/ratings")) == [(1, 7, 4.5, 100)] * 2 + [
        (2, 8, 3, 200),
        (3, 9, 1, -5),
    ]
    assert rows(scan_movies(spark, f"{folders}/movies"))[-1] == (8, "Other", "")


def test_custom_separator_is_matched_literally(spark, tmp_path):
    (tmp_path / "lines").write_text("1|2|3.5|4\n1::2::3::4\n")
    assert rows(scan_ratings(spark, str(tmp_path), separator="|")) == [(1, 2, 3.5, 4)]


def test_ingest_deduplicates_movies_keeping_last_line(spark, folders):
    ratings_df = ingest_text_folders(
        spark, f"{folders}/ratings", f"{folders}/movies", f"{folders}/out"
    )
    assert rows(ratings_df.select("movie_id", "title", "genres", "release_year")) == [
        (7, "Third (1992)", "Fable", 1992),
        (7, "Third (1992)", "Fable", 1992),
        (8, "Other", "", None),
        (9, None, None, None),
    ]
    assert rows(spark.read.parquet(f"{folders}/out/quarantine").drop("file_name")) == [
        (2, "oops", "field_count")
    ]
