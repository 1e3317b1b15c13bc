import pytest

from halfstar.cli import main
from tests.made_up import zip_bytes
from tests.support import rows


def test_run_writes_result_alongside_query_tables(spark, small_data, tmp_path, capsys):
    main(["run", "load_movie_lines", "--data", small_data, "--output", str(tmp_path)])
    assert "movie_id" in capsys.readouterr().out
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == rows(
        spark.read.parquet(f"{tmp_path}/movies")
    )


@pytest.mark.parametrize("command", ["ingest-archives", "ingest-new-archives"])
def test_ingest_commands_accept_custom_member_names(spark, tmp_path, capsys, command):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "all.zip").write_bytes(
        zip_bytes({"r.txt": "1::2::3::4\n", "m.txt": "2::Alpha (1995)::Noir\n"})
    )
    member_args = ["--ratings-member", "r.txt", "--movies-member", "m.txt"]
    main(
        [
            command,
            "--archives",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
            *member_args,
        ]
    )
    assert "Alpha (1995)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "expected"), [("ratings", (1, 2, 3.0, 4)), ("movies", (1, 1, "2", "3::4"))]
)
def test_load_commands_read_text_directories(spark, tmp_path, kind, expected):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.dat").write_text("1::2::3::4\n")
    main([f"load-{kind}", f"--{kind}", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out/{kind}")) == [expected]
