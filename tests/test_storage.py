import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import SparkFiles

from halfstar.functions.sql import aliased_exprs
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    is_small,
    materialise,
    materialise_with_metrics,
    release,
    scratch_scope,
    shared_folder,
)
from halfstar.sources.sinks import FORMAT_OPTIONS, write_results
from halfstar.sources.tables import create_small_df
from tests.support import rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        '""',
        '"',
        'a "b", c',
        "\\",
        'ends in \\"',
        "\\N",
        "null",
        "#hash",
        "\ttab\t",
        " padded ",
    ],
    *[
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "\ufeffmark",
        "nul\x00",
        "灯🎬",
        "long" * 50_000,
    ],
]
COUNTS_SCHEMA = "key STRING, n BIGINT"


def spans(paths):
    """Return the (first, last) version range of each versioned directory in the given paths."""
    return {
        (int(first), int(last))
        for last, first in re.findall(r"version-(\d+)-from-(\d+)", " ".join(paths))
    }


def sum_counts_by_key(counts_df):
    return counts_df.groupBy("key").agg(*aliased_exprs(n="sum(n)"))


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_write_results_round_trips_and_overwrites_on_rerun(
    spark, tmp_path, file_format
):
    values = [
        (n, text, text, n / 3 if n else None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_df(
        spark, values, "id BIGINT, title STRING, genres STRING, mean DOUBLE"
    )
    write_results(df, f"{tmp_path}/out", file_format)
    assert rows(write_results(df, f"{tmp_path}/out", file_format)) == values


def test_write_results_refuses_to_overwrite_unowned_directory(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "raw.dat").write_text("1::2::3::4")
    with pytest.raises(FileExistsError):
        write_results(spark.range(1), f"{tmp_path}/ratings")
    assert (tmp_path / "ratings" / "raw.dat").exists()


def test_ownership_marker_is_written_next_to_table(spark, tmp_path):
    write_results(spark.range(1), f"{tmp_path.as_uri()}/new/numbers/")
    assert {"numbers", "_numbers.halfstar"} <= {
        path.name for path in (tmp_path / "new").iterdir()
    }


def test_materialise_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df, metrics = materialise_with_metrics(session.range(5), "numbers", total="sum(id)")
    assert metrics == {"total": 10}
    assert all(str(tmp_path) in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_is_small_requires_known_small_input_size(spark):
    materialised_df = materialise(spark.range(10), "numbers")
    assert is_small(materialised_df)
    assert not is_small(materialised_df.join(spark.range(10**9), "id"))
    assert not is_small(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id BIGINT")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialise(spark.range(3), "outside"))
    with scratch_scope():
        scoped_paths = get_input_paths(
            *run_concurrently(spark, lambda: materialise(spark.range(3), "inside"))
        )
        assert all(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.parent.exists() for path in scoped_paths)


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialise(spark.range(3), "numbers")
    result_df = write_results(spark.range(3), f"{tmp_path}/result")
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, result_df)]
    release(scratch_df.filter("id > 0"), result_df)
    assert [path.exists() for path in paths] == [True, True]
    release(scratch_df)
    assert not paths[0].exists()


def test_local_session_without_checkpoint_dir_falls_back_to_spark_files_root(spark):
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert shared_folder(local_session) == f"file://{SparkFiles.getRootDirectory()}"
