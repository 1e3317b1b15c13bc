"""Result comparison helpers and single-machine reference implementations."""

import io
import os
import uuid
import zipfile

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.queries import shared_sql
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = f"{data_dir}/{table_name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table_name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _to_sorted_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(index, field.name, table[index].cast(pa.int64()))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only float columns allow rounding error."""
    actual = _to_sorted_pandas(actual)
    expected = _to_sorted_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    float_cols = list(expected.select_dtypes("float").columns)
    pd.testing.assert_frame_equal(
        actual.drop(columns=float_cols),
        expected.drop(columns=float_cols),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual[float_cols], expected[float_cols], rtol=1e-9, atol=1e-9
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def load_rating_history(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, "SELECT * FROM ratings WHERE rating IS NOT NULL"
    ).to_pandas()


def genre_rows(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"WITH {shared_sql.TRAIN_CTE} SELECT * FROM {shared_sql.genre_rows('train')}",
    ).to_pandas()


def compute_additive_predictions(data_dir: str) -> pd.DataFrame:
    """Score the new ratings with the movie and user model, adding `mu`, `b_movie`, `b_user` and `prediction`."""
    model_ctes = shared_sql.fitted("train", 2, shared_sql.lambda_grid_sql(3, 3))
    sql = f"WITH {shared_sql.TRAIN_CTE}, {model_ctes} SELECT * FROM {shared_sql.score_rows_sql('new_ratings', 2)}"
    return run_sql(data_dir, sql).to_pandas().set_index("message_id").sort_index()


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt(np.square(errors.dropna()).mean()))


def with_archive_ratings(
    connection: duckdb.DuckDBPyConnection,
) -> duckdb.DuckDBPyConnection:
    """Create the `archive_ratings` view, extracting each archive fully in memory."""
    lines = []
    for archive_id, content in connection.sql(
        "SELECT archive_id, zip_bytes FROM rating_archives"
    ).fetchall():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            member_contents = {
                member: archive.read(member)
                for member in (RATINGS_MEMBER, MOVIES_MEMBER)
            }
        except (zipfile.BadZipFile, KeyError):
            continue
        for member, text in member_contents.items():
            numbered_lines = enumerate(
                text.decode(errors="replace").replace("\r\n", "\n").split("\n"), 1
            )
            lines += [
                (archive_id, member, line_no, line) for line_no, line in numbered_lines
            ]
    connection.register(
        "lines",
        pd.DataFrame(lines, columns=["archive_id", "member", "line_no", "line_text"]),
    )
    connection.sql(f"""
        CREATE VIEW archive_ratings AS
        SELECT archive_id, line_no, user_id, movie_id, rating, rated_at, title, genres
        FROM {shared_sql.parse_rating_lines_sql("lines")}
        LEFT JOIN (SELECT archive_id, movie_id, max_by(title, line_no) AS title, max_by(genres, line_no) AS genres
                   FROM {shared_sql.parse_movie_lines_sql("lines")} WHERE member = '{MOVIES_MEMBER}' GROUP BY ALL)
             USING (archive_id, movie_id)
        WHERE member = '{RATINGS_MEMBER}' AND reason IS NULL""")
    return connection


def delete_first_commit(output_dir):
    """Delete batch 0's commit markers to simulate a crash between writing the batch and committing the checkpoint."""
    markers = [*output_dir.rglob("commits/0"), *output_dir.rglob("commits/.0.crc")]
    assert markers
    for marker in markers:
        marker.unlink()


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the total shuffle write records from its stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
