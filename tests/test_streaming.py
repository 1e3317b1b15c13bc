"""Tests that streaming jobs match batch results across restarts, late files and replayed batches."""

import os

import pytest

from halfstar.queries import loading_sql, streams_sql
from halfstar.sources.tables import read_table, stream_table
from halfstar.streaming.ingest import LineIngest
from halfstar.streaming.profiles import GenreStats
from tests.made_up import make_edge_case_tables
from tests.support import assert_same_rows, connect, rows, run_sql

OLD_TIMESTAMP = 1_000_000_000


def test_running_job_output_is_readable_between_batches(spark, awkward_data, tmp_path):
    ratings_stream = stream_table(spark, awkward_data, "new_ratings", files_per_batch=1)
    query = GenreStats(spark, str(tmp_path), "1 second").start(
        ratings_stream, read_table(spark, awkward_data, "movies")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        reader = GenreStats(spark.newSession(), str(tmp_path))
        assert_same_rows(
            reader.read(), run_sql(awkward_data, streams_sql.STREAM_GENRE_STATS)
        )
    finally:
        query.stop()


def test_malformed_lines_are_quarantined_in_every_batch(spark, awkward_data, tmp_path):
    job = LineIngest(spark, str(tmp_path))
    job.run(stream_table(spark, awkward_data, "rating_lines", files_per_batch=1))
    assert_same_rows(
        job.read_quarantine(),
        run_sql(awkward_data, loading_sql.QUARANTINE_RATING_LINES),
    )
