"""Tests for the end-to-end jobs and their output tables."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from halfstar.models.evaluation import rmse
from halfstar.operators.catalogue import preview_genre_rows
from halfstar.queries.shared_sql import (
    fitted,
    genre_rows,
    lambda_grid_sql,
    score_rows_sql,
)
from halfstar.sources.tables import RATING_SCHEMA, read_table, create_small_df
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import connect, rows

CURVES = {
    "lambda_sweep_movie": 41,
    "lambda_sweep_movie_user": 41,
    "lambda_sweep_genre": 13,
    "lambda_sweep_full": 9,
}


def test_preview_breaks_ties_across_editions_by_genre_and_line_number(spark):
    tied_ratings = [(1, 1, 4.0, 0, n, -n) for n in range(9)]
    ratings_df = create_small_df(
        spark, tied_ratings, f"{RATING_SCHEMA}, edition INT, line_no INT"
    )
    editions = [(1, n, f"T{n}", "Noir|Farce" if n < 3 else "Noir") for n in range(9)]
    movies_df = create_small_df(
        spark, editions, "movie_id BIGINT, edition INT, title STRING, genres STRING"
    )
    preview = rows(
        preview_genre_rows(ratings_df, movies_df, tie_break=["line_no"]).select(
            "place", "title"
        )
    )
    assert preview == [(1, "T2"), (2, "T1"), (3, "T0"), (4, "T8"), (5, "T7")]
