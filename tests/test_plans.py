"""Tests for column pruning, join strategies and shuffles in physical plans."""

import re

import pytest

from halfstar.operators.joins import lookup
from halfstar.queries.registry import all_queries
from tests.made_up import write_tables
from tests.support import get_physical_plan

COLUMNS_READ = {
    "movie_profile": {"movie_id", "rating"},
    "user_activity_bands": {"user_id", "rating"},
    "genre_stats": {"movie_id", "rating", "genres"},
    "weekly_trend": {"movie_id", "rating", "rated_at", "genres"},
    "genre_correlations": {"user_id", "movie_id", "rating", "genres"},
}


@pytest.mark.parametrize(("name", "columns"), COLUMNS_READ.items())
def test_scans_prune_columns_and_push_down_null_filter(
    spark, small_data, name, columns
):
    plan = get_physical_plan(all_queries()[name](spark, small_data))
    assert (
        set(
            re.findall(
                r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*?)>", plan))
            )
        )
        == columns
    )
    assert "IsNotNull(rating)" in plan


@pytest.mark.parametrize("name", ["weekly_trend", "rmse"])
def test_large_tables_use_salted_join_instead_of_broadcast(
    spark_at_scale, awkward_data, name
):
    plan = get_physical_plan(all_queries()[name](spark_at_scale, awkward_data))
    assert "Broadcast" not in plan
    assert "_salt" in plan


@pytest.mark.parametrize(
    ("title_length", "is_broadcast"), [(10, True), (20_000, False)]
)
def test_derived_table_is_computed_once_for_size_check_and_join(
    spark, title_length, is_broadcast
):
    titles = (
        spark.range(2000)
        .selectExpr("id", f"repeat('x', {title_length}) AS title")
        .distinct()
    )
    joined = lookup(spark.range(0, 10**8, 7), titles, "id")
    assert "Aggregate" not in get_physical_plan(joined)
    assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


def test_read_after_large_upsert_does_not_shuffle(spark_at_scale, awkward_data):
    assert "Exchange" not in get_physical_plan(
        all_queries()["upsert_ratings"](spark_at_scale, awkward_data)
    )
