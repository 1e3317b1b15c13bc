"""Tests for dropping rows by keys derived from their position in the source files."""

import pytest

from halfstar.llm.rows import drop_rows_by_key, lookup_mark, with_row_keys
from halfstar.llm.simhash import SimHash
from tests.llm.made_up import documents, prose
from tests.support import assert_same_rows, get_physical_plan

VIEWS = {
    "scan": (True, lambda df: df),
    "filtered and renamed": (
        True,
        lambda df: df.filter("id > 9").selectExpr("id", "upper(body) AS body"),
    ),
    "exploded": (
        False,
        lambda df: df.selectExpr("explode(array(id, id + 1)) AS id", "body"),
    ),
    "doubled": (False, lambda df: df.union(df)),
}


@pytest.mark.parametrize("view", VIEWS)
def test_drops_only_listed_rows_without_shuffling_text(
    spark_at_scale, tmp_path, monkeypatch, view
):
    monkeypatch.setattr("halfstar.llm.rows.ROWS_PER_STRETCH", 50)
    columns = "id % 700 AS id", "'text' AS body", "1 AS _metadata", "2 AS key"
    spark_at_scale.range(1000, numPartitions=3).selectExpr(*columns).write.parquet(
        f"{tmp_path}/docs"
    )
    is_read_in_place, transform = VIEWS[view]
    docs_df = transform(spark_at_scale.read.parquet(f"{tmp_path}/docs"))
    keyed_df = with_row_keys(docs_df, "id", "body")
    filtered_df = drop_rows_by_key(keyed_df, keyed_df.filter("doc_id % 3 = 0"))
    assert_same_rows(filtered_df, docs_df.filter("id % 3 != 0"))
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        sorted(filtered_df.inputFiles()) == sorted(docs_df.inputFiles())
    ) == is_read_in_place


def test_lookup_mark_matches_on_row_key(spark_at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr("halfstar.llm.rows.ROWS_PER_STRETCH", 50)
    spark_at_scale.range(600, numPartitions=3).selectExpr(
        "id", "'text' AS body"
    ).write.parquet(f"{tmp_path}/docs")
    keyed_df = with_row_keys(
        spark_at_scale.read.parquet(f"{tmp_path}/docs"), "id", "body"
    )
    marks_df = keyed_df.filter("doc_id % 70 < 5").selectExpr(
        "key", "struct(-doc_id AS n, string(doc_id) AS name) AS mark"
    )
    actual = dict(keyed_df.select("doc_id", lookup_mark(marks_df)).collect())
    assert actual == {n: (-n, str(n)) if n % 70 < 5 else None for n in range(600)}


def test_deduplicates_file_read_twice(spark, tmp_path):
    documents(spark, [(1, prose(1, 50)), (2, prose(2, 50))]).write.parquet(
        path := f"{tmp_path}/docs"
    )
    assert sorted(
        row.doc_id for row in SimHash().filter(spark.read.parquet(path, path)).collect()
    ) == [1, 2]
