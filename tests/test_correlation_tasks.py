"""Tests for partitioning when building per-user genre pairs for genre correlations."""

import re

from halfstar.operators.affinity import compute_genre_correlations
from tests.support import assert_same_rows, get_physical_plan


def test_genre_pair_partitions_scale_with_score_count(spark_at_scale, monkeypatch):
    select_exprs = (
        "id DIV 4 AS user_id",
        "string(id % 4) AS genre",
        "2 AS n",
        "pmod(hash(id), 11) AS total",
    )
    scores_df = spark_at_scale.range(1000).selectExpr(*select_exprs)
    baseline_df = compute_genre_correlations(scores_df)
    monkeypatch.setattr("halfstar.sources.scratch.ROWS_PER_TASK", 100)
    repartitioned_df = compute_genre_correlations(scores_df)
    assert set(
        re.findall(
            r"hashpartitioning\(user_id#\w+, (\d+)\)",
            get_physical_plan(repartitioned_df),
        )
    ) == {"10"}
    assert_same_rows(repartitioned_df, baseline_df)
