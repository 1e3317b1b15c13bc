"""Tests for partitioning in the yearly backtest."""

import re

from halfstar.models.refits import run_yearly_backtest
from tests.made_up import make_dense_ratings
from tests.support import assert_same_rows, get_physical_plan


def test_join_partitions_scale_with_rating_count(spark, spark_at_scale, monkeypatch):
    monkeypatch.setattr("halfstar.sources.scratch.ROWS_PER_TASK", 1500)
    repartitioned_df = run_yearly_backtest(make_dense_ratings(spark_at_scale))
    # Expect a repartition on both sides of each of the four joins.
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(repartitioned_df))
        == ["12"] * 8
    )
    assert_same_rows(repartitioned_df, run_yearly_backtest(make_dense_ratings(spark)))
