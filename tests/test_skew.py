"""Tests for joins and ranking on skewed data, where one key or group holds most of the rows."""

import numpy as np
import pytest

from halfstar.functions.sql import aliased_exprs
from halfstar.models.refits import cross_validate
from halfstar.operators.joins import (
    HotKeys,
    RepeatedLookups,
    join_many_to_many,
    lookup,
    lookup_wide_totals,
)
from halfstar.operators.ranking import (
    top_and_bottom_k,
    compute_exact_quantiles,
    top_k_per_group,
    with_positions,
)
from halfstar.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan, rows

N_ROWS = 48_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with 16 shuffle partitions and with auto-broadcast and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def facts(cluster):
    return cluster.range(N_ROWS, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 7, nullif(id % 999, 5)) AS key", "id"
    )


def max_partition_fraction(df):
    sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(size for _, size in sizes) / N_ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, facts, how):
    lookup_df = cluster.range(0, 2000, 7).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_hot_key_with_identical_rows_is_spread_across_partitions(cluster, facts):
    duplicates_df = facts.select("key")
    lookup_df = cluster.range(999).selectExpr("id AS key")
    assert max_partition_fraction(duplicates_df.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(lookup(duplicates_df, lookup_df, "key", "inner")) < 0.15
    )


@pytest.mark.parametrize(("n_rows", "n_entries"), [(1200, 40), (3, 16_000)])
def test_many_to_many_join_splits_infrequent_key_with_high_fanout(
    cluster, n_rows, n_entries
):
    left_df = cluster.range(40_000, numPartitions=8).selectExpr(
        f"IF(id < {n_rows}, -1, nullif(id, 9999)) AS key", "id"
    )
    right_df = cluster.range(n_entries + 2000, numPartitions=1).selectExpr(
        "IF(id < 2000, id * 9, -1) AS key", "-id AS n"
    )
    joined = join_many_to_many(left_df, right_df, "key")
    assert_same_rows(joined, left_df.join(right_df, "key"))
    assert max_partition_fraction(left_df.join(right_df, "key")) > 1
    assert max_partition_fraction(joined) < 0.35


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_wide_totals_joins_both_hot_and_cold_keys(facts, how):
    def compute_totals(df):
        return df.groupBy("key").agg(*aliased_exprs(total="sum(id)"))

    source = facts.filter("key % 2 = 1")
    joined = lookup_wide_totals(
        facts, source, compute_totals, ["key"], how, HotKeys(facts, "key")
    )
    assert_same_rows(joined, facts.join(compute_totals(source), "key", how))
    assert max_partition_fraction(joined.filter("total > 0")) < 0.15


def test_cross_validation_is_unchanged_when_hot_user_is_aggregated_separately(
    spark, spark_at_scale
):
    columns = (
        "IF(id % 3 = 0, 7, id % 997) AS user_id",
        "id % 101 AS movie_id",
        "pmod(hash(id), 10) / 2D AS rating",
    )
    unsplit_df, split_df = (
        session.range(9000).selectExpr(*columns) for session in (spark, spark_at_scale)
    )
    assert (
        HotKeys(split_df, "user_id").pieces
        and not HotKeys(unsplit_df, "user_id").pieces
    )
    assert_same_rows(
        cross_validate(split_df, lams=[0.0, 4.0]),
        cross_validate(unsplit_df, lams=[0.0, 4.0]),
    )


@pytest.mark.parametrize("skewed", [False, True])
def test_repeated_lookups_shuffle_facts_only_once(spark_at_scale, skewed):
    facts = spark_at_scale.range(N_ROWS).selectExpr(
        f"IF({skewed} AND id % 2 = 0, 7, id % 999) AS key"
    )
    lookup_df = spark_at_scale.range(999).selectExpr("id AS key", "-id AS value")
    with RepeatedLookups(facts) as lookups:
        joined = lookups.join(lookup_df, "key")
        assert_same_rows(joined, facts.join(lookup_df, "key"))
        assert "Exchange" not in get_physical_plan(joined).split("InMemoryTableScan")[0]


def test_partitioning_is_deterministic_when_lost_shuffle_output_is_recomputed(
    cluster, facts
):
    joined = lookup(
        facts.repartition("id"), cluster.range(999).selectExpr("id AS key"), "key"
    )
    partition_assignments = joined.selectExpr("id", "spark_partition_id() AS task")
    sc = cluster.sparkContext._jsc.sc()
    first_shuffle_id = sc.newShuffleId() + 1
    expected = rows(partition_assignments)
    shuffle_ids = range(first_shuffle_id, sc.newShuffleId())
    assert len(shuffle_ids) == 3
    for shuffle_id in shuffle_ids:
        sc.env().mapOutputTracker().unregisterMapOutput(
            shuffle_id, 0, sc.env().blockManager().shuffleServerId()
        )
    assert rows(partition_assignments) == expected


def test_lookup_broadcasts_only_small_tables(spark):
    keys = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        lookup(keys, spark.range(10).selectExpr("id", "id AS value"), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(10), keys.selectExpr("id", "id AS value"), "id")
    )


def test_large_group_is_ranked_across_multiple_partitions(cluster):
    values = cluster.range(N_ROWS).selectExpr(
        "'all' AS name", f"id * 7919 % {N_ROWS} AS value"
    )
    ranked = with_positions(values, ["name"], ["value"], weight="2")
    assert (
        ranked.filter(f"position = 2 * value + 2 AND group_size = {2 * N_ROWS}").count()
        == N_ROWS
    )
    assert max_partition_fraction(ranked.filter("position > 0")) < 0.3


def test_top_k_per_group_applies_partial_limit_before_shuffle(facts):
    top_k_df = top_k_per_group(facts, ["key"], ["id"], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert rows(top_k_df.filter("key = 7")) == [(7, 0, 1), (7, 2, 2)]


def test_top_and_bottom_k_overlap_on_small_input(spark):
    actual = top_and_bottom_k(spark.range(3), ["id"], 2, ("first", "last"))
    assert rows(actual) == [
        ("first", 1, 0),
        ("first", 2, 1),
        ("last", 2, 1),
        ("last", 3, 2),
    ]


def test_quantiles_match_numpy(either_spark):
    rng = np.random.default_rng(3)
    groups = {
        size: rng.normal(size=size).round(size % 3).tolist()
        for size in (1, 2, 3, 4, 5, 99, 1001)
    }
    values = [
        (size, value) for size, group in groups.items() for value in [*group, None]
    ]
    probs = {"least": 0.0, "tenth": 0.1, "q1": 0.25, "median": 0.5, "most": 1.0}
    actual = rows(
        compute_exact_quantiles(
            create_small_df(either_spark, values, "size INT, value DOUBLE"),
            ["size"],
            "value",
            probs,
        )
    )
    expected = [
        [size, size, *np.quantile(group, list(probs.values()))]
        for size, group in groups.items()
    ]
    np.testing.assert_allclose(actual, expected)
