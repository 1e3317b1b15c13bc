"""Tests for factor, feature and cluster models, using held-out accuracy and brute-force references."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.functions.sql import uniform
from halfstar.models.evaluation import rmse
from halfstar.models.genre_clusters import GenreTree
from halfstar.models.linkage import NO_LIMIT, compute_average_linkage, find_safe_merges
from halfstar.queries.shared_sql import (
    TRAIN_CTE,
    fitted,
    lambda_grid_sql,
    score_rows_sql,
)
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import read_table, create_small_df
from tests.made_up import write_tables
from tests.support import genre_rows, rows


def index_by_message_id(predictions):
    return predictions.toPandas().set_index("message_id").sort_index()


def naive_average_linkage(genres, correlation):
    """Yield each average-linkage merge together with the clusters remaining after it."""
    clusters = {genre: [genre] for genre in genres}

    def compute_distance(names):
        return np.mean(
            [
                1 - correlation.get(frozenset(pair), 0)
                for pair in product(*map(clusters.get, names))
            ]
        )

    for step in range(1, len(genres)):
        a, b = min(
            combinations(clusters, 2),
            key=lambda names: round(compute_distance(names), 9),
        )
        distance = pytest.approx(compute_distance((a, b)), abs=1e-9)
        clusters[a] = clusters[a] + clusters.pop(b)
        yield (step, a, b, distance, len(clusters[a])), list(clusters.values())


def build_genre_tree(spark, genres, correlation):
    ranks = create_small_df(
        spark,
        [(genre, rank) for rank, genre in enumerate(genres)],
        "genre STRING, rank BIGINT",
    )
    pairs = [
        (*sorted(map(genres.index, pair)), float(value))
        for pair, value in correlation.items()
    ]
    merges = compute_average_linkage(
        ranks, create_small_df(spark, pairs, "a BIGINT, b BIGINT, correlation DOUBLE")
    )
    return GenreTree(ranks, len(genres), materialise(merges, "merges"))


def test_equal_distances_merge_in_name_order(spark):
    tree = build_genre_tree(spark, "abcd", {})
    assert rows(tree.table()) == [
        (1, "a", "b", 1, 2),
        (2, "a", "c", 1, 3),
        (3, "a", "d", 1, 4),
    ]
    assert dict(tree.cut(3).collect()) == {"a": 0, "b": 0, "c": 1, "d": 2}


TIED_CORRELATIONS = st.dictionaries(
    st.frozensets(st.integers(0, 7), min_size=2, max_size=2),
    st.sampled_from([-1, -0.5, 0, 0.5]),
)


@settings(deadline=None, max_examples=300)
@given(TIED_CORRELATIONS, st.sets(st.integers(0, 7), min_size=1, max_size=5))
def test_safe_merges_match_naive_on_full_input_and_are_a_subset_on_partial_input(
    correlation, remote_ids
):
    totals = np.array(
        [[correlation.get(frozenset([a, b]), 0.0) for a in range(8)] for b in range(8)],
        float,
    )
    expected = {
        (a, b): distance
        for (_, a, b, distance, _), _ in naive_average_linkage(range(8), correlation)
    }

    def compute_merges(ids, limits):
        safe_merges = find_safe_merges(
            ids, np.ones(len(ids), int), totals[np.ix_(ids, ids)], limits
        )
        return {(ids[a], ids[b]): distance for a, b, distance in safe_merges}

    all_merges = compute_merges(np.arange(8), np.full(8, NO_LIMIT))
    assert all_merges == expected
    assert sorted(
        all_merges, key=lambda pair: (round(all_merges[pair], 9), pair)
    ) == list(expected)
    local_ids = np.setdiff1d(np.arange(8), list(remote_ids))
    distance_keys = np.rint((1 - totals) * 1e9).astype(int) << 32 | np.arange(8)
    local_merges = compute_merges(
        local_ids, distance_keys[np.ix_(local_ids, list(remote_ids))].min(axis=1)
    )
    assert local_merges == {pair: expected[pair] for pair in local_merges}


def test_distributed_linkage_matches_naive_tree_including_ties(spark, monkeypatch):
    monkeypatch.setattr("halfstar.models.linkage.CLUSTERS_PER_TASK", 6)
    rng = np.random.default_rng(3)
    genres = [f"g{n:02d}" for n in range(24)]
    correlation = {
        frozenset(rng.choice(genres[7:20], 2, False)): rng.choice([-0.5, 0, 0.5])
        for _ in range(40)
    }
    correlation |= {frozenset(pair): -0.5 for pair in combinations(genres[:7], 2)} | {
        frozenset(genres[20:22]): 1
    }
    tree = build_genre_tree(spark, genres, correlation)
    expected = list(naive_average_linkage(genres, correlation))
    assert rows(tree.table()) == [merge for merge, _ in expected]
    assert dict(tree.cut(9).collect()) == {
        genre: n for n, cluster in enumerate(expected[-9][1]) for genre in cluster
    }


def test_every_tree_cut_matches_naive_clusters(spark):
    correlation = {frozenset("cf"): 0.9, frozenset("bf"): 0.5, frozenset("ab"): -0.5}
    tree = build_genre_tree(spark, "abcdefgh", correlation)
    for _, clusters in naive_average_linkage("abcdefgh", correlation):
        expected = {
            genre: label for label, cluster in enumerate(clusters) for genre in cluster
        }
        assert dict(tree.cut(len(clusters)).collect()) == expected


def compute_taste_vectors(data):
    residual_groups = (
        data.rating - data.groupby("user_id").rating.transform("mean")
    ).groupby([data.user_id, data.genre])
    return (residual_groups.sum() / (residual_groups.size() + 3)).unstack(fill_value=0)


def within_cluster_sum_of_squares(vectors, labels):
    return (
        np.square(vectors - vectors.groupby(labels).transform("mean")).to_numpy().sum()
    )


def assign_nearest_centroid(vectors, labels):
    centroids = vectors.groupby(labels).mean()
    distances = np.square(vectors.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    return pd.Series(centroids.index[distances.argmin(axis=1)], vectors.index)
