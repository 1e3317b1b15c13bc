"""Average-linkage clustering in rounds of reciprocal nearest neighbours (Murtagh, 1983; Sumengen et al., 2021).

Average linkage is reducible: a merged cluster is never closer to a third than both of its parts were.
Reciprocal nearest neighbours can therefore be merged immediately, regardless of other merges. Each round
partitions the clusters into tasks, co-locating nearest neighbours, and gives each cluster a lower bound
on its distance to clusters in other tasks. A task merges for as long as those bounds guarantee a correct
result, and Spark then re-aggregates the pair totals.

Pairs are stored sparsely: those without a correlation have no row and are at distance 1. A cluster is
identified by the minimum rank of its members.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import materialise, materialise_with_metrics, release

CLUSTERS_PER_TASK = 512

# `nearness` is a packed sort key: the distance at nine decimals, then the other cluster's 32-bit id as a tie-breaker.
_DECIMALS, _ID_BITS = 1e9, 32
_UNRELATED = int(_DECIMALS) << _ID_BITS
NO_LIMIT = (1 << 63) - 1
_MERGE_RESULT_SCHEMA = "rank BIGINT, is_pooled BOOLEAN, size BIGINT, taker BIGINT, distance DOUBLE, survivor BIGINT"


def find_safe_merges(
    ids: np.ndarray, sizes: np.ndarray, totals: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the two indexes and the distance of each merge that no external cluster could pre-empt.

    `ids` must be sorted in ascending order. `totals` holds the summed correlations between these clusters,
    and `bounds` holds a lower bound on each cluster's packed distance key to any external cluster.
    """
    active = np.arange(len(ids))
    sizes = sizes.copy()
    totals = totals.copy()
    bounds = bounds.copy()
    while len(active) > 1:
        distances = 1 - totals[np.ix_(active, active)] / np.outer(
            sizes[active], sizes[active]
        )
        sort_keys = (
            np.rint(distances * _DECIMALS).astype(np.int64) << _ID_BITS | ids[active]
        )
        np.fill_diagonal(sort_keys, NO_LIMIT)
        idx = np.arange(len(active))
        nearest = sort_keys.argmin(axis=1)
        is_safe = sort_keys.min(axis=1) < bounds[active]
        targets = np.flatnonzero(
            (idx < nearest) & (nearest[nearest] == idx) & is_safe & is_safe[nearest]
        )
        if not len(targets):
            return
        for a, b, distance in zip(
            active[targets],
            active[nearest[targets]],
            distances[targets, nearest[targets]],
        ):
            totals[a] = totals[:, a] = totals[a] + totals[b]
            sizes[a], bounds[a] = sizes[a] + sizes[b], min(bounds[a], bounds[b])
            yield a, b, distance
        active = np.delete(active, nearest[targets])


def _merge_within_task(members: pa.Table, edges: pa.Table, n_clusters: int) -> pa.Table:
    """Apply all safe merges within one task and return a row per input cluster.

    Each row has the cluster's final `size`, its merge target (`taker`) and `distance` if it was merged
    into another, and the rank of the cluster that now contains it (`survivor`).
    """
    members = members.sort_by("id")
    ids, ranks, sizes, unlinked_ids = np.stack(
        [members[name] for name in ("id", "rank", "size", "first_unrelated")]
    )
    totals = np.zeros((len(ids), len(ids)))
    totals[np.searchsorted(ids, edges["id"]), np.searchsorted(ids, edges["other"])] = (
        edges["total"]
    )
    while (is_member := np.isin(unlinked_ids, ids)).any():
        unlinked_ids += is_member
    bounds = np.where(unlinked_ids < n_clusters, _UNRELATED | unlinked_ids, NO_LIMIT)
    bounds = np.minimum(bounds, members["nearest_outside"].fill_null(NO_LIMIT))
    targets = np.full(len(ids), -1)
    distances = np.zeros(len(ids))
    roots = ranks.copy()
    for a, b, distance in list(find_safe_merges(ids, sizes, totals, bounds)):
        targets[b], distances[b], sizes[a] = ranks[a], distance, sizes[a] + sizes[b]
        roots[roots == ranks[b]] = ranks[a]
    merges = {
        "size": sizes,
        "taker": pa.array(targets, mask=targets < 0),
        "distance": distances,
        "survivor": roots,
    }
    return pa.table({"rank": ranks, "is_pooled": members["is_pooled"], **merges})


def _build_symmetric_edges(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return an edge in each direction for every pair, as `id, other, total, nearness`."""
    for side in "ab":
        endpoints = clusters.selectExpr(
            f"rank AS {side}", f"id AS id_{side}", f"size AS size_{side}"
        )
        pairs = lookup(pairs, endpoints, side, "inner")
    distance_sql = f"shiftleft(bigint(rint((1 - total / (size_a * size_b)) * {_DECIMALS}D)), {_ID_BITS}) AS level"
    edges = pairs.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id, other)", "total", distance_sql
    )
    return edges.selectExpr("id", "other", "total", "level | other AS nearness")


def _assign_clusters_to_tasks(
    clusters: DataFrame, edges: DataFrame, n_clusters: int
) -> DataFrame:
    """Assign each cluster a `task`, closest pairs first, and add the lowest id it has no edge to (`first_unrelated`)."""
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("other"))
    self_loops = clusters.selectExpr("*", "id AS other")
    adjacency = edges.unionByName(self_loops, allowMissingColumns=True).withColumn(
        "place", row_number
    )
    passthrough = {name: f"max({name})" for name in ("rank", "size", "is_pooled")}
    stats = adjacency.groupBy("id").agg(
        *aliased_exprs(
            **passthrough,
            nearest="min(nearness)",
            first_unrelated="count_if(other < place)",
        )
    )
    nearest_key = F.expr(
        f"least(nearest, IF(first_unrelated < {n_clusters}, {_UNRELATED}L | first_unrelated, NULL))"
    )
    nearest_id = nearest_key.bitwiseAND((1 << _ID_BITS) - 1)
    order = [
        F.shiftright(nearest_key, _ID_BITS),
        F.least("id", nearest_id),
        F.greatest("id", nearest_id),
        "id",
    ]
    return with_positions(stats, [], order).selectExpr(
        "*", f"(position - 1) DIV {CLUSTERS_PER_TASK} AS task"
    )


def _run_merge_tasks(
    members: GroupedData, edges: GroupedData, n_clusters: int
) -> DataFrame:
    results = members.cogroup(edges).applyInArrow(
        lambda a, b: _merge_within_task(a, b, n_clusters), _MERGE_RESULT_SCHEMA
    )
    return materialise(results, "cluster-merges")


def _run_final_merge_round(
    clusters: DataFrame, pairs: DataFrame, n_clusters: int
) -> DataFrame:
    """Run a merge round for clusters that fit in one task, which needs no task assignment or external bounds."""
    members = clusters.selectExpr(
        "*", f"{n_clusters}L AS first_unrelated", "bigint(NULL) AS nearest_outside"
    )
    grouped = (
        df.withColumn("task", F.lit(0)).groupBy("task")
        for df in (members, _build_symmetric_edges(clusters, pairs))
    )
    return _run_merge_tasks(*grouped, n_clusters)


def _run_merge_round(
    clusters: DataFrame, pairs: DataFrame, n_clusters: int
) -> DataFrame:
    """Run one merge round and return the materialised results, with schema `_MERGE_RESULT_SCHEMA`.

    The `id` column must number the clusters from 0 in rank order.
    """
    edges = materialise(_build_symmetric_edges(clusters, pairs), "cluster-links")
    assigned = materialise(
        _assign_clusters_to_tasks(clusters, edges, n_clusters), "dealt-clusters"
    )
    tasks = assigned.select("id", "task")
    task_edges = lookup(
        lookup(edges, tasks.toDF("id", "own_task"), "id"),
        tasks.toDF("other", "other_task"),
        "other",
    )
    bounds = (
        task_edges.filter("own_task != other_task")
        .groupBy("id")
        .agg(*aliased_exprs(nearest_outside="min(nearness)"))
    )
    members = assigned.join(bounds, "id", "left").groupBy("task")
    results = _run_merge_tasks(
        members,
        task_edges.filter("own_task = other_task").groupBy("own_task"),
        n_clusters,
    )
    release(edges, assigned)
    return results


def _aggregate_merged_pairs(pairs: DataFrame, merge_results: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup(
            pairs,
            merge_results.selectExpr(f"rank AS {side}", f"survivor AS new_{side}"),
            side,
        )
    grouped = pairs.filter("new_a != new_b").groupBy(
        *aliased_exprs(a="least(new_a, new_b)", b="greatest(new_a, new_b)")
    )
    return grouped.agg(*aliased_exprs(total="sum(total)"))


def compute_average_linkage(items: DataFrame, correlations: DataFrame) -> DataFrame:
    """Return the full dendrogram as `step, a, b, distance, size, merged_size`.

    Each step merges cluster `b`, which has `size` members, into cluster `a`. `items` has consecutive `rank`
    values from 0, and `correlations` has the `correlation` of some pairs `a < b`. The result is equivalent
    to repeatedly merging the two clusters with the lowest mean of 1 - correlation, rounded to nine
    decimals, with ties broken by the lowest `a` and then `b`.
    """
    clusters = items.selectExpr("rank", "1L AS size", "false AS is_pooled")
    merges = []
    pairs = materialise(
        correlations.selectExpr("a", "b", "correlation AS total"), "cluster-pairs"
    )
    while True:
        linked = pairs.selectExpr(
            "explode(array(a, b)) AS rank", "true AS is_linked"
        ).distinct()
        flagged = materialise(clusters.join(linked, "rank", "left"), "clusters")
        # Isolated clusters merge into cluster 0 at distance 1. A single placeholder holds their combined size.
        isolated = flagged.filter("is_linked IS NULL AND rank > 0")
        merges.append(
            isolated.filter("NOT is_pooled").selectExpr(
                "0L AS a", "rank AS b", "1D AS distance", "size"
            )
        )
        placeholder = isolated.selectExpr(
            "min(rank) AS rank", "sum(size)", "true"
        ).filter("rank IS NOT NULL")
        active = with_positions(
            flagged.filter("is_linked OR rank = 0")
            .drop("is_linked")
            .union(placeholder),
            [],
            ["rank"],
        )
        active = active.selectExpr(*clusters.columns, "position - 1 AS id")
        active, metrics = materialise_with_metrics(
            active, "active-clusters", n="count(*)"
        )
        is_last = metrics["n"] <= CLUSTERS_PER_TASK
        results = (_run_final_merge_round if is_last else _run_merge_round)(
            active, pairs, metrics["n"]
        )
        merges.append(
            results.filter("taker IS NOT NULL AND NOT is_pooled").select(
                "taker", "rank", "distance", "size"
            )
        )
        if is_last:
            break
        clusters = results.filter("taker IS NULL").select(clusters.columns)
        prev_pairs = pairs
        pairs = materialise(_aggregate_merged_pairs(pairs, results), "cluster-pairs")
        release(prev_pairs, active)
    steps = with_positions(
        reduce(DataFrame.union, merges),
        [],
        [F.rint(F.col("distance") * _DECIMALS), "a", "b"],
    )
    steps = steps.selectExpr("int(position) AS step", "a", "b", "distance", "size")
    return with_positions(steps, ["a"], ["step"], "size").selectExpr(
        *steps.columns, "position + 1 AS merged_size"
    )
