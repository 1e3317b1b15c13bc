"""K-means clustering of all users by their rating patterns across genres.

Centres are initialised with k-means|| (Bahmani et al., 2012): a few rounds sample candidates weighted by
their squared distance from those already chosen, so that even a small, distant group is represented.
Lloyd iterations then move each centre to the mean of its users until few users change cluster.
Taste vectors are sparse, so the cost per user is proportional to the number of genres they have rated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import double, aliased_exprs, uniform
from halfstar.operators.affinity import genre_scores
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import (
    materialise,
    materialise_with_metrics,
    estimate_task_count,
    release,
)

TASTE_LAMBDA = 3.0
INIT_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 3
INIT_RUNS = 16
CONVERGENCE_FRACTION = 0.02
# Squared distances below this are treated as floating-point error.
DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TasteClusters:
    """Cluster assignments and centres.

    `members` has columns `user_id, n, cluster_id`; `centres` has `cluster_id, n_users, genre, mean_taste`.
    """

    members: DataFrame
    centres: DataFrame


class _ClusterStats(NamedTuple):
    sizes: np.ndarray
    means: np.ndarray
    n_moved: int


def _build_taste_vectors(scores: DataFrame, genres: DataFrame) -> DataFrame:
    """Return a sparse taste vector per user, as `user_id, n, taste`.

    `taste` holds the regularised deviation from the user's mean for each genre (`axis`) they have rated.
    """
    user_window = Window.partitionBy("user_id")
    entries = lookup(scores, genres, "genre").repartition(
        estimate_task_count(scores), "user_id"
    )
    entries = entries.withColumn(
        "mean", F.sum("total").over(user_window) / F.sum("n").over(user_window)
    )
    taste_sql = f"sort_array(collect_list(struct(axis, round((total - n * mean) / (n + {double(TASTE_LAMBDA)}), 12) AS x)))"
    return entries.groupBy("user_id").agg(*aliased_exprs(n="sum(n)", taste=taste_sql))


def _find_nearest_centres(
    tastes: pa.ListArray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre and squared distance to it. Identical vectors get identical results."""
    users, (axes, x) = tastes.value_parent_indices(), (
        field.to_numpy() for field in tastes.flatten().flatten()
    )
    sq_distances = np.stack(
        [
            centre @ centre + np.bincount(users, x * (x - 2 * centre[axes]))
            for centre in centres
        ]
    )
    return sq_distances.argmin(axis=0).astype(np.int32), sq_distances.min(axis=0)


def _assign_clusters(
    tastes: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> DataFrame:
    """Add `cluster_id`, the squared `distance` to its centre, and whether it changed from `prev_centres` (`moved`)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, distances = _find_nearest_centres(batch["taste"], centres)
            moved = labels != (
                -1
                if prev_centres is None
                else _find_nearest_centres(batch["taste"], prev_centres)[0]
            )
            names = [*batch.column_names, "cluster_id", "distance", "moved"]
            yield pa.record_batch([*batch.columns, labels, distances, moved], names)

    return tastes.mapInArrow(
        assign,
        f"{tastes.schema.toDDL()}, cluster_id INT, distance DOUBLE, moved BOOLEAN",
    )


def _sample_by_distance(
    tastes: DataFrame, centres: np.ndarray, n: int, *seeds: int
) -> np.ndarray:
    """Sample up to `n` distinct taste vectors from all users, weighted by squared distance to the nearest centre."""
    eligible = _assign_clusters(tastes, centres).filter(
        F.col("distance") > DISTANCE_TOLERANCE
    )
    sampled = (
        eligible.orderBy(F.expr(f"-ln(1 - {uniform(*seeds, 'user_id')}) / distance"))
        .select("taste")
        .take(n)
    )
    points = np.zeros((len(sampled), centres.shape[1]))
    for point, (taste,) in zip(points, sampled, strict=True):
        point[[entry.axis for entry in taste]] = [entry.x for entry in taste]
    return np.unique(points, axis=0)


def _run_lloyd_iteration(
    tastes: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> _ClusterStats:
    """Compute each cluster's size and mean, and the number of reassigned users.

    Each user is counted once, at the first entry of their taste vector.
    """
    entries = _assign_clusters(tastes, centres, prev_centres).selectExpr(
        "cluster_id", "moved", "posexplode(taste) AS (place, cell)"
    )
    agg_exprs = aliased_exprs(
        total="sum(cell.x)",
        size="count_if(place = 0)",
        moved="count_if(place = 0 AND moved)",
    )
    table = entries.groupBy("cluster_id", "cell.axis").agg(*agg_exprs).toArrow()
    cluster, axis, total, size, moved = (column.to_numpy() for column in table.columns)
    sizes = np.bincount(cluster, size, len(centres))
    means = np.zeros_like(centres)
    means[cluster, axis] = total / sizes[cluster]
    return _ClusterStats(sizes, means, moved.sum())


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ once on the candidate points and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.stack([np.square(points - centre).sum(axis=1) for centre in centres])

    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while (
        len(centres) < k
        and (sampling_weights := weights * squared_distances(centres).min(axis=0)).any()
    ):
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    cost = np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=0)) < cost:
        cost, labels = new_cost, squared_distances(centres).argmin(axis=0)
        centres = [
            np.average(points, axis=0, weights=weights * (labels == label))
            for label in np.unique(labels)
        ]
    return cost, centres


def _init_centres(tastes: DataFrame, n_genres: int, k: int, seed: int) -> np.ndarray:
    candidates = np.zeros((1, n_genres))
    for iteration in range(INIT_ROUNDS):
        candidates = np.vstack(
            [
                candidates,
                _sample_by_distance(
                    tastes, candidates, CANDIDATES_PER_CLUSTER * k, seed, iteration
                ),
            ]
        )
    (sizes, means, _), rng = _run_lloyd_iteration(
        tastes, candidates
    ), np.random.default_rng(seed)
    runs = (
        _run_weighted_kmeans(means[sizes > 0], sizes[sizes > 0], k, rng)
        for _ in range(INIT_RUNS)
    )
    return np.array(min(runs, key=lambda run: run[0])[1])


def _iterate_until_converged(
    tastes: DataFrame, centres: np.ndarray, k: int, max_iter: int
) -> tuple[np.ndarray, _ClusterStats]:
    """Run Lloyd iterations until another update would reassign few users. Return the centres and cluster statistics."""
    prev_centres, prev_stats = None, None
    for iteration in range(max_iter):
        stats = _run_lloyd_iteration(tastes, centres, prev_centres)
        if prev_stats and stats.n_moved <= CONVERGENCE_FRACTION * stats.sizes.sum():
            return prev_centres, prev_stats
        prev_centres = centres
        prev_stats = stats if iteration else None
        centres = stats.means[stats.sizes > 0]
        if len(centres) < k and len(
            extra_centres := _sample_by_distance(
                tastes, centres, k - len(centres), iteration
            )
        ):
            centres = np.vstack([centres, extra_centres])
            prev_stats = None
    raise RuntimeError(f"The taste clusters have not settled after {max_iter} passes.")


def cluster_users(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 8,
    seed: int = 1,
    max_iter: int = 100,
) -> TasteClusters:
    """Assign every user who has genre scores to one of `k` clusters of similar taste."""
    scores = materialise(genre_scores(ratings, movies), "genre-scores")
    genres = with_positions(scores.select("genre").distinct(), [], ["genre"])
    genres, metrics = materialise_with_metrics(
        genres.selectExpr("genre", "position - 1 AS axis"), "genres", n="count(*)"
    )
    tastes = materialise(_build_taste_vectors(scores, genres), "tastes")
    release(scores)
    centres = means = np.zeros((0, 0))
    sizes = np.zeros(0)
    if metrics["n"]:
        centres, (sizes, means, _) = _iterate_until_converged(
            tastes, _init_centres(tastes, metrics["n"], k, seed), k, max_iter
        )
    cluster, axis = np.indices(means.shape, np.int32).reshape(2, -1)
    columns = {
        "cluster_id": cluster,
        "n_users": sizes[cluster].astype(int),
        "axis": axis,
        "mean_taste": means.ravel(),
    }
    centres_df = (
        ratings.sparkSession.createDataFrame(pa.table(columns))
        .filter("n_users > 0")
        .join(genres, "axis")
    )
    return TasteClusters(
        _assign_clusters(tastes, centres).select("user_id", "n", "cluster_id"),
        centres_df.select("cluster_id", "n_users", "genre", "mean_taste"),
    )
