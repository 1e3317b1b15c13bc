"""Exact top-k search for each user's best unrated movies under the factor model, without scoring every pair.

A movie's score for a user is at most its bias plus the product of their factor norms. Movies are scanned
in descending order of such an upper bound, and a user's search stops once no remaining movie could enter
their top k (following Teflioudi, Gemulla and Mykytiuk, 2015). Movies are scored against the remaining users
in blocks that grow up to a fixed size. The next block is read only if some users remain, so most of a
large catalogue is pruned without being scored.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import array, double, aliased_exprs
from halfstar.models.factors import FactorModel
from halfstar.models.vectors import matrix_to_lists, lists_to_matrix
from halfstar.operators.catalogue import MIN_LIKED_RATING
from halfstar.operators.joins import lookup, aggregate_in_partitions
from halfstar.operators.lanes import PartitionedLookup
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import materialise, materialise_with_metrics, release

INITIAL_BLOCK_SIZE = 4096
MAX_BLOCK_SIZE = 262_144
USERS_PER_GROUP = 20_000
MOVIE_BATCH_SIZE = 128
NUM_NORM_STEPS = 8

_STATE_SCHEMA = "user_id BIGINT, weights ARRAY<DOUBLE>, ceiling DOUBLE, scores ARRAY<DOUBLE>, movie_ids ARRAY<BIGINT>, done BOOLEAN"


class _MovieBlock(NamedTuple):
    """Movies in descending order of their relative score bounds (`promises`).

    `promises` has one extra entry at the end: the bound of the first movie after the block.
    """

    movie_ids: np.ndarray
    weights: np.ndarray
    promises: np.ndarray


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> list[np.ndarray]:
    """Merge new candidates into each row's top-k `scores` and `ids`, sorted by descending score."""
    scores_and_ids = np.hstack([scores, new_scores]), np.hstack(
        [ids, np.broadcast_to(new_ids, new_scores.shape)]
    )
    top_indices = np.argsort(-scores_and_ids[0], axis=1, kind="stable")[
        :, : scores.shape[1]
    ]
    return [
        np.take_along_axis(values, top_indices, axis=1) for values in scores_and_ids
    ]


def _search_user_batch(
    users: pa.RecordBatch, block: _MovieBlock, k: int
) -> pa.RecordBatch:
    """Update each user's top k from one block. The `seen` column holds the block offsets of their rated movies."""
    # Replace the user bias with 1, so the dot product is the movie bias plus the factor interaction.
    user_vectors = lists_to_matrix(users["weights"], block.weights.shape[1]).copy()
    user_vectors[:, 0] = 1
    scores = lists_to_matrix(users["scores"], k).copy()
    ids = lists_to_matrix(users["movie_ids"], k).copy()
    user_bounds = users["ceiling"].to_numpy()
    seen_users = users["seen"].value_parent_indices().to_numpy()
    seen_offsets = users["seen"].flatten().to_numpy()
    by_offset = np.argsort(seen_offsets)
    seen_users = seen_users[by_offset]
    seen_offsets = seen_offsets[by_offset]

    for start in range(0, len(block.weights), MOVIE_BATCH_SIZE):
        is_pending = scores[:, -1] < block.promises[start] * user_bounds
        if not is_pending.any():
            break
        movie_slice = slice(start, start + MOVIE_BATCH_SIZE)
        new_scores = user_vectors[is_pending] @ block.weights[movie_slice].T
        user_to_row = np.cumsum(is_pending) - 1
        seen_indices = np.arange(
            *np.searchsorted(seen_offsets, [movie_slice.start, movie_slice.stop])
        )
        seen_indices = seen_indices[is_pending[seen_users[seen_indices]]]
        new_scores[
            user_to_row[seen_users[seen_indices]], seen_offsets[seen_indices] - start
        ] = -np.inf
        improves = new_scores.max(axis=1) > scores[is_pending, -1]
        rows = np.flatnonzero(is_pending)[improves]
        scores[rows], ids[rows] = _merge_top_k(
            scores[rows], ids[rows], new_scores[improves], block.movie_ids[movie_slice]
        )

    passthrough = {name: users[name] for name in ("user_id", "weights", "ceiling")}
    done = scores[:, -1] >= block.promises[-1] * user_bounds
    return pa.record_batch(
        passthrough
        | {
            "scores": matrix_to_lists(scores),
            "movie_ids": matrix_to_lists(ids),
            "done": done,
        }
    )


def _iter_block_ranges(n_movies: int, size: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < n_movies:
        yield start, size
        start = start + size
        size = min(4 * size, MAX_BLOCK_SIZE)


def _search_block(
    users: DataFrame, n_users: int, movies: DataFrame, block_size: int, k: int
) -> DataFrame:
    """Hash-partition the users into groups of bounded size and search a replica of the block for each group.

    `movies` holds the block's `block_size` movies plus the next one, which is only used to bound the remaining scores.
    """

    def search_group(user_rows: pa.Table, movie_rows: pa.Table) -> pa.Table:
        movie_rows = movie_rows.sort_by("position")
        block_rows = movie_rows.slice(0, block_size)
        block = _MovieBlock(
            movie_ids=block_rows["movie_id"].to_numpy(),
            weights=lists_to_matrix(
                block_rows["weights"].combine_chunks(), len(block_rows["weights"][0])
            ),
            promises=np.append(movie_rows["promise"].to_numpy(), -np.inf)[
                : len(block_rows) + 1
            ],
        )
        batch = pa.record_batch(
            [column.combine_chunks() for column in user_rows.columns],
            user_rows.column_names,
        )
        return pa.table(_search_user_batch(batch, block, k))

    spark = users.sparkSession
    n_groups = math.ceil(n_users / USERS_PER_GROUP)
    n_tasks = min(n_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assigned_users = users.selectExpr(
        "*", f"int(pmod(xxhash64(user_id), {n_groups})) AS lane"
    )
    replicated_movies = movies.selectExpr(
        "*", f"explode(sequence(0, {n_groups - 1})) AS lane"
    )
    users, movies = (
        df.repartition(4 * n_tasks, "lane").groupBy("lane")
        for df in (assigned_users, replicated_movies)
    )
    return users.cogroup(movies).applyInArrow(search_group, _STATE_SCHEMA)


def _group_seen_by_block(
    ratings: DataFrame, ranked: DataFrame, blocks: list[tuple[int, int]]
) -> DataFrame:
    """Materialise the block offsets of each user's rated movies (`seen`), partitioned by block `start`.

    Every user in `ratings` gets at least one row.
    """
    when_clauses = " ".join(
        f"WHEN position > {start} THEN {start}L" for start, _ in reversed(blocks)
    )

    def aggregate_offsets(
        df: DataFrame, partitioned_lookup: PartitionedLookup | None
    ) -> DataFrame:
        join = partitioned_lookup.lookup if partitioned_lookup else lookup
        return (
            join(df, ranked.select("movie_id", "position"), "movie_id")
            .selectExpr(
                "*", f"CASE {when_clauses} WHEN position IS NULL THEN 0L END AS start"
            )
            .groupBy("_lane", "user_id", "start")
            .agg(*aliased_exprs(seen="collect_set(int(position - start - 1))"))
        )

    pairs = ratings.selectExpr(
        "user_id", "IF(rating IS NULL, NULL, movie_id) AS movie_id"
    )
    return materialise(
        aggregate_in_partitions(pairs, "user_id", aggregate_offsets),
        "seen",
        None,
        ["start"],
    )


def _factor_norm_sql(rank: int) -> str:
    return f"sqrt({' + '.join(f'weights[{i}] * weights[{i}]' for i in range(1, rank + 1))})"


def _with_factor_weights(ids: DataFrame, factors: DataFrame, rank: int) -> DataFrame:
    """Add `weights`, defaulting to zeros for ids missing from `factors`, and their factor norm (`length`)."""
    join_key = ids.columns[0]
    weights_sql = f"coalesce(weights, array_repeat(0D, {rank + 1})) AS weights"
    return (
        ids.join(factors, join_key, "left")
        .selectExpr(join_key, weights_sql)
        .selectExpr("*", f"{_factor_norm_sql(rank)} AS length")
    )


def _score_bounds_sql(
    max_user_norm: float | None, movies: DataFrame
) -> tuple[str, str]:
    """Return SQL for a user's bound (`ceiling`) and a movie's relative bound (`promise`).

    No score exceeds their product. On a grid of user factor norms, `ceiling` is the maximum over all movies
    of the bias plus the product of norms, and it is interpolated linearly in between. A movie's `promise`
    is the highest ratio of its own bound to `ceiling` at any grid point.
    """
    step = (max_user_norm or 1) / NUM_NORM_STEPS
    bounds = [
        f"(weights[0] + {double(grid_index * step)} * length)"
        for grid_index in range(NUM_NORM_STEPS + 2)
    ]
    max_bounds = [
        double(value)
        for value in movies.selectExpr(
            *[f"greatest(max({b}), 1e-9)" for b in bounds]
        ).first()
    ]
    ratios = ", ".join(
        f"{bound} / {max_bound}"
        for bound, max_bound in zip(bounds, max_bounds, strict=True)
    )
    grid_index = f"length / {double(step)}"
    lower, upper = (
        f"{array(max_bounds)}[int({grid_index}) + {offset}]" for offset in (0, 1)
    )
    return (
        f"{lower} + {grid_index} % 1 * ({upper} - {lower}) AS ceiling",
        f"greatest({ratios}) AS promise",
    )


def fit_popularity_weight(
    ratings: DataFrame, min_liked_rating: float = MIN_LIKED_RATING
) -> float:
    """Estimate the gain in predicted rating that is equivalent to an e-fold increase in popularity.

    A recommendation succeeds if the movie is watched, with probability proportional to its popularity, and
    then liked. With the like probability regressed on the rating, one star adds slope / like rate to the
    log probability of success, and an e-fold increase in popularity adds 1. If all ratings or none are
    likes, there is no slope and the weight is 0.
    """
    liked_sql = f"double(rating >= {double(min_liked_rating)})"
    like_rate, slope = ratings.selectExpr(
        f"avg({liked_sql})", f"regr_slope({liked_sql}, rating)"
    ).first()
    return like_rate / slope if slope and slope > 0 else 0.0


def recommend_personalised(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    popularity_weight: float | None = None,
    initial_block_size: int = INITIAL_BLOCK_SIZE,
) -> DataFrame:
    """Return the top `k` unrated movies for every user in `ratings`, as `user_id, place, movie_id, score`.

    The score is the predicted rating plus `popularity_weight` * ln(1 + the movie's number of ratings).
    By default the weight is fitted to `ratings`; 0 ranks by predicted rating alone, which favours obscure
    movies. Every catalogued movie is a candidate. Cold-start movies and users get zero bias and factors.
    """
    if popularity_weight is None:
        popularity_weight = fit_popularity_weight(ratings)
    boosted_sql = f"array(weights[0] + {double(popularity_weight)} * log1p(n)) || slice(weights, 2, {model.rank}) AS weights"
    candidates = _with_factor_weights(
        movies.select("movie_id"),
        model.movies.selectExpr("movie_id", boosted_sql),
        model.rank,
    )
    user_bound, movie_bound = _score_bounds_sql(
        model.users.selectExpr(f"max({_factor_norm_sql(model.rank)})").first()[0],
        candidates,
    )
    ranked = with_positions(
        candidates.selectExpr("movie_id", "weights", movie_bound),
        [],
        [F.desc("promise"), "movie_id"],
    )
    ranked, movie_metrics = materialise_with_metrics(
        ranked, "ranked-movies", size="count(*)"
    )
    blocks = list(_iter_block_ranges(movie_metrics["size"], initial_block_size))
    seen = _group_seen_by_block(ratings, ranked, blocks)
    users = _with_factor_weights(
        seen.select("user_id").distinct(), model.users, model.rank
    )
    users, pending_metrics = materialise_with_metrics(
        users.selectExpr("user_id", "weights", user_bound), "users", users="count(*)"
    )
    pending = users.selectExpr(
        "*",
        f"array_repeat(double('-inf'), {k}) AS scores",
        f"array_repeat(0L, {k}) AS movie_ids",
        "false AS done",
    )
    finished = [pending.filter("done")]

    for start, size in blocks:
        if not pending_metrics["users"]:
            break
        block = ranked.filter(f"position BETWEEN {start + 1} AND {start + size + 1}")
        with_seen = pending.join(
            seen.filter(f"start = {start}").drop("start"), "user_id", "left"
        )
        state = _search_block(with_seen, pending_metrics["users"], block, size, k)
        # Drop the factors of finished users, since only their bias is needed downstream.
        state = state.withColumn(
            "weights", F.expr("IF(done, slice(weights, 1, 1), weights)")
        )
        state, pending_metrics = materialise_with_metrics(
            state, "searched-users", users="count_if(NOT done)"
        )
        finished.append(state.filter("done"))
        pending = state.filter("NOT done")
    release(ranked, seen)

    recommendations = reduce(DataFrame.union, finished).selectExpr(
        "*", "posexplode(scores) AS (slot, score)"
    )
    return recommendations.filter("score > double('-inf')").selectExpr(
        "user_id",
        "slot + 1 AS place",
        "movie_ids[slot] AS movie_id",
        f"{double(model.mu)} + weights[0] + score AS score",
    )
