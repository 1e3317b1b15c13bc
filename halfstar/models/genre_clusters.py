"""Hierarchical clustering of genres by user rating similarity."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.linkage import compute_average_linkage
from halfstar.operators.affinity import compute_genre_correlations, genre_scores
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_result,
    release,
)


@dataclass(frozen=True)
class GenreTree:
    """A dendrogram of `merges` from `compute_average_linkage`. `genres` has `genre, rank` for its `n_genres` leaves."""

    genres: DataFrame
    n_genres: int
    merges: DataFrame

    def table(self) -> DataFrame:
        """Return one row per merge: `step, cluster_a, cluster_b, distance, n_genres`."""
        merges = self.merges
        for side in "ab":
            merges = lookup(merges, self.genres.toDF(f"cluster_{side}", side), side)
        return merges.selectExpr(
            "step", "cluster_a", "cluster_b", "distance", "int(merged_size) AS n_genres"
        )

    @cached_property
    def _leaves(self) -> DataFrame:
        """Map each `rank` to its dendrogram `leaf` index. Each cluster is a range starting at the genre that labels it.

        A cluster is offset by the previous size of the one it merges into. Offsets are summed by pointer jumping.
        """
        offsets = self.merges.selectExpr(
            "b AS rank", "a AS origin", "merged_size - size AS leaf"
        )
        while True:
            parent_offsets = offsets.toDF("origin", "next_origin", "shift")
            next_offsets = (
                lookup(offsets, parent_offsets, "origin")
                .fillna(0)
                .selectExpr("rank", "next_origin", "leaf + shift")
            )
            next_offsets, metrics = materialise_with_metrics(
                next_offsets.toDF(*offsets.columns), "leaves", n="count_if(origin > 0)"
            )
            release(offsets)
            if not metrics["n"]:
                return next_offsets.drop("origin")
            offsets = next_offsets

    def cut(self, n_clusters: int) -> DataFrame:
        """Cut the tree into `n_clusters` and return each `genre` with its `cluster`, numbered from 0 in name order."""
        merges_above_cut = self.merges.filter(
            F.col("step") > self.n_genres - n_clusters
        ).selectExpr("b AS rank")
        cluster_starts = [
            0,
            *(
                leaf
                for _, leaf in sorted(
                    merges_above_cut.join(self._leaves, "rank").collect()
                )
            ),
        ]
        start_leaf = F.array_max(
            F.filter(F.lit(cluster_starts), lambda leaf: leaf <= F.col("leaf"))
        )
        genre_leaves = self.genres.join(self._leaves, "rank", "left").fillna(0)
        return genre_leaves.select(
            "genre",
            (F.array_position(F.lit(cluster_starts), start_leaf) - 1)
            .cast("int")
            .alias("cluster"),
        )


def cluster_genres(ratings: DataFrame, movies: DataFrame) -> GenreTree:
    """Build the dendrogram of all rated genres. Pairs with an undefined correlation have distance 1."""
    scores = materialise(genre_scores(ratings, movies), "genre-scores")
    genres = with_positions(scores.select("genre").distinct(), [], ["genre"])
    genres, metrics = materialise_with_metrics(
        genres.selectExpr("genre", "position - 1 AS rank"), "genres", n="count(*)"
    )

    def compute_merges() -> DataFrame:
        correlations = materialise(
            compute_genre_correlations(scores).filter("correlation IS NOT NULL"),
            "genre-correlations",
        )
        for side in "ab":
            correlations = lookup(
                correlations, genres.toDF(f"genre_{side}", side), f"genre_{side}"
            )
        return compute_average_linkage(genres, correlations)

    merges = materialise_result(compute_merges, "genre-merges")
    release(scores)
    return GenreTree(genres, metrics["n"], merges)
