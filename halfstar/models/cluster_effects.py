"""The four-effect model extended with an interaction term between users and genre clusters."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.numeric import root_mean_square, sum_squared_deviations
from halfstar.functions.sql import double, aliased_exprs, uniform
from halfstar.models.additive import AdditiveModel
from halfstar.models.genre_clusters import GenreTree
from halfstar.models.genre_fit import FULL_LAMBDA
from halfstar.models.storage import read_summary, write_model
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import HotKeys, lookup, aggregate_in_partitions
from halfstar.operators.lanes import PartitionedLookup
from halfstar.sources.scratch import (
    materialise,
    materialise_with_metrics,
    estimate_task_count,
)
from halfstar.sources.sinks import read_results

CLUSTER_COUNTS = (1, 2, 4, 6, 8, 12)
SUMS_PER_TASK = 3_000_000
SUMMARY_SCHEMA = "n_clusters INT"
CLUSTERS_SCHEMA = "genre STRING, cluster INT"
EFFECTS_SCHEMA = "user_id BIGINT, cluster INT, n BIGINT, effect DOUBLE"

# Per user and genre: count and sum of training residuals, then count, sum and sum of squares of holdout residuals.
_SUM_EXPRESSIONS = {
    "n": "1 - held",
    "fitted": "(1 - held) * e",
    "m": "held",
    "residual": "held * e",
    "squares": "held * e * e",
}


@dataclass(frozen=True)
class ClusterModel:
    """A `base` model plus genre-to-cluster assignments (`clusters`) and `effects` per user and cluster."""

    base: AdditiveModel
    n_clusters: int
    clusters: DataFrame
    effects: DataFrame

    def predict(self, rows: DataFrame, movies: DataFrame) -> DataFrame:
        """Score genre rows with the base model and add `b_cluster` (0 if missing) to the `prediction`."""
        scored = lookup(self.base.predict(rows, movies), self.clusters, "genre")
        scored = lookup(
            scored,
            self.effects.drop("n"),
            ["user_id", "cluster"],
            hot=HotKeys(rows, "user_id"),
        )
        return scored.selectExpr(
            "* EXCEPT (effect, prediction)",
            "coalesce(effect, 0) AS b_cluster",
            "prediction + coalesce(effect, 0) AS prediction",
        )

    def save(self, path: str) -> "ClusterModel":
        """Save the model and return a copy backed by the saved tables."""
        base = self.base.save(f"{path}/base")
        tables = {"clusters": self.clusters, "effects": self.effects}
        return ClusterModel(
            base,
            self.n_clusters,
            **write_model(path, tables, (self.n_clusters,), SUMMARY_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by `save`."""
        (n_clusters,) = read_summary(spark, path, SUMMARY_SCHEMA)
        clusters = read_results(spark, f"{path}/clusters", CLUSTERS_SCHEMA)
        effects = read_results(spark, f"{path}/effects", EFFECTS_SCHEMA)
        return cls(
            AdditiveModel.load(spark, f"{path}/base"), n_clusters, clusters, effects
        )


def _residual_sums(
    base: AdditiveModel, train: DataFrame, movies: DataFrame, holdout: DataFrame
) -> DataFrame:
    def aggregate_residuals(
        rows: DataFrame, partitioned_lookup: PartitionedLookup | None
    ) -> DataFrame:
        residuals = base.predict(rows, movies, partitioned_lookup).selectExpr(
            "*", "rating - prediction AS e"
        )
        sums = aliased_exprs(
            **{name: f"sum({expr})" for name, expr in _SUM_EXPRESSIONS.items()}
        )
        return (
            residuals.filter("e IS NOT NULL")
            .groupBy("_lane", "user_id", "genre")
            .agg(*sums)
        )

    columns = ["user_id", "movie_id", "rating"]
    rows = (
        rated(train)
        .selectExpr(*columns, "0 AS held")
        .union(rated(holdout).selectExpr(*columns, "1"))
    )
    return aggregate_in_partitions(rows, "user_id", aggregate_residuals)


def _cluster_sums(
    by_genre: DataFrame, tree: GenreTree, cluster_counts: Sequence[int], lam: float
) -> DataFrame:
    """Compute the residual sums and `effect` per user and cluster, cutting the tree at each of `cluster_counts`."""
    assignments = reduce(
        DataFrame.union,
        [
            tree.cut(count).selectExpr("*", f"{count} AS n_clusters")
            for count in cluster_counts
        ],
    )
    memberships = assignments.groupBy("genre").agg(
        *aliased_exprs(memberships="collect_list(struct(n_clusters, cluster))")
    )
    by_user = by_genre.repartition(
        estimate_task_count(by_genre, SUMS_PER_TASK // len(cluster_counts)), "user_id"
    )
    return (
        lookup(
            by_user,
            materialise(memberships, "memberships"),
            "genre",
            hot=HotKeys(by_genre, "genre"),
        )
        .selectExpr("*", "inline(memberships)")
        .groupBy("user_id", "n_clusters", "cluster")
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in _SUM_EXPRESSIONS}))
        .selectExpr("*", f"fitted / (n + {double(lam)}) AS effect")
    )


def _rmse_gains(by_cluster: DataFrame, seed: int) -> DataFrame:
    def build_rmse_expr(squared_error: str, condition: str) -> str:
        return root_mean_square(
            f"sum(IF({condition}, {squared_error}, 0))", f"sum(IF({condition}, m, 0))"
        )

    squared_error_after = sum_squared_deviations("effect", n="m")
    metrics = aliased_exprs(
        tuning_rmse=build_rmse_expr(squared_error_after, "tunes"),
        n_scored="sum(IF(tunes, 0, m))",
        rmse_before=build_rmse_expr("squares", "NOT tunes"),
        rmse_after=build_rmse_expr(squared_error_after, "NOT tunes"),
    )
    with_split = by_cluster.selectExpr(
        "*", f"{uniform(seed, 'user_id')} < 0.5 AS tunes"
    )
    errors = with_split.groupBy("n_clusters").agg(*metrics)
    return errors.selectExpr(
        "*",
        "rmse_before - rmse_after AS gain",
        "row_number() OVER (ORDER BY tuning_rmse, n_clusters) = 1 AS is_chosen",
    )


def tune_cluster_model(
    base: AdditiveModel,
    tree: GenreTree,
    train: DataFrame,
    movies: DataFrame,
    holdout: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    lam: float = FULL_LAMBDA,
    seed: int = 1,
) -> tuple[ClusterModel, DataFrame]:
    """Tune the number of genre clusters and return the best model with an evaluation report.

    For each cluster count, the cluster term is fitted to the residuals of `base` on `train`. Users are
    split randomly in half. The `holdout` ratings of one half give each count its `tuning_rmse`, and the
    lowest is flagged `is_chosen`. The other half is not used for model selection and gives `rmse_before`,
    `rmse_after` and `gain` over `n_scored` genre rows. A single cluster serves as the baseline, since it
    only refits the user bias.
    """
    candidate_counts = sorted(
        {min(count, max(tree.n_genres, 1)) for count in cluster_counts}
    )
    by_genre = materialise(
        _residual_sums(base, train, movies, holdout), "genre-residuals"
    )
    gains = _rmse_gains(_cluster_sums(by_genre, tree, candidate_counts, lam), seed)
    gains, metrics = materialise_with_metrics(
        gains, "gains", chosen="max(IF(is_chosen, n_clusters, NULL))"
    )
    best_count = metrics["chosen"] or 1
    effects = (
        _cluster_sums(by_genre, tree, [best_count], lam)
        .filter("n > 0")
        .select("user_id", "cluster", "n", "effect")
    )
    return ClusterModel(base, best_count, tree.cut(best_count), effects), gains
