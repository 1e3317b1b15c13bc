"""Write the analysis report tables and export per-movie results for downstream tools."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_exprs
from halfstar.operators import genres, profiles, trends
from halfstar.operators.catalogue import get_catalogue_join_keys, preview_genre_rows
from halfstar.operators.totals import (
    merge_totals,
    aggregate_by_movie,
    aggregate_by_user,
)
from halfstar.plans.datasets import Splits
from halfstar.plans.leaderboard import CURVE_SCHEMA, compare_models
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialise, scratch_scope
from halfstar.sources.sinks import (
    FORMAT_OPTIONS,
    read_results,
    write_all,
    write_results,
)


class TrainTotals(NamedTuple):
    """Materialised aggregates used by most profiles. `by_entry` has one row per movie edition."""

    by_entry: DataFrame
    by_movie: DataFrame
    by_user: DataFrame

    @classmethod
    def of(cls, train: DataFrame) -> "TrainTotals":
        """Aggregate `train` by movie and by user in two passes."""
        by_entry, by_user = run_concurrently(
            train.sparkSession,
            lambda: materialise(aggregate_by_movie(train), "entry-totals"),
            lambda: materialise(aggregate_by_user(train), "user-totals"),
        )
        if "edition" not in train.columns:
            return cls(by_entry, by_entry, by_user)
        return cls(
            by_entry,
            materialise(merge_totals(by_entry, ["movie_id"]), "movie-totals"),
            by_user,
        )


def _get_latest_titles(
    train: DataFrame, movies: DataFrame, origin: Sequence[str]
) -> DataFrame:
    """Deduplicate the catalogue by movie, keeping the edition of its last rating when ordered by `origin`."""
    if "edition" not in movies.columns:
        return movies
    latest_edition = aliased_exprs(
        edition=f"max(struct({', '.join([*origin, 'edition'])})).edition"
    )
    return (
        train.groupBy("movie_id")
        .agg(*latest_edition)
        .join(movies, get_catalogue_join_keys(movies))
    )


def describe_train(
    train: DataFrame,
    movies: DataFrame,
    output: str,
    origin: Sequence[str] = (),
    totals: TrainTotals | None = None,
    axes: trends.AxisLimits = trends.DEFAULT_AXIS_LIMITS,
) -> dict[str, DataFrame]:
    """Write the fourteen descriptive tables. Most need only the per-movie or per-user aggregates.

    Movies with multiple editions are counted once. `origin` lists the lineage columns used to order ratings.
    """
    spark = train.sparkSession
    by_entry, by_movie, by_user = totals or TrainTotals.of(train)
    trend_tables = write_all(
        {
            "weekly_trend": trends.weekly_trend(train, movies),
            "release_trend": trends.release_trend(by_entry, movies),
        },
        output,
    )
    builders = {
        "ratings_summary": partial(profiles.ratings_summary, by_movie, by_user),
        "preview_genre_rows": partial(
            preview_genre_rows, train, movies, tie_break=origin
        ),
        "movie_count_histogram": partial(profiles.movie_count_histogram, by_movie),
        "movie_mean_boxplot": partial(profiles.movie_mean_boxplot, by_movie),
        "movie_mean_outliers": partial(
            profiles.movie_mean_outliers,
            by_movie,
            _get_latest_titles(train, movies, origin),
        ),
        "user_activity_quantiles": partial(profiles.activity_quantiles, by_user),
        "user_count_histogram": partial(profiles.user_count_histogram, by_user),
        "user_activity_bands": partial(profiles.user_activity_bands, by_user),
        "genre_top_and_bottom": partial(genres.genre_top_and_bottom, by_entry, movies),
        "genre_deviation_bands": partial(
            genres.genre_deviation_bands, by_entry, movies
        ),
        "genre_deviation_boxplot": partial(
            genres.genre_deviation_boxplot, by_entry, movies
        ),
        "smooth_trend_bands": partial(trends.trend_bands, *trend_tables.values(), axes),
    }

    def write_table(name: str, build: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
        return name, write_results(build(), f"{output}/{name}")

    return trend_tables | dict(
        run_concurrently(
            spark, *[partial(write_table, *builder) for builder in builders.items()]
        )
    )


@scratch_scope()
def write_report(
    splits: Splits,
    movies: DataFrame,
    output: str,
    origin: Sequence[str] = (),
    axes: trends.AxisLimits = trends.DEFAULT_AXIS_LIMITS,
) -> dict[str, DataFrame]:
    """Write the sixteen report tables under `output` and return them as read back from storage."""
    spark = movies.sparkSession
    leaderboard, descriptive_tables = run_concurrently(
        spark,
        lambda: compare_models(splits, movies, output),
        lambda: describe_train(splits["train"], movies, output, origin, axes=axes),
    )
    tuning_curve = read_results(spark, f"{output}/lambda_sweep_full", CURVE_SCHEMA)
    return descriptive_tables | {
        "lambda_sweep_full": tuning_curve,
        "model_leaderboard": leaderboard,
    }


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as `table_name, n_rows`."""
    counts = [
        table.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def compute_column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum the absolute values of each numeric column, returning `table_name, column_name, n_rows, total`."""

    def sum_numeric_columns(name: str, table: DataFrame) -> DataFrame:
        numeric_columns = [
            column
            for column, dtype in table.dtypes
            if dtype in ("int", "bigint", "double")
        ]
        sums_sql = ", ".join(
            f"'{column}', coalesce(sum(abs(double({column}))), 0)"
            for column in numeric_columns
        )
        summary = table.selectExpr("count(*) AS n_rows", f"map({sums_sql}) AS sums")
        return summary.selectExpr(
            f"'{name}' AS table_name", "n_rows", "explode(sums) AS (column_name, total)"
        )

    column_totals = reduce(
        DataFrame.union, [sum_numeric_columns(*entry) for entry in tables.items()]
    )
    return column_totals.select("table_name", "column_name", "n_rows", "total")


@scratch_scope()
def export_movie_results(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    formats: Sequence[str] = tuple(FORMAT_OPTIONS),
) -> DataFrame:
    """Write each catalogue movie's rating count and mean to `output/<format>`, then read back and union the exports."""
    profile = profiles.movie_profile(aggregate_by_movie(ratings))
    results = materialise(
        movies.join(profile, "movie_id", "left").fillna(0, ["n"]), "movie-results"
    )

    def export(file_format: str) -> DataFrame:
        return write_results(
            results, f"{output}/{file_format}", file_format
        ).selectExpr(f"'{file_format}' AS file_format", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            ratings.sparkSession,
            *[partial(export, file_format) for file_format in formats],
        ),
    )
