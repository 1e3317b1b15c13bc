"""End-to-end analysis pipelines that run on downloaded archives or previously written splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.tuning import LambdaGrids, param_grid
from halfstar.operators.genres import compute_genre_stats, genre_stats
from halfstar.operators.profiles import movie_profile, build_user_profile
from halfstar.operators.ranking import with_global_rank
from halfstar.operators.totals import (
    aggregate_ratings,
    aggregate_by_movie,
    aggregate_by_user,
)
from halfstar.operators.trends import compute_trend_stats
from halfstar.plans.datasets import Splits, write_splits
from halfstar.plans.ingest import parse_archives
from halfstar.plans.leaderboard import compare_models, errors_by_set
from halfstar.plans.report import TrainTotals, describe_train, write_report
from halfstar.session import run_concurrently
from halfstar.sources.archives import EXPORT_MEMBERS, ArchiveMembers
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.sinks import write_all, write_results

STUDY_GRIDS = LambdaGrids(full=param_grid(13, 15))

# Movie metadata can differ between archives, so each rating keeps the version from its source archive.
_EDITION_HASH_SQL = "xxhash64(title, genres) AS edition"
_LINEAGE_COLUMNS = ("archive_id", "line_no")


@scratch_scope()
def _write_archive_tables(
    archives: DataFrame, output: str, members: ArchiveMembers
) -> tuple[Splits, DataFrame]:
    """Write `splits`, `catalogue` (all editions) and `quarantine`, and return the splits and catalogue."""
    contents = parse_archives(archives, members)
    editions = contents.catalogue.selectExpr(
        "movie_id", _EDITION_HASH_SQL, "title", "genres"
    ).distinct()
    splits, movies, _ = run_concurrently(
        archives.sparkSession,
        lambda: write_splits(
            contents.ratings_with(_EDITION_HASH_SQL), output, tie_break=_LINEAGE_COLUMNS
        ),
        lambda: write_results(editions, f"{output}/catalogue"),
        lambda: write_results(contents.quarantine, f"{output}/quarantine"),
    )
    return splits, movies


def _profile_train(train: DataFrame, movies: DataFrame, output: str) -> None:
    totals = TrainTotals.of(train)
    charts = describe_train(train, movies, f"{output}/charts", _LINEAGE_COLUMNS, totals)
    profiles = {
        "movies": movie_profile(totals.by_movie),
        "users": build_user_profile(totals.by_user),
        "genres": genre_stats(totals.by_entry, movies),
        "weeks": charts["weekly_trend"],
        "release_years": charts["release_trend"],
    }
    write_all(profiles, f"{output}/profiles")


@scratch_scope()
def run_study(
    archives: DataFrame, output: str, members: ArchiveMembers = EXPORT_MEMBERS
) -> DataFrame:
    """Load, split and profile the ratings, tune and evaluate the models, and return the error table.

    Writes `quarantine`, `catalogue`, `splits`, `profiles`, the report's `charts` tables, the four
    tuning curves and `model_leaderboard` under `output`. Every step is deterministic and overwrites
    its own table, so the pipeline is idempotent and can be rerun after an interruption.
    """
    splits, movies = _write_archive_tables(archives, output, members)
    leaderboard, _ = run_concurrently(
        archives.sparkSession,
        lambda: compare_models(
            splits, movies, output, STUDY_GRIDS, baseline_on="validation"
        ),
        lambda: _profile_train(splits["train"], movies, output),
    )
    return leaderboard


def write_archive_report(
    archives: DataFrame, output: str, members: ArchiveMembers = EXPORT_MEMBERS
) -> dict[str, DataFrame]:
    """Load and split the archives as in `run_study`, then write the sixteen report tables under `output`."""
    return write_report(
        *_write_archive_tables(archives, output, members), output, _LINEAGE_COLUMNS
    )


@scratch_scope()
def study_dataset(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Run profiling, tuning and scoring on a directory written by `write_dataset`, without modifying it.

    Writes the training set's `profiles`, the four tuning curves and `errors_by_set` under `output`.
    """
    splits = Splits.load(spark, dataset)
    genre_rows = Splits.load(spark, dataset, "genre_rows")["train"]

    def write_profiles() -> None:
        dated_rows = genre_rows.filter("rating_week IS NOT NULL")
        profiles = {
            "movies": movie_profile(aggregate_by_movie(splits["train"])),
            "users": build_user_profile(aggregate_by_user(splits["train"])),
            "genres": with_global_rank(
                compute_genre_stats(aggregate_ratings(genre_rows, ["genre"])),
                [F.desc("n"), "genre"],
            ),
            "weeks": compute_trend_stats(
                aggregate_ratings(dated_rows, ["rating_week"]), "rating_week"
            ),
            "release_years": compute_trend_stats(
                aggregate_ratings(genre_rows, ["release_year"]), "release_year"
            ),
        }
        write_all(profiles, f"{output}/profiles")

    movies = spark.read.parquet(f"{dataset}/catalogue")
    return run_concurrently(
        spark, lambda: errors_by_set(splits, movies, output), write_profiles
    )[0]
