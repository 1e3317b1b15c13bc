"""Queries for ingesting, validating, upserting and exporting data."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import audit
from halfstar.plans import ingest, report
from halfstar.plans.upserts import CurrentRatings, StoredCatalogue
from halfstar.sources.archives import RATINGS_MEMBER, read_member
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table, read_tables


def read_archive_member(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read numbered lines from each archive's ratings member, skipping missing or corrupt members."""
    return read_member(
        read_table(spark, sf_dir, "rating_archives"), RATINGS_MEMBER
    ).drop("file_name")


def audit_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each archive is unreadable, incomplete, corrupt or a duplicate of an earlier one."""
    return audit.audit_archives(read_table(spark, sf_dir, "rating_archives"))


def ingest_archives(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid archives into one ratings table, with titles and genres from each rating's source archive."""
    return ingest.ingest_archives(
        read_table(spark, sf_dir, "rating_archives"),
        output or new_scratch_path(spark, "ingest"),
    )


def load_rating_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid rating lines into four typed columns."""
    return ingest.load_ratings(
        read_table(spark, sf_dir, "rating_lines"),
        output or new_scratch_path(spark, "ingest"),
    )


def quarantine_rating_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines with their source location and rejection reason."""
    return ingest.quarantine_ratings(
        read_table(spark, sf_dir, "rating_lines"),
        output or new_scratch_path(spark, "ingest"),
    )


def load_movie_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load every catalogue line as id, title and genres."""
    return ingest.load_movies(
        read_table(spark, sf_dir, "movie_lines"),
        output or new_scratch_path(spark, "ingest"),
    )


def ingest_text_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating and catalogue lines into one ratings table with title, genres and release year."""
    rating_lines, movie_lines = read_tables(
        spark, sf_dir, "rating_lines", "movie_lines"
    )
    return ingest.ingest_text(
        rating_lines, movie_lines, output or new_scratch_path(spark, "ingest")
    )


def audit_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ratings with each data quality issue that distorts profiles or prevents scoring."""
    return audit.audit_ratings(*read_tables(spark, sf_dir, "ratings", "movies"))


def upsert_ratings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest rating per user and movie, then upsert the new ratings."""
    current_ratings = CurrentRatings(
        spark, output or new_scratch_path(spark, "current-ratings")
    )
    current_ratings.start_from(read_table(spark, sf_dir, "ratings"))
    current_ratings.merge(read_table(spark, sf_dir, "new_ratings"))
    current_ratings.settle()
    return current_ratings.read().drop("message_id")


def upsert_catalogue(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the movies table, then upsert the incoming catalogue lines."""
    catalogue = StoredCatalogue(spark, output or new_scratch_path(spark, "catalogue"))
    catalogue.start_from(read_table(spark, sf_dir, "movies"))
    catalogue.merge(read_table(spark, sf_dir, "movie_lines"))
    return catalogue.read()


def export_movie_results(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export each movie's rating count and mean as Parquet, CSV and JSON, and read all three back."""
    ratings, movies = read_tables(spark, sf_dir, "ratings", "movies")
    return report.export_movie_results(
        ratings, movies, output or new_scratch_path(spark, "export")
    )
