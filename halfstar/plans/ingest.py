"""Ingest raw text and zip archives into typed tables, quarantining invalid input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.catalogue import with_titles
from halfstar.operators.joins import HotKeys, lookup
from halfstar.operators.parsing import (
    get_valid_lines,
    get_latest_entries,
    parse_movie_lines,
    parse_rating_lines,
    get_quarantined_lines,
)
from halfstar.sources.archives import (
    EXPORT_MEMBERS,
    ArchiveMembers,
    extract_member_lines,
    read_archives,
    materialise_chunks,
)
from halfstar.sources.scratch import measured, scratch_scope
from halfstar.sources.sinks import write_all, write_results
from halfstar.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from halfstar.sources.text import read_lines, read_text

ARCHIVE_RATINGS_SCHEMA = (
    f"archive_id BIGINT, line_no BIGINT, {RATING_SCHEMA}, title STRING, genres STRING"
)
ARCHIVE_QUARANTINE_SCHEMA = "archive_id BIGINT, file_name STRING, member STRING, line_no BIGINT, line_text STRING, reason STRING"

_CATALOGUE_JOIN_KEYS = ["archive_id", "movie_id"]


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Parse rating lines and write the valid ones to the typed table `output/ratings`."""
    return write_results(
        get_valid_lines(parse_rating_lines(lines)).select(*RATING_COLUMNS),
        f"{output}/ratings",
    )


def load_rating_folder(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Run `load_ratings` on a folder of rating files."""
    return load_ratings(read_text(spark, path), output)


def quarantine_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Write invalid rating lines and their rejection reasons to `output/quarantine`."""
    return write_results(
        get_quarantined_lines(parse_rating_lines(lines)), f"{output}/quarantine"
    )


def load_movies(lines: DataFrame, output: str) -> DataFrame:
    """Parse all catalogue lines and write them to `output/movies`."""
    return write_results(
        parse_movie_lines(lines).select("line_id", "movie_id", "title", "genres"),
        f"{output}/movies",
    )


def load_movie_folder(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Run `load_movies` on a folder of catalogue files."""
    return load_movies(read_lines(spark, path), output)


def ingest_text(
    rating_lines: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Write `output/ratings`, enriched with titles, genres and release years, and `output/quarantine`."""
    parsed = parse_rating_lines(rating_lines)
    catalogue = get_latest_entries(parse_movie_lines(movie_lines), order="line_id")
    hot_movies = HotKeys(rating_lines, "movie_id", derive=parse_rating_lines)
    ratings = with_titles(
        get_valid_lines(parsed).select(*RATING_COLUMNS), catalogue, hot_movies
    )
    return write_all(
        {"ratings": ratings, "quarantine": get_quarantined_lines(parsed)}, output
    )["ratings"]


def ingest_text_folders(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> DataFrame:
    """Run `ingest_text` on a folder of rating files and a folder of catalogue files."""
    return ingest_text(
        read_lines(spark, ratings_path), read_lines(spark, movies_path), output
    )


@dataclass(frozen=True)
class ArchiveContents:
    """Parsed archive data: valid `ratings`, the per-archive `catalogue` and rejected records in `quarantine`."""

    ratings: DataFrame
    catalogue: DataFrame
    quarantine: DataFrame
    hot_entries: HotKeys

    def ratings_with(self, *exprs: str) -> DataFrame:
        """Enrich ratings with `exprs`, SQL expressions over `title` and `genres` in the same archive's catalogue."""
        entries = measured(
            self.catalogue.selectExpr(*_CATALOGUE_JOIN_KEYS, *exprs),
            "archive-catalogues",
        )
        joined = lookup(
            self.ratings, entries, _CATALOGUE_JOIN_KEYS, hot=self.hot_entries
        )
        return joined.select(
            *self.ratings.columns, *entries.columns[len(_CATALOGUE_JOIN_KEYS) :]
        )


def parse_archives(
    archives: DataFrame, members: ArchiveMembers = EXPORT_MEMBERS
) -> ArchiveContents:
    """Extract archives once and parse both members. Invalid archives are quarantined with null line fields."""
    chunks = materialise_chunks(archives, members)
    rating_lines = parse_rating_lines(extract_member_lines(chunks, members.ratings))
    movie_lines = parse_movie_lines(extract_member_lines(chunks, members.movies))
    invalid_archives = chunks.filter("status != 'ok'").selectExpr(
        "archive_id", "file_name", "status AS reason"
    )
    invalid_lines = get_quarantined_lines(rating_lines).unionByName(
        get_quarantined_lines(movie_lines)
    )
    return ArchiveContents(
        ratings=get_valid_lines(rating_lines).select(
            "archive_id", "line_no", *RATING_COLUMNS
        ),
        catalogue=get_latest_entries(
            movie_lines, order="line_no", within=["archive_id"]
        ),
        quarantine=invalid_lines.unionByName(
            invalid_archives, allowMissingColumns=True
        ),
        hot_entries=HotKeys(
            extract_member_lines(chunks, members.ratings),
            _CATALOGUE_JOIN_KEYS,
            derive=parse_rating_lines,
        ),
    )


@scratch_scope()
def ingest_archives(
    archives: DataFrame, output: str, members: ArchiveMembers = EXPORT_MEMBERS
) -> DataFrame:
    """Write `output/ratings`, enriched with titles and genres, and `output/quarantine`."""
    contents = parse_archives(archives, members)
    tables = {
        "ratings": contents.ratings_with("title", "genres"),
        "quarantine": contents.quarantine,
    }
    return write_all(tables, output)["ratings"]


def ingest_archive_folder(
    spark: SparkSession,
    path: str,
    output: str,
    members: ArchiveMembers = EXPORT_MEMBERS,
) -> DataFrame:
    """Run `ingest_archives` on a folder of zip files."""
    return ingest_archives(read_archives(spark, path), output, members)
