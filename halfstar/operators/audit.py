"""Data quality checks for input ratings and archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_list, release_year
from halfstar.functions.sql import aliased_exprs
from halfstar.operators.joins import lookup
from halfstar.sources.archives import EXPORT_MEMBERS, ArchiveMembers, inspect_archives
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import RATING_COLUMNS

VALID_RATING_CONDITION = "rating BETWEEN 0 AND 5 AND 2 * rating = rint(2 * rating)"


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `fault, n_faulty, n_rows` for eight data quality checks. A row can fail several.

    Rows are aggregated by distinct row, then by user-movie pair, then by movie. Duplicates are counted
    from the rows each step collapses, and the catalogue is joined to just one row per movie.
    """
    row_checks = {
        "null_rating": "rating IS NULL",
        "null_time": "rated_at IS NULL",
        "off_scale": f"NOT ({VALID_RATING_CONDITION})",
    }
    movie_checks = {
        "unknown_movie": "lacks_year IS NULL",
        "no_genre": "lacks_genre",
        "no_year": "lacks_year",
    }
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(*aliased_exprs(n="count(*)"))
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        *aliased_exprs(
            n="sum(n)", repeated_row="sum(n - 1)", repeated_pair="sum(n) - 1"
        ),
        *aliased_exprs(
            **{
                name: f"sum(IF({condition}, n, 0))"
                for name, condition in row_checks.items()
            }
        ),
    )
    count_columns = [*row_checks, "repeated_row", "repeated_pair"]
    sum_exprs = aliased_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in ["n", *count_columns]}
    )
    movie_flags = movies.select(
        "movie_id",
        (F.coalesce(F.array_size(genre_list("genres")), F.lit(0)) == 0).alias(
            "lacks_genre"
        ),
        release_year("title").isNull().alias("lacks_year"),
    )
    movie_counts = (
        pair_counts.groupBy("movie_id")
        .agg(*sum_exprs)
        .join(movie_flags, "movie_id", "left")
    )
    total_counts = movie_counts.agg(
        *sum_exprs,
        *aliased_exprs(
            **{
                name: f"coalesce(sum(IF({condition}, n, 0)), 0)"
                for name, condition in movie_checks.items()
            }
        ),
    )
    failure_counts = total_counts.unpivot(
        "n", [*count_columns, *movie_checks], "fault", "n_faulty"
    )
    return failure_counts.selectExpr("fault", "n_faulty", "n AS n_rows")


def audit_archives(
    archives: DataFrame, members: ArchiveMembers = EXPORT_MEMBERS
) -> DataFrame:
    """Return each archive's `status`, both members' line counts, and `copy_of`, the first archive it duplicates."""
    inspected = materialise(inspect_archives(archives, members), "inspected")
    duplicate_digests = (
        inspected.groupBy("digest")
        .agg(*aliased_exprs(first_id="min(archive_id)", n="count(*)"))
        .filter("n > 1")
    )
    return lookup(inspected, duplicate_digests, "digest").selectExpr(
        "archive_id",
        "status",
        "line_counts[0] AS n_rating_lines",
        "line_counts[1] AS n_movie_lines",
        "IF(first_id < archive_id, first_id, NULL) AS copy_of",
    )
